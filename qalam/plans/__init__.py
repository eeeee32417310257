"""The named analyses.

Each public function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame; nothing runs until the caller acts on it.
Where a result can be stated in SQL, a DuckDB query of the same name (``<name>.sql``)
sits beside the code and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

from qalam.functions.stopwords import sql_in_list

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what analysis ``name`` returns, with stop lists filled in."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for list_name in ("EN_LONG", "EN_SHORT", "AR_BASE", "AR_PLUS"):
        text = text.replace("{" + list_name + "}", sql_in_list(list_name))
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
