"""Comparing Spark results with DuckDB and building small caption tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("caption_pairs", "caption_export_lines", "images", "annotators", "collections")

CAPTION_PAIRS_SCHEMA = (
    "pair_id BIGINT, revision INT, image_id BIGINT, collection_id INT, annotator_id BIGINT, "
    "caption_en STRING, caption_ar STRING, translation STRING, created_at TIMESTAMP, ingested_at TIMESTAMP"
)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(base_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    rows = sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=repr)
    return list(rel.columns), rows


def write_caption_pairs(spark, folder: Path, rows: list[tuple]) -> str:
    """Write a caption_pairs table of (pair_id, caption_en, caption_ar) rows, revision 1, into ``folder``."""
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    full = [(pid, 1, 500 + pid, 1, None, en, ar, "human", base, base + dt.timedelta(minutes=5))
            for pid, en, ar in rows]
    spark.createDataFrame(full, CAPTION_PAIRS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        str(Path(folder) / "caption_pairs.parquet"))
    return str(folder)


def files_read(df) -> int:
    """Files that the scan of a filtered table opened."""
    df.collect()
    nodes = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(nodes.apply(i).metrics().apply("numFiles").value() for i in range(nodes.size()))


def most_rows(df, node: str) -> int:
    """The most rows that a plan node of this name gave, after ``df`` was collected."""

    def walk(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return walk(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return walk(plan.plan())
        rows = plan.metrics().get("numOutputRows")
        own = rows.get().value() if plan.nodeName() == node and rows.isDefined() else 0
        children = plan.children()
        return max([own, *(walk(children.apply(i)) for i in range(children.size()))])

    return walk(df._jdf.queryExecution().executedPlan())
