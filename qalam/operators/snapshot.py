"""The current state of the caption store and its long (one row per caption) form.

The store delivers every revision of a caption pair, sometimes twice. The current
snapshot keeps, per ``pair_id``, the row with the highest ``revision``; rows equal in
(pair_id, revision) are identical copies, so which copy survives does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANG_COLUMNS = (("en", "caption_en"), ("ar", "caption_ar"))


def current_captions(pairs: DataFrame) -> DataFrame:
    """Latest revision of every pair.

    One hash shuffle on ``pair_id`` (near-unique, so no hot key), then a sort inside
    each reduce partition. Hash-partitioning first keeps Spark from adding a
    map-side sort of every row just to drop the few superseded revisions early.
    Columns that later steps do not use are pruned before the shuffle.
    """
    latest = Window.partitionBy("pair_id").orderBy(F.col("revision").desc())
    return (pairs.repartition("pair_id").withColumn("_latest", F.row_number().over(latest))
            .filter("_latest = 1").drop("_latest"))


def distinct_revisions(pairs: DataFrame) -> DataFrame:
    """Every revision once: re-delivered copies are identical, so one per (pair_id, revision)."""
    return pairs.dropDuplicates(["pair_id", "revision"])


def both_present(en: str = "caption_en", ar: str = "caption_ar") -> Column:
    return F.col(en).isNotNull() & F.col(ar).isNotNull()


def complete_pairs(current: DataFrame, en: str = "caption_en", ar: str = "caption_ar") -> DataFrame:
    """Pairs with both captions present; empty and blank captions count as present."""
    return current.filter(both_present(en, ar))


def captions_long(df: DataFrame, keep: list[str] | tuple[str, ...] = ("pair_id",),
                  columns=LANG_COLUMNS, text: str = "text", drop_null: bool = True) -> DataFrame:
    """Unpivot the caption columns to one row per (kept columns, lang, text).

    Both languages then flow through one plan, grouped by ``lang``, instead of two
    separate scans and jobs.
    """
    entries = F.array(*[F.struct(F.lit(lang).alias("lang"), F.col(c).alias(text)) for lang, c in columns])
    out = df.select(*keep, F.inline(entries))
    if drop_null:
        out = out.filter(F.col(text).isNotNull())
    return out


def pivot_langs(df: DataFrame, value_cols: dict[str, str], keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Turn rows per lang back into ``<name>_en`` / ``<name>_ar`` columns.

    ``value_cols`` maps an output prefix to the column holding the value.
    """
    aggs = []
    for prefix, col in value_cols.items():
        for lang, _ in LANG_COLUMNS:
            aggs.append(F.max(F.when(F.col("lang") == lang, F.col(col))).alias(f"{prefix}_{lang}"))
    return df.groupBy(*keys).agg(*aggs)
