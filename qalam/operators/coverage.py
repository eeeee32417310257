"""Coverage summaries that can be stored, merged with later ones, and added up to totals.

Counts add up; distinct images and annotators don't, since one may appear in several groups. A
summary therefore keeps a sketch of them, which merges without counting anybody twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions.text import utc_month
from qalam.operators.snapshot import both_present

DIMENSIONS = ("collection_id", "translation", "month")
#: 2^14 registers: a standard error of 0.8%.
_PRECISION = 14


def summarise(current: DataFrame) -> DataFrame:
    """One row per collection, translation method and month of writing, with counts and sketches."""
    return current.groupBy(
        "collection_id", F.coalesce("translation", F.lit("unknown")).alias("translation"), utc_month("created_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_if(both_present()).alias("complete_pairs"),
          F.hll_sketch_agg("image_id", _PRECISION).alias("images"), F.hll_sketch_agg("annotator_id", _PRECISION).alias("annotators"))


def _merged() -> list:
    return [F.sum("pairs").alias("pairs"), F.sum("complete_pairs").alias("complete_pairs"),
            F.hll_union_agg("images").alias("images"), F.hll_union_agg("annotators").alias("annotators")]


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Summaries of different pairs as one; an image or annotator in several of them counts once."""
    every = summaries[0]
    for summary in summaries[1:]:
        every = every.unionByName(summary)
    return every.groupBy(*DIMENSIONS).agg(*_merged())


def cube(summary: DataFrame) -> DataFrame:
    """Totals for every combination of the dimensions; NULL in one means all of its values."""
    estimates = {name: F.hll_sketch_estimate(name) for name in ("images", "annotators")}
    return summary.cube(*DIMENSIONS).agg(*_merged()).withColumns(estimates)
