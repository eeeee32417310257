"""Caption length statistics.

A caption's length is either its number of U+0020-separated pieces (``space``) or
its number of whitespace-separated words (``words``). Both are computed from the
string directly, with no token array, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.functions.text import space_count, word_count
from qalam.operators.snapshot import captions_long


LENGTH_COLUMNS = (("en", "en_length"), ("ar", "ar_length"))


def caption_lengths(measure: str = "words") -> dict[str, Column]:
    """``en_length`` and ``ar_length`` of a row's captions (NULL for a NULL caption)."""
    fn = word_count if measure == "words" else space_count
    return {"en_length": fn("caption_en"), "ar_length": fn("caption_ar")}


def mean_lengths(df: DataFrame, group_cols=(), with_count: bool = False) -> DataFrame:
    """Mean ``en_length`` and ``ar_length`` per group (one row for no group), in a single aggregate."""
    aggs = [F.avg("en_length").alias("avg_length_en"), F.avg("ar_length").alias("avg_length_ar")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("pairs"))
    return df.groupBy(*group_cols).agg(*aggs)


def lengths_long(df: DataFrame, keep=()) -> DataFrame:
    """(keep..., lang, length): one row per caption from ``en_length`` and ``ar_length``."""
    return captions_long(df, list(keep), LENGTH_COLUMNS, text="length")
