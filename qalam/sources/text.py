"""Reading raw text files as (file, line_no, value) rows, numbered without a per-file task.

Spark's text reader may split one large file over several tasks and does not number
lines. Within a split, rows keep file order, so a row's place in its split is its
monotonically increasing id minus the split's first id; adding the line counts of
the file's earlier splits (a table with one row per split) gives its line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.session import pin


def file_id_of(path: Column) -> Column:
    """A file's id: N if it lies in a folder ``file_id=N``, else a 64-bit hash of its full path.

    File names alone don't tell files apart: each day's folder may hold a ``17.csv``.
    """
    return F.coalesce(F.regexp_extract(path, r"/file_id=([0-9]+)/[^/]*$", 1).try_cast("bigint"), F.xxhash64(path))


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, value) for a DataFrame read by the text source (it must expose ``_metadata``).

    The files in one folder ``file_id=N`` are the parts of one file, in the order of their names.
    """
    path = F.col("_metadata.file_path")
    tagged = pin(lines.select(
        file_id_of(path).alias("file_id"), path.alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), "value"))
    split = ["file_id", "_path", "_block"]
    splits = tagged.groupBy(*split).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_id").orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return tagged.join(splits, split).select(
        "file_id", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"), "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as (file_id, line_no, value); only line feeds end lines."""
    return number_lines(spark.read.option("lineSep", "\n").text(path))
