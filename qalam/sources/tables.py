"""The caption store's tables, read as Parquet from a base folder.

Readers return lazy DataFrames; Catalyst prunes unused columns and pushes filters
into the Parquet scan, so selecting two columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

CAPTION_PAIRS = "caption_pairs"
CAPTION_EXPORT_LINES = "caption_export_lines"
IMAGES = "images"
ANNOTATORS = "annotators"
COLLECTIONS = "collections"

# Columns of caption_pairs, for readers that cannot infer them (streams over empty folders).
CAPTION_PAIRS_SCHEMA = StructType([
    StructField("pair_id", LongType()),
    StructField("revision", IntegerType()),
    StructField("image_id", LongType()),
    StructField("collection_id", IntegerType()),
    StructField("annotator_id", LongType()),
    StructField("caption_en", StringType()),
    StructField("caption_ar", StringType()),
    StructField("translation", StringType()),
    StructField("created_at", TimestampType()),
    StructField("ingested_at", TimestampType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def caption_pairs(spark: SparkSession, base_dir: str, spreadsheet: bool = False) -> DataFrame:
    """One row per delivered caption revision (copies included).

    ``base_dir`` is a folder holding the Parquet tables, or the path of a caption
    table in CSV (``.csv``): read with inferred types and backslash escapes, or with
    ``spreadsheet`` in the dialect of doubled quotes and quoted line breaks.
    """
    if base_dir.lower().endswith(".csv"):
        from qalam.sources.csv import read_caption_csv, read_caption_sheet

        return (read_caption_sheet if spreadsheet else read_caption_csv)(spark, base_dir)
    return read_table(spark, base_dir, CAPTION_PAIRS)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of the partner's CSV export files: (file_id, line_no, value).

    ``base_dir`` is a folder holding the lines table, or the export files themselves
    given as a ``.csv`` path or a glob such as ``/landing/exports/*.csv``.
    """
    if base_dir.lower().endswith(".csv") or "*" in base_dir:
        from qalam.sources.text import read_text_lines

        return read_text_lines(spark, base_dir)
    return read_table(spark, base_dir, CAPTION_EXPORT_LINES)


def images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, IMAGES)


def annotators(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ANNOTATORS)


def collections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COLLECTIONS)
