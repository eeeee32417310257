"""Streaming analyses run over the whole caption table as one bounded stream.

Each run gets fresh output and checkpoint folders under the session's checkpoint
storage, processes every available file, and returns the job's result table. A
long-running deployment calls the ``qalam.streaming.jobs`` start functions with
its own folders and trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from qalam.session import checkpoint_root
from qalam.sources.tables import CAPTION_PAIRS
from qalam.streaming import jobs

# The analyses this module offers, by name.
ANALYSES = (
    "current_captions_stream",
    "keywords_stream",
    "mean_length_stream",
)


def run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # as a pattern, the table's path may be a file or a folder of files
    return jobs.caption_stream(spark, f"{base_dir}/{{{CAPTION_PAIRS}.parquet}}")


def current_captions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The caption snapshot kept up to date from the stream of caption rows."""
    run = run_folder(spark, "current_captions")
    jobs.start_current_captions(_table_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_current_captions(spark, f"{run}/out")


def keywords_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running clean keyword frequencies following the latest revision of each pair."""
    run = run_folder(spark, "keywords")
    jobs.start_keywords(_table_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_keywords(spark, f"{run}/out")


def mean_length_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean whitespace word counts over the latest revision of each complete pair."""
    run = run_folder(spark, "mean_length")
    jobs.start_mean_lengths(_table_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_mean_lengths(spark, f"{run}/out")
