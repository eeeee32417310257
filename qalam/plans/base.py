"""Loading the current snapshot with only the columns an analysis needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators.evaluate import evaluate_once
from qalam.operators.lengths import LENGTH_COLUMNS, caption_lengths
from qalam.operators.snapshot import both_present, complete_pairs, current_captions
from qalam.sources.tables import caption_pairs


def current(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Latest revision per pair_id, carrying ``pair_id`` and the given columns only."""
    wanted = ["pair_id", "revision"] + [c for c in columns if c not in ("pair_id", "revision")]
    return current_captions(caption_pairs(spark, base_dir).select(*wanted))


def complete(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current pairs with both captions present."""
    cols = set(columns) | {"caption_en", "caption_ar"}
    return complete_pairs(current(spark, base_dir, *sorted(cols)))


def current_values(spark: SparkSession, base_dir: str, *columns: str, spreadsheet: bool = False,
                   **values: Column) -> DataFrame:
    """Latest revision per pair_id, with ``columns`` and ``values`` computed from its row.

    The values are computed before the latest revision is picked, so that only they are
    shuffled and not the captions; the few superseded rows cost little. ``spreadsheet``
    names the dialect of a caption table in CSV.
    """
    keep = ["pair_id", "revision"] + [c for c in columns if c not in ("pair_id", "revision")]
    return current_captions(evaluate_once(caption_pairs(spark, base_dir, spreadsheet), keep, **values))


def complete_values(spark: SparkSession, base_dir: str, *columns: str, **values: Column) -> DataFrame:
    """Like ``current_values``, for pairs whose latest revision has both captions."""
    present = {name: F.when(both_present(), value) for name, value in values.items()}
    return current_values(spark, base_dir, *columns, **present).where(F.col(next(iter(values))).isNotNull())


def complete_lengths(spark: SparkSession, base_dir: str, *columns: str, measure: str = "words",
                     spreadsheet: bool = False) -> DataFrame:
    """``en_length`` and ``ar_length`` of current pairs with both captions present."""
    lengths = current_values(spark, base_dir, *columns, spreadsheet=spreadsheet, **caption_lengths(measure))
    return complete_pairs(lengths, *(column for _, column in LENGTH_COLUMNS))
