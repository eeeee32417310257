"""Work sessions: runs of rows of one worker without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.functions.text import utc_date

PAUSE_US = 3_600_000_000


def _joined(rows: DataFrame, keys: list[str], start: Column, end: Column, count: Column, pause_us: int) -> DataFrame:
    """Rows of the same keys that follow each other before the pause, as one (keys, start, end, rows)."""
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    last_end = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros(start) - F.unix_micros(last_end) >= pause_us, F.lit(True))
    return (rows.withColumns({"_start": start, "_end": end, "_rows": count, "_begins": begins.cast("int")})
            .withColumn("_session", F.sum("_begins").over(in_order)).groupBy(*keys, "_session")
            .agg(F.min("_start").alias("start"), F.max("_end").alias("end"), F.sum("_rows").alias("rows")))


def work_sessions(rows: DataFrame, worker: str, at: str, pause_us: int = PAUSE_US) -> DataFrame:
    """(<worker>, start, end, rows): sessions end when the next row comes ``pause_us`` or more later.

    Sessions are found for each day first and then joined across days, so that no task has to
    sort all rows of a very busy worker.
    """
    daily = _joined(rows.select(worker, at, utc_date(at).alias("_day")), [worker, "_day"], F.col(at), F.col(at),
                    F.lit(1).cast("long"), pause_us)
    return _joined(daily, [worker], F.col("start"), F.col("end"), F.col("rows"), pause_us).drop("_session")
