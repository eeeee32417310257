"""Top-k per group and exact ranks over data too large for one task.

``top_k`` relies on Spark's window group limit: for ``row_number() <= k`` the
optimizer keeps only the first k rows per group inside every map task before the
shuffle, so a group with a billion rows sends at most k rows per task onward.

``running_total`` computes an exact running sum (or, with value 1, an exact
1-based position) in a global order within groups of any size. A window
partitioned by the group would pull a whole group into one task; instead the rows
are range-partitioned into slices of bounded size, totals per slice are summed in
slice order (a table with one row per slice), and each row adds its slice's offset
to a running sum inside its slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.session import pin

_SLICE_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, partition_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order_cols`` (which must break ties for a stable result)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def slice_in_order(df: DataFrame, group_cols: list[str], order_cols: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by (group, order), numbered within their slice, materialised.

    Adds ``_seq`` (increasing in order within a slice) and ``_slice`` (the slice index,
    slices ascending in order). The result is pinned so every later pass sees the same
    rows in the same slices.
    """
    keys = [F.col(c) for c in group_cols]
    ordered = (
        df.repartitionByRange(*keys, *order_cols)
        .sortWithinPartitions(*keys, *order_cols)
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    return pin(ordered).withColumn("_slice", F.shiftright("_seq", _SLICE_BITS))


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[Column], value: Column,
                  out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the group up to and including this one.

    ``order_cols`` must order rows within a group totally. No group is ever held in
    one task: every task sees one range slice, and the per-slice totals table has at
    most (slices + groups) rows.
    """
    keys = list(group_cols)
    ordered = slice_in_order(df.withColumn("_value", value), keys, order_cols)
    slice_keys = keys + ["_slice"]
    slices = ordered.groupBy(*slice_keys).agg(F.sum("_value").alias("_slice_sum"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)))
    within = Window.partitionBy(*slice_keys).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ordered.join(slices.select(*slice_keys, "_offset"), slice_keys)
        .withColumn(out, F.col("_offset") + F.sum("_value").over(within))
        .drop("_value", "_seq", "_slice", "_offset")
    )


def ordinal_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column], out: str = "rank",
                 start: int = 1) -> DataFrame:
    """Exact position of each row within its group in the given total order (``start``-based)."""
    ranked = running_total(df, group_cols, order_cols, F.lit(1).cast("long"), out)
    return ranked.withColumn(out, (F.col(out) - 1 + start).cast("int"))
