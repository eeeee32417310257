"""Reproducible random sharding by a permutation of row numbers.

A Feistel network with a few keyed rounds permutes the numbers of a power-of-four range;
walking on from numbers beyond the table leaves a permutation of its rows. Shard and slot
follow from a row's number, the table's size and the seed alone, and can be undone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.operators.ordering import running_total

_ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A pseudo-random 64-bit function of each value and the key."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _feistel(numbers: np.ndarray, half: int, keys: list[int]) -> np.ndarray:
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = numbers >> shift, numbers & mask
    for key in keys:
        left, right = right, left ^ _mixed(right, key) & mask
    return right << shift | left  # swapped, so that the keys in reverse order undo it


def permuted(rows: np.ndarray, total: int, seed: int, undo: bool = False) -> np.ndarray:
    """The place of each row number below ``total`` in the shuffled order, or with ``undo`` the row at each place."""
    keys = [seed * _ROUNDS + i for i in range(_ROUNDS)][::-1 if undo else 1]
    half = (max(total - 1, 1).bit_length() + 1) // 2
    places = _feistel(np.asarray(rows, np.uint64), half, keys)
    while (beyond := places >= total).any():
        places[beyond] = _feistel(places[beyond], half, keys)
    return places.astype(np.int64)


def shuffled_shards(docs: DataFrame, order_by: list[str], shards: int = 8, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place in the shard from 0 without gaps.

    Rows are numbered in the order of ``order_by`` (nulls first), permuted, and dealt out in
    turn, so the shards' row counts differ by one at most. Rows that tie in ``order_by`` are
    numbered in any order; name enough columns to tell rows apart for a reproducible result.
    Columns named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    numbered = running_total(docs.drop("shard", "slot"), [], [F.col(c) for c in order_by], F.lit(1).cast("long"), "_row")
    total = docs.count()

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permuted(rows.to_numpy(), total, seed))

    return (numbered.withColumn("_place", place(F.col("_row") - 1))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)})
            .drop("_row", "_place"))
