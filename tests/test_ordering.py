"""Exact ranks and running sums over range slices, against a brute-force computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from qalam.operators.ordering import ordinal_rank, running_total, top_k


def test_ordinal_rank_with_a_hot_group(spark):
    random.seed(7)
    # One group holds most rows, ties on frequency are broken by word.
    rows = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 5)}", f"w{i}", random.randint(1, 20))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, word STRING, frequency BIGINT").repartition(12)
    got = {(r["g"], r["word"]): r["rank"] for r in
           ordinal_rank(df, ["g"], [F.col("frequency").desc(), F.col("word").asc()]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expected.update({(g, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_running_total_without_groups(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k INT, v BIGINT").repartition(9)
    got = {r["k"]: r["s"] for r in running_total(df, [], [F.col("k").asc()], F.col("v"), "s").collect()}
    acc, expected = 0, {}
    for k, v in rows:
        acc += v
        expected[k] = acc
    assert got == expected


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1)],
                               "g STRING, word STRING, frequency BIGINT")
    got = sorted(tuple(r) for r in top_k(df, ["g"], [F.col("frequency").desc(), F.col("word")], 2)
                 .select("g", "word", "rank").collect())
    assert got == [("a", "x", 1), ("a", "y", 2), ("b", "x", 1)]
