"""Hard negatives compared with scoring all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalam.llm import hard_negatives
from qalam.llm.hard_negatives import CodedVectors, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, lane string"


def all_pairs(rows, every, positives=5, negatives=3):
    known = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and len(vector) == 70 and all(x is not None and abs(x) < 16384 for x in vector):
            row = (label, tuple(int(np.floor(np.float64(np.float32(x)) * 256)) for x in vector))
            known[vec_id] = min(row, known.get(vec_id, row))
    found = set()
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i) for i, (_, other) in known.items())
        same = [(-score, i) for score, i in scores if known[i][0] == label and i != anchor][:positives]
        for best, positive in same:
            near = [(-score, i) for score, i in scores
                    if known[i][0] != label and 50 * best <= 100 * -score <= 95 * best][:negatives]
            found |= {(anchor, positive, rank, i, best, score) for rank, (score, i) in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Vectors of 70 components near a few centres, with ties, copies and rows that take no part."""
    random = np.random.default_rng(5)
    centres = random.standard_normal((4, 70))
    made = [(i, int(random.integers(3)), (centres[i % 4] + random.standard_normal(70)).tolist()) for i in range(400)]
    made += [(400 + i, i % 3, made[8][2]) for i in range(12)] + [made[0], (0, 0, made[3][2])]
    odd = [float("nan"), float("inf"), 20000.0, None]
    made += [(500 + i, 1, [x, *made[1][2][1:]]) for i, x in enumerate(odd)]
    return made + [(600, None, made[2][2]), (601, 1, None), (602, 1, [1.0]), (603, 2, []), (None, 1, made[2][2]), (604, 1, [0.0] * 70)]


@pytest.mark.parametrize("lane_rows", [32_768, 60])
def test_equals_all_pairs(spark, rows, monkeypatch, lane_rows):
    monkeypatch.setattr(hard_negatives, "LANE_ROWS", lane_rows)
    vectors = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    found = [tuple(row) for row in mine_hard_negatives(vectors, F.col("id") % 4 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == all_pairs(rows, 4)


def test_scores_lie_in_their_intervals(rows):
    vectors = np.array([row[2] for row in rows[:400]]) * 256 // 1
    coded = CodedVectors(np.arange(400), np.zeros(400, int), vectors.astype(np.int64))
    lower, upper = coded.intervals(slice(0, 400), coded, slice(0, 400))
    scores = vectors @ vectors.T
    assert (lower <= scores).all() and (scores <= upper).all()
    assert np.median(upper - lower) < 0.8 * np.median(np.diag(scores))


def test_nothing_to_mine(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("id") % 4 == 0).count() == 0
    one_label = spark.createDataFrame([(i, 1, rows[i][2], "x", "y") for i in range(9)], SCHEMA)
    assert mine_hard_negatives(one_label, F.lit(True)).count() == 0
