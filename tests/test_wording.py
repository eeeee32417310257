"""Predictability of captions and the captions chosen for images, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from qalam.operators.perplexity import perplexities


def test_own_words_are_counted_before_the_totals_are_joined(spark):
    texts = spark.createDataFrame([("en", 1, ["a", "dog"]), ("en", 2, ["a"])], "lang string, pair_id long, words array<string>")
    plan = perplexities(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("Join") < plan.index("Window")


def test_own_words_take_two_sorts_and_no_hash_table(spark):
    texts = spark.createDataFrame([("en", 1, ["a", "dog"]), ("en", 2, ["a"])], "lang string, pair_id long, words array<string>")
    plan = perplexities(texts)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[.*pair_id#", plan)) == 2
    assert not re.findall(r"HashAggregate\(keys=\[[^]]*pair_id#[^]]*word#", plan)
    assert plan.index("ShuffledHashJoin") < plan.index("Sort [")


def test_repeated_and_missing_ids(spark):
    # rows with one id are one text, also those without an id
    rows = [(1, ["a", "b", "a", "b"]), (1, ["a"]), (2, ["b", "a"]), (None, ["a", "c"]), (None, ["c"]), (3, []), (4, None)]
    steps = defaultdict(Counter)
    for doc, words in rows:
        if words:
            steps[doc].update(zip(["|", *words], [*words, "|"]))
    distinct = len({word for own in steps.values() for _, word in own})
    wanted = {}
    for doc, own in steps.items():
        others = sum((other for name, other in steps.items() if name != doc), Counter())
        total = 0
        for (before, word), times in own.items():
            share = (sum(n for (_, w), n in others.items() if w == word) + 1) / (others.total() + distinct)
            known = sum(n for (b, _), n in others.items() if b == before)
            total += times * math.log((others[before, word] / known + share) / 2 if known else share)
        wanted[doc] = (own.total() - 1, pytest.approx(math.exp(-total / own.total())))
    texts = spark.createDataFrame([("en", *row) for row in rows], "lang string, pair_id long, words array<string>")
    assert {row["pair_id"]: (row["words"], row["perplexity"]) for row in perplexities(texts).collect()} == wanted
