"""Learned word translations compared with a plain loop over all word pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from qalam.operators.overlap import bleu, count_sequences
from qalam.session import pin


def learned(texts, rounds=5):
    """Chances p[a, e] after some rounds, from (en, ar) word sets."""
    chance = defaultdict(lambda: 1.0)
    for _ in range(rounds):
        credit, total = defaultdict(float), defaultdict(float)
        for en, ar in texts:
            for a in ar:
                shared = sum(chance[a, e] for e in en)
                for e in en:
                    credit[a, e] += chance[a, e] / shared
                    total[e] += chance[a, e] / shared
        chance = {(a, e): value / total[e] for (a, e), value in credit.items()}
    return chance


def test_bleu_sends_no_word_sequences(spark):
    texts = spark.createDataFrame([(1, 1, "x", ["a", "b"], True), (2, 1, "x", ["a", "b"], False)],
                                  "id long, topic long, kind string, words array<string>, is_reference boolean")
    found = bleu(texts, "topic", ["kind"])
    assert found.first()["precision_2"] == 1.0
    assert "xxhash64" in found._jdf.queryExecution().optimizedPlan().toString()


def test_sequences_are_counted_inside_each_text(spark):
    rows = [(1, ["a", "a", "a", "b"]), (2, ["b"]), (2, ["b"]), (None, ["b"]), (3, []), (4, None)]
    texts = spark.createDataFrame(rows, "topic long, words array<string>")
    found = Counter((row["topic"], row["n"], row["times"]) for row in count_sequences(texts, ["topic"], 2).collect())
    assert found == Counter({(1, 1, 3): 1, (1, 1, 1): 1, (1, 2, 2): 1, (1, 2, 1): 1, (2, 1, 1): 2, (None, 1, 1): 1})
    texts = texts.selectExpr("1L as id", "topic", "'x' as kind", "words", "topic = 1 as is_reference")
    plan = bleu(texts, "topic", ["kind"])._jdf.queryExecution().executedPlan().toString()
    sequences = re.findall(r"HashAggregate\(keys=\[(.*?)\].*(?:max|count)\(", plan)
    assert sequences and not any(re.search(r"\bid#|kind#.*(run|sequence)#", keys) for keys in sequences)


def test_bleu_of_many_texts_of_one_topic(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice("xy"), [rng.choice("aabc") for _ in range(rng.randint(1, 9))],
             rng.random() < 0.4) for i in range(120)]

    def runs(words, n):
        return Counter(tuple(words[at:at + n]) for at in range(len(words) - n + 1))

    wanted = {}
    references = defaultdict(list)
    for _, topic, _, words, is_reference in rows:
        if is_reference and topic:
            references[topic].append(words)
    for kind in "xy":
        texts = [(words, references[topic]) for _, topic, other, words, is_reference in rows
                 if other == kind and not is_reference and topic in references]
        wanted[kind] = [len(texts), *(pytest.approx(
            sum(min(times, max(runs(one, n)[run] for one in known)) for words, known in texts for run, times in runs(words, n).items())
            / sum(runs(words, n).total() for words, _ in texts)) for n in range(1, 5))]
    texts = spark.createDataFrame(rows, "id long, topic long, kind string, words array<string>, is_reference boolean")
    assert {row["kind"]: list(row)[1:6] for row in bleu(texts, "topic", ["kind"]).collect()} == wanted
