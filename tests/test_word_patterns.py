"""Phrases, misspellings and bursts of keywords compared with exhaustive searches."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from qalam.operators.bursts import keyword_bursts
from qalam.operators import phrases
from qalam.operators.phrases import frequent_sequences
from qalam.operators.spelling import likely_misspelt
from qalam.plans import keywords
from tests.helpers import write_caption_pairs


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(3)
    texts = [(lang, i, [rng.choice("aab bc d".split()) for _ in range(rng.randint(1, 9))]) for lang in ("en", "ar") for i in range(150)]
    texts += [("en", 1000 + i, "one long sentence that stays the same".split()) for i in range(12)]
    found = frequent_sequences(spark.createDataFrame(texts, "lang string, id long, words array<string>"), share=0.08)
    wanted = {}
    for lang in ("en", "ar"):
        group = [words for other, _, words in texts if other == lang]
        held = Counter(run for words in group
                       for run in {tuple(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)})
        enough = max(10, math.ceil(0.08 * len(group)))
        wanted |= {(lang, " ".join(run)): (len(run), count) for run, count in held.items() if count >= enough}
    assert {(row["lang"], row["phrase"]): (row["words"], row["texts"]) for row in found.collect()} == wanted


def test_phrases_begin_and_end_with_keywords(spark, scratch):
    base = write_caption_pairs(spark, scratch / "phrases", [(i, ("The dog, and the CAT", "a dog and  the cat!")[i % 2], "") for i in range(11)])
    found = keywords.frequent_phrases(spark, base).collect()
    assert [tuple(row) for row in found] == [("en", "dog and the cat", 4, 11)]


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_misspellings_equal_comparing_all_words(spark):
    rng = random.Random(4)
    frequent = ["".join(rng.choice("abc") for _ in range(rng.randint(3, 14))) for _ in range(40)]
    words = {word: rng.choice([100, 300, 300, 900]) for word in frequent}
    for word in frequent * 12:  # made-up misspellings
        letters = list(word)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        words.setdefault("".join(letters), rng.randint(1, 4))
    words["x" * 30_000] = 1
    found = likely_misspelt(spark.createDataFrame([("en", *item) for item in words.items()], "lang string, word string, frequency long"))
    wanted = {}
    for word, times in words.items():
        reach = 0 if len(word) < 4 else 1 if len(word) <= 7 else 2
        near = [(edit_distance(word, other), -count, other) for other, count in words.items()
                if count >= 100 * times and other != word and abs(len(word) - len(other)) <= reach]
        near = [one for one in near if one[0] <= reach]
        if near:
            edits, count, correction = min(near)
            wanted[word] = (times, correction, -count, edits)
    assert {row["word"]: tuple(row)[2:] for row in found.collect()} == wanted and len(wanted) > 50


def cheapest_days(held, captions):
    """(first, last, captions, weight) of the burst days, trying both states for each day in turn."""
    share, start = sum(held) / sum(captions), math.log(len(captions))

    def cost(r, d, p):
        return -r * math.log(p) - (d - r) * math.log(1 - p)

    best = {False: (0.0, 0, []), True: (math.inf, 0, [])}
    for r, d in zip(held, captions, strict=True):
        best = {burst: min((value + cost(r, d, share * (1 + burst)) + (start if burst and not before else 0), days + burst, [*path, burst])
                           for before, (value, days, path) in best.items()) for burst in (False, True)}
    path = [*min(best.values())[2], False]
    runs, first = [], None
    for day, burst in enumerate(path):
        if burst and first is None:
            first = day
        if not burst and first is not None:
            saved = sum(cost(r, d, share) - cost(r, d, 2 * share) for r, d in zip(held[first:day], captions[first:day], strict=True))
            runs.append((first, day - 1, sum(held[first:day]), pytest.approx(saved)))
            first = None
    return runs


def test_bursts_are_the_cheapest_explanation(spark):
    rng, first = random.Random(5), dt.date(2024, 1, 1)
    rows, held, sizes = [], defaultdict(lambda: [0] * 60), [rng.randint(5, 30) for _ in range(60)]
    for day, size in enumerate(sizes):
        for _ in range(size):
            chance = {"steady": 0.2, "burst": 0.8 if 20 <= day < 26 or day in (40, 41, 43) else 0.05, "rare": 0.01,
                      "common": 0.7, "noisy": rng.choice([0.05, 0.4])}
            words = ["caption", *(word for word, p in chance.items() if rng.random() < p)]
            rows.append(("en", first + dt.timedelta(days=day * 2), words))  # every other day has no captions
            for word in words:
                held[word][day] += 1
    found = defaultdict(list)
    captions = spark.createDataFrame(rows, "lang string, day date, words array<string>")
    for row in keyword_bursts(captions).orderBy("word", "first_day").collect():
        days = [(row[name] - first).days // 2 for name in ("first_day", "last_day")]
        found[row["word"]].append((*days, row["captions"], row["weight"]))
        assert row["weight"] > math.log(60)
    for word, days in held.items():
        assert found[word] == ([] if 2 * sum(days) >= sum(sizes) else cheapest_days(days, sizes))
    assert len(found["burst"]) == 2 and not found["steady"]


def test_no_keywords(spark, scratch):
    base = write_caption_pairs(spark, scratch / "no-keywords", [(1, "the", ""), (2, None, None)])
    for analysis in (keywords.frequent_phrases, keywords.misspelt_keywords, keywords.keyword_bursts):
        assert analysis(spark, base).where(F.lit(True)).count() == 0


def test_phrase_search_keeps_texts_in_place(spark, monkeypatch):
    kept, pin = [], phrases.pin
    monkeypatch.setattr(phrases, "pin", lambda df: kept.append(df) or pin(df))
    texts = [("en", i, ["red", "old", "car"]) for i in range(12)]
    found = frequent_sequences(spark.createDataFrame(texts, "lang string, id long, words array<string>"))
    assert sorted(row["phrase"] for row in found.collect()) == ["old car", "red old", "red old car"]
    assert not any("id" in df.columns for df in kept)
    for df in kept:  # texts are shuffled once, when they are stored, and then only counts are
        steps = df._jdf.queryExecution().executedPlan().toString().partition("InMemoryTableScan")[0]
        assert not any("id#" in line for line in steps.splitlines() if "Exchange hashpartitioning" in line)


def test_each_step_of_the_phrase_search_reads_one_stored_table(spark, monkeypatch):
    kept, pin = [], phrases.pin
    monkeypatch.setattr(phrases, "pin", lambda df: kept.append(df._jdf.queryExecution().executedPlan().toString()) or pin(df))
    texts = [("en", i, ["red", "old", "car"]) for i in range(12)]
    frequent_sequences(spark.createDataFrame(texts, "lang string, id long, words array<string>"))
    words, pairs, *longer = kept
    assert "InMemoryTableScan" not in words
    assert pairs.count("InMemoryTableScan") == 1 and "Window" not in pairs
    assert longer


def test_phrases_of_odd_texts(spark):
    # a repeated phrase counts once for each text, a missing word parts its neighbours, one word is no phrase
    texts = [("en", i, ["a", "b", "a", "b"]) for i in range(10)] + [("en", 10 + i, ["a", None, "b"]) for i in range(10)]
    texts += [("ar", None, ["a", "b"]), ("ar", 1, ["b"])] + [(None, i, ["a", "b"]) for i in range(10)]
    found = frequent_sequences(spark.createDataFrame(texts, "lang string, id long, words array<string>"))
    assert {(row["lang"], row["phrase"], row["texts"]) for row in found.collect()} == {
        ("en", "a b", 10), ("en", "b a", 10), ("en", "a b a", 10), ("en", "b a b", 10), ("en", "a b a b", 10)}
