"""Approximate analyses stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qalam.operators.keywords import clean_keywords, clean_words
from qalam.operators.lengths import lengths_long
from qalam.plans import sketches
from qalam.plans.base import complete_lengths, current
from qalam.functions.text import clean_text
from qalam.operators.snapshot import captions_long

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_vocabulary_size_within_three_percent(spark, data_dir, folder):
    base = str(data_dir / folder)
    exact = {r["lang"]: r["n"] for r in clean_words(current(spark, base, "caption_en", "caption_ar"), keep=())
             .groupBy("lang").agg(F.countDistinct("word").alias("n")).collect()}
    approx = {r["lang"]: r["distinct_words"] for r in sketches.vocabulary_size_approx(spark, base).collect()}
    assert set(approx) == set(exact)
    for lang, n in exact.items():
        assert abs(approx[lang] - n) <= 0.03 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_captions_within_three_percent(spark, data_dir, folder):
    base = str(data_dir / folder)
    long = captions_long(current(spark, base, "caption_en", "caption_ar", "collection_id"), ["collection_id"])
    texts = long.select("collection_id", "lang", clean_text("text").alias("t")).filter("t <> ''")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in texts.groupBy("collection_id", "lang").agg(
        F.count("*"), F.countDistinct("t")).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in sketches.distinct_captions_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (captions, distinct) in exact.items():
        assert got[key][0] == captions
        assert got[key][1] <= captions and abs(got[key][1] - distinct) <= 0.03 * distinct


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_dir, folder):
    base = str(data_dir / folder)
    lengths = {}
    for r in lengths_long(complete_lengths(spark, base)).collect():
        lengths.setdefault(r["lang"], []).append(r["length"])
    got = sketches.caption_length_quantiles_approx(spark, base).collect()
    assert len(got) == 3 * len(lengths)
    for r in got:
        values = lengths[r["lang"]]
        n = len(values)
        assert r["length_at"] in values
        assert sum(v < r["length_at"] for v in values) <= r["q"] * n + 0.01 * n
        assert sum(v <= r["length_at"] for v in values) >= r["q"] * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_topk_within_count_error(spark, data_dir, folder):
    base = str(data_dir / folder)
    words = clean_keywords(current(spark, base, "caption_en", "caption_ar"), keep=())
    exact = {}
    for r in words.groupBy("lang", "word").count().collect():
        exact.setdefault(r["lang"], {})[r["word"]] = r["count"]
    got = sketches.keywords_topk_approx(spark, base).collect()
    for lang, counts in exact.items():
        total = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        rows = [r for r in got if r["lang"] == lang]
        assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
        returned = {r["word"] for r in rows}
        for r in rows:
            assert abs(r["frequency"] - counts[r["word"]]) <= 0.001 * total
            assert counts[r["word"]] >= tenth - 0.002 * total
        for word, c in counts.items():
            if c > tenth + 0.002 * total:
                assert word in returned
