"""Approximate answers in one pass with small, mergeable state, for corpora too big for exact ones.

* distinct counts: a HyperLogLog sketch with 2^16 buckets (``hll_sketch_agg``),
  relative standard error about 0.4%, so a 3% error is over seven standard errors
  away; the sketches are binary values that can be stored and unioned later;
* quantiles: ``percentile_approx`` with accuracy 10,000 (rank error at most n/10,000),
  always returning a value that occurs;
* top keywords: the frequent-items sketch behind ``approx_top_k``, tracking 10,000
  items, whose count error is at most 3.5/10,000 of the tokens seen.

Every sketch is built partially inside each task and merged after one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions.text import clean_text
from qalam.operators.evaluate import evaluate_once
from qalam.operators.keywords import clean_keywords, clean_words
from qalam.operators.lengths import lengths_long
from qalam.operators.ordering import top_k
from qalam.operators.snapshot import captions_long
from qalam.plans.base import complete_lengths, current

# The analyses this module offers, by name.
ANALYSES = (
    "vocabulary_size_approx",
    "distinct_captions_approx",
    "caption_length_quantiles_approx",
    "keywords_topk_approx",
)

HLL_LG_BUCKETS = 16
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOPK_ITEMS_TRACKED = 10_000


def vocabulary_size_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned words per language (stop words included)."""
    words = clean_words(current(spark, base_dir, "caption_en", "caption_ar"), keep=())
    return words.groupBy("lang").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_BUCKETS)).alias("distinct_words"))


def distinct_captions_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact caption counts and estimated distinct cleaned texts per collection and language."""
    long = captions_long(current(spark, base_dir, "caption_en", "caption_ar", "collection_id"), ["collection_id"])
    cleaned = evaluate_once(long, ["collection_id", "lang"], t=clean_text("text")).filter(F.col("t") != "")
    agg = cleaned.groupBy("collection_id", "lang").agg(
        F.count(F.lit(1)).alias("captions"), F.hll_sketch_estimate(F.hll_sketch_agg("t", HLL_LG_BUCKETS)).alias("_est"))
    return agg.select("collection_id", "lang", "captions",
                      F.least("_est", "captions").cast("long").alias("distinct_texts"))


def caption_length_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of whitespace word counts per language."""
    lengths = lengths_long(complete_lengths(spark, base_dir))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = lengths.groupBy("lang").agg(F.percentile_approx("length", qs, QUANTILE_ACCURACY).alias("_v"))
    return agg.select("lang", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("length_at")))).select(
        "lang", F.col("q").cast("double").alias("q"), F.col("length_at").cast("int").alias("length_at"))


def keywords_topk_approx(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Approximate top-k cleaned keywords per language from a frequent-items sketch."""
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar"), keep=())
    sketch = words.groupBy("lang").agg(
        F.expr(f"approx_top_k(word, {k}, {TOPK_ITEMS_TRACKED})").alias("_top"))
    items = sketch.select("lang", F.inline("_top")).select(
        "lang", F.col("item").alias("word"), F.col("count").cast("long").alias("frequency"))
    return top_k(items, ["lang"], [F.col("frequency").desc(), F.col("word").asc()], k).select(
        "lang", "rank", "word", "frequency")
