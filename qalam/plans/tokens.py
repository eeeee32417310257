"""Token tables, vocabulary sizes and captions shared by several pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions.text import clean_text, tokenize_lower, tokenize_space, tokenize_whitespace, tokenize_words
from qalam.operators.evaluate import evaluate_once
from qalam.operators.keywords import clean_words
from qalam.operators.snapshot import captions_long
from qalam.plans.base import current

# The analyses this module offers, by name.
ANALYSES = (
    "caption_tokens",
    "vocabulary_size",
    "duplicate_captions",
)

TOKENIZERS = {
    "space": tokenize_space,
    "lower": tokenize_lower,
    "whitespace": tokenize_whitespace,
    "words": tokenize_words,
}


def _tokenized(long: DataFrame, keep=("pair_id",)) -> DataFrame:
    """(keep..., lang, tokenizer, tokens) with one row per caption and tokenizer."""
    variants = F.array(*[F.struct(F.lit(name).alias("tokenizer"), fn("text").alias("tokens"))
                         for name, fn in TOKENIZERS.items()])
    return long.select(*keep, "lang", F.inline(variants))


def caption_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every current caption under each tokenizer, with its 0-based position."""
    long = captions_long(current(spark, base_dir, "caption_en", "caption_ar"), ["pair_id"])
    return _tokenized(long).select("pair_id", "lang", "tokenizer", F.posexplode("tokens").alias("pos", "token"))


def vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens and distinct token strings per language under each tokenizer and the clean-word rule.

    Two aggregations: exact counts per distinct token (combined inside each task
    first), then a sum and a count per (lang, tokenizer).
    """
    cur = current(spark, base_dir, "caption_en", "caption_ar")
    long = captions_long(cur, [])
    tokens = _tokenized(long, keep=()).select("lang", "tokenizer", F.explode("tokens").alias("token"))
    clean = clean_words(cur, keep=()).select("lang", F.lit("clean").alias("tokenizer"), F.col("word").alias("token"))
    per_token = tokens.unionByName(clean).groupBy("lang", "tokenizer", "token").agg(F.count(F.lit(1)).alias("_n"))
    return per_token.groupBy("lang", "tokenizer").agg(
        F.sum("_n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"))


def duplicate_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned caption texts shared by two or more current pairs, per language."""
    long = captions_long(current(spark, base_dir, "caption_en", "caption_ar"), ["pair_id"])
    cleaned = evaluate_once(long, ["pair_id", "lang"], clean_text=clean_text("text")).filter(F.col("clean_text") != "")
    groups = cleaned.groupBy("lang", "clean_text").agg(
        F.count(F.lit(1)).alias("pairs"), F.min("pair_id").alias("first_pair_id"))
    return groups.filter(F.col("pairs") >= 2)
