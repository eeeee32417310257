"""How sophisticated the vocabulary is: corpus-level and per-caption TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions.text import round_weights, weights_to_text
from qalam.operators.ordering import ordinal_rank, top_k
from qalam.operators.snapshot import captions_long, pivot_langs
from qalam.operators.tfidf import (
    dense_vectors,
    doc_counts,
    document_weights,
    drop_low_weights,
    lower_terms,
    matrix_mean,
    shared_terms,
    term_stats,
    top_vocabulary,
    with_idf,
    word_terms,
)
from qalam.plans.base import complete

VOCABULARY_SIZE = 1000
SAMPLE_SIZE = 10

# The analyses this module offers, by name.
ANALYSES = (
    "lexical_sophistication",
    "tfidf_vocabulary",
    "caption_tfidf_weights",
    "lexical_sophistication_by_collection",
    "document_tfidf",
    "document_tfidf_sample",
    "document_tfidf_dense_sample",
    "tfidf_matrix_cells",
    "vocabulary_index",
    "caption_top_terms",
)


def fitted_vocabulary(docs: DataFrame, size: int = VOCABULARY_SIZE, group_cols=()) -> DataFrame:
    """(group..., lang, term, term_index, corpus_freq, doc_freq, n, idf) of the corpus-level model."""
    vocab = top_vocabulary(term_stats(lower_terms(docs, group_cols), group_cols), size, group_cols)
    return with_idf(vocab, doc_counts(docs, group_cols), group_cols=group_cols, small_counts=not group_cols)


def lexical_sophistication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every cell of the caption-by-term TF-IDF matrix per language (1,000-term vocabulary)."""
    means = matrix_mean(fitted_vocabulary(complete(spark, base_dir)))
    return pivot_langs(means, {"avg_tfidf": "value"})


def tfidf_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted per-language vocabulary behind lexical_sophistication, with frequencies and IDF."""
    return fitted_vocabulary(complete(spark, base_dir)).select(
        "lang", "term", "term_index", "corpus_freq", "doc_freq", "idf")


def caption_tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per caption and vocabulary term present: tf and the unnormalised weight tf * idf."""
    docs = complete(spark, base_dir)
    tf = shared_terms(lower_terms(docs))
    vocab = with_idf(top_vocabulary(term_stats(tf), VOCABULARY_SIZE), doc_counts(docs)).select("lang", "term", "idf")
    # At most VOCABULARY_SIZE terms per language: a bounded broadcast.
    return tf.join(F.broadcast(vocab), ["lang", "term"]).select(
        "pair_id", "lang", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"))


def lexical_sophistication_by_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """lexical_sophistication fitted separately inside each image collection."""
    docs = complete(spark, base_dir, "collection_id")
    means = matrix_mean(fitted_vocabulary(docs, group_cols=("collection_id",)), ("collection_id",))
    pairs = docs.groupBy("collection_id").agg(F.count(F.lit(1)).alias("pairs"))
    values = pivot_langs(means, {"avg_tfidf": "value"}, keys=("collection_id",))
    return pairs.join(values, "collection_id", "left").select("collection_id", "pairs", "avg_tfidf_en", "avg_tfidf_ar")


def document_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights of every term of every complete pair, fitted on the whole table."""
    return document_weights(complete(spark, base_dir))


def sample_pairs(spark: SparkSession, base_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The ``n`` complete pairs with the lowest pair_id (a top-n, not a sort of the table)."""
    return complete(spark, base_dir).orderBy("pair_id").limit(n)


def document_tfidf_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights for the first 10 complete pairs, fitted on those 10 alone."""
    return document_weights(sample_pairs(spark, base_dir))


def _sample_vectors(spark: SparkSession, base_dir: str):
    sample = sample_pairs(spark, base_dir)
    captions = captions_long(sample, ["pair_id"], text="caption")
    return dense_vectors(document_weights(sample), captions)


def document_tfidf_dense_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sampled pair and language with its caption, dense weights (6 decimals) and their text form."""
    vectors, _ = _sample_vectors(spark, base_dir)
    rounded = round_weights("weights")
    return vectors.select("pair_id", "lang", "caption", rounded.alias("weights"),
                          weights_to_text(rounded).alias("weights_text"))


def tfidf_matrix_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the sample's caption-by-term matrix, zeros included."""
    vectors, vocab = _sample_vectors(spark, base_dir)
    cells = vectors.select("pair_id", "lang", F.posexplode("weights").alias("term_index", "weight"))
    return cells.join(vocab, ["lang", "term_index"]).select("pair_id", "lang", "term_index", "term", "weight")


def vocabulary_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct word-tokenizer term per language, numbered from 0 in code-point order."""
    terms = word_terms(complete(spark, base_dir)).select("lang", "term").distinct()
    return ordinal_rank(terms, ["lang"], [F.col("term").asc()], out="term_index", start=0).select(
        "lang", "term", "term_index")


def caption_top_terms(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Automatic tags: the k highest-weighted document_tfidf terms of every complete caption."""
    weights = drop_low_weights(document_weights(complete(spark, base_dir)), k)
    top = top_k(weights, ["pair_id", "lang"], [F.col("weight").desc(), F.col("term").asc()], k)
    return top.select("pair_id", "lang", "rank", "term", "weight")
