"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, base_dir)`` and reads all of ``documents``. The folder of
public tokenizers comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm import (
    compression_classifier,
    fill_in_middle,
    line_dedup,
    packing,
    pieces,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    token_files,
    url_rules,
)
from qalam.operators.ordering import running_total
from qalam.session import checkpoint_root

SHARDS = 8
#: Which sites and which of their languages go into the corpus: (host, path, verdict).
SITE_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _new_folder(spark: SparkSession, kind: str) -> str:
    """A folder of this run in the storage that all executors share."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4()}"


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every text, and the text decoded from them, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_documents(spark, base_dir), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every text, and whether the quality rules keep it."""
    measured = quality_rules.apply_rules(_documents(spark, base_dir).select("doc_id", "text"),
                                         measures=quality_rules.MEASURES)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"),
                           F.isnull("rejected_by").alias("kept"), "rejected_by")


def shared_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text without the lines that ten or more documents share, as a digest."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    index = line_dedup.LineIndex(spark, _new_folder(spark, "line-index"))
    index.insert(docs)
    return index.drop_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded lengths of all texts by source, with the totals for every context length."""
    return token_counts.length_histogram(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every text and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, base_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All texts written to token files and read back: each document's place and a checksum of its ids."""
    folder = _new_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, base_dir), folder, _tokenizer("byte_bpe_50k.json"))
    documents = token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = running_total(documents, [], [F.col("file_order"), F.col("file_start")], F.col("n_tokens"), "stop")
    return placed.select("doc_id", (F.col("stop") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot after a reproducible shuffle; shard sizes differ by one row at most."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = _documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffled_shards(docs, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens."""
    packed = packing.pack_documents(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every text, learned from two thirds of the labels; ``held_out`` marks the others' ids."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = compression_classifier.fit_classifier(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score_column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that decides it."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text rearranged for learning to fill in the middle, and the text restored from it, as digests."""
    arranged = fill_in_middle.fill_in_middle(_documents(spark, base_dir))
    return arranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text().cast("binary"), 256).alias("restored_sha256"))
