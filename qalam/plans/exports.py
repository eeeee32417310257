"""Analyses of the partner's CSV export files and of their overlap with the caption store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions.text import clean_text, space_count, word_count
from qalam.operators.evaluate import evaluate_once
from qalam.operators.tfidf import (
    caption_terms,
    doc_counts,
    l2_normalize,
    smooth_idf_plus_one,
    term_stats,
    with_idf,
    weighted,
)
from qalam.operators.ordering import running_total
from qalam.plans.base import complete, current_values
from qalam.session import pin
from qalam.sources.export import fault, parse_lines_default, parse_records, valid_records
from qalam.sources.tables import caption_pairs, export_lines, images

_RECORD_KEY = ("file_id", "line_no")

# The analyses this module offers, by name.
ANALYSES = (
    "export_csv_records",
    "export_csv_records_default",
    "mean_length_space_csv_default",
    "mean_length_whitespace_export",
    "export_store_overlap",
    "export_tfidf_scores",
    "partner_caption_load",
)


def _captions_digest() -> Column:
    """SHA-256 of both cleaned captions; NULL if one is missing."""
    # cleaned text holds no control character but whitespace, so U+0000 parts the two
    return F.sha2(F.concat(clean_text("caption_en"), F.lit("\0"), clean_text("caption_ar")).cast("binary"), 256)


def export_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed caption records of the export files; malformed records are left to the quarantine."""
    return valid_records(parse_records(export_lines(spark, base_dir)))


def export_csv_records_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export files as Spark's default CSV reader sees them: one record per line, NA kept as text."""
    return parse_lines_default(export_lines(spark, base_dir))


def mean_length_space_csv_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-space mean caption lengths over the export files read with the default CSV dialect."""
    records = parse_lines_default(export_lines(spark, base_dir))
    both = records.filter(F.col("caption_en").isNotNull() & F.col("caption_ar").isNotNull())
    return both.agg(F.avg(space_count("caption_en")).alias("avg_length_en"),
                    F.avg(space_count("caption_ar")).alias("avg_length_ar"))


def mean_length_whitespace_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-word mean caption lengths straight from the export files (standard dialect, all records)."""
    records = parse_records(export_lines(spark, base_dir))
    both = records.filter(F.col("caption_en").isNotNull() & F.col("caption_ar").isNotNull())
    return both.agg(F.avg(word_count("caption_en")).alias("avg_length_en"),
                    F.avg(word_count("caption_ar")).alias("avg_length_ar"))


def export_store_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export records whose cleaned English and Arabic captions both equal those of a current store pair."""
    records = evaluate_once(export_csv_records(spark, base_dir).withColumnRenamed("pair_id", "export_pair_id"),
                            [*_RECORD_KEY, "export_pair_id"], digest=_captions_digest())
    store = current_values(spark, base_dir, digest=_captions_digest())
    present = F.col("digest").isNotNull()
    return records.where(present).join(store.where(present), "digest").select(*_RECORD_KEY, "export_pair_id", "pair_id")


def export_tfidf_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export captions weighted with the document TF-IDF model fitted on the store's complete pairs."""
    docs = complete(spark, base_dir)
    stats = with_idf(term_stats(caption_terms(docs)), doc_counts(docs), smooth_idf_plus_one)
    records = export_csv_records(spark, base_dir)
    return l2_normalize(weighted(caption_terms(records, _RECORD_KEY), stats), _RECORD_KEY)


def judge_partner_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the export files with the ``reason`` why it isn't loaded; NULL for those to load.

    Reasons, the first that applies: those of malformed records, ``superseded`` (a later record
    has the same partner id), ``missing_caption``, ``unknown_image`` and ``in_store`` (a
    current pair has the same two captions after cleaning). The result is materialised.
    """
    parsed = pin(parse_records(export_lines(spark, base_dir)).withColumn("fault", fault()))
    place = ["file_id", "line_no"]
    latest = (valid_records(parsed).groupBy("pair_id").agg(F.max(F.struct(*place)).alias("last"))
              .select("last.*", F.lit(True).alias("is_latest")))
    ids = {name: F.col(name).try_cast("bigint") for name in ("pair_id", "image_id")}
    records = evaluate_once(parsed.withColumns(ids).withColumnRenamed("pair_id", "partner_pair_id"),
                            [*place, "text", "fault", "partner_pair_id", "image_id", "caption_en", "caption_ar"],
                            digest=_captions_digest())
    store = current_values(spark, base_dir, digest=_captions_digest()).select("digest").distinct()
    known = images(spark, base_dir).select("image_id", "collection_id", F.lit(True).alias("has_image"))
    reason = (F.when(F.col("fault").isNotNull(), F.col("fault"))
              .when(F.col("is_latest").isNull(), "superseded")
              .when(F.col("digest").isNull(), "missing_caption")
              .when(F.col("has_image").isNull(), "unknown_image")
              .when(F.col("in_store").isNotNull(), "in_store"))
    return pin(records.join(latest, place, "left").join(known, "image_id", "left")
               .join(store.withColumn("in_store", F.lit(True)), "digest", "left")
               .select(*place, "text", "partner_pair_id", "image_id", "collection_id", "caption_en", "caption_ar",
                       reason.alias("reason")))


def new_partner_pairs(spark: SparkSession, base_dir: str, judged: DataFrame) -> DataFrame:
    """The records to load with a ``pair_id`` each, counted on from the store's highest in order of the partner's ids."""
    highest = caption_pairs(spark, base_dir).agg(F.max("pair_id")).first()[0] or 0
    loaded = judged.where("reason is null").select("partner_pair_id", "image_id", "collection_id", "caption_en", "caption_ar")
    numbered = running_total(loaded, [], [F.col("partner_pair_id").asc()], F.lit(1).cast("long"), "number")
    return numbered.select("partner_pair_id", (F.lit(highest) + F.col("number")).alias("pair_id"),
                           "image_id", "collection_id", "caption_en", "caption_ar")


def partner_caption_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete pairs of the export files that the store lacks, with their image's collection and a new store id."""
    return new_partner_pairs(spark, base_dir, judge_partner_records(spark, base_dir))
