"""Data-quality reports on the caption store: completeness, validity, orphans, arrival delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.functions import patterns as P
from qalam.functions.text import is_blank, utc_date, word_count
from qalam.operators import coverage, snapshot
from qalam.operators.lengths import caption_lengths
from qalam.operators.sessions import work_sessions
from qalam.operators.snapshot import both_present, distinct_revisions
from qalam.plans.base import current, current_values
from qalam.sources.tables import annotators, caption_pairs, collections, images

CURRENT_COLUMNS = ["pair_id", "revision", "image_id", "collection_id", "annotator_id", "caption_en",
                   "caption_ar", "translation", "created_at", "ingested_at"]

# The analyses this module offers, by name.
ANALYSES = (
    "current_captions",
    "complete_pairs",
    "clean_captions",
    "missing_caption_report",
    "caption_validation",
    "orphan_captions",
    "captions_per_image",
    "images_below_caption_target",
    "annotator_caption_stats",
    "late_arrivals",
    "script_mix_report",
    "revision_changes",
    "caption_history",
    "caption_quality_score_by_annotator",
    "coverage_cube",
    "annotator_sessions",
)

# Rules that ``broken_rules`` checks.
REASONS = ("missing_en", "missing_ar", "blank_en", "blank_ar", "arabic_in_en", "no_arabic_in_ar", "too_long_en",
           "too_long_ar")


def current_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot of the store: the highest revision of every pair, copies removed, all columns unchanged."""
    return current(spark, base_dir, *CURRENT_COLUMNS).select(*CURRENT_COLUMNS)


def complete_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current pairs with both captions present (blank ones included), captions unchanged."""
    return snapshot.complete_pairs(current(spark, base_dir, "caption_en", "caption_ar")).select(
        "pair_id", "caption_en", "caption_ar")


def clean_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current caption cleaned: punctuation, digits and marks deleted, trimmed, lower-cased."""
    from qalam.functions.text import clean_text

    cur = current(spark, base_dir, "caption_en", "caption_ar")
    return cur.select("pair_id", clean_text("caption_en").alias("clean_en"), clean_text("caption_ar").alias("clean_ar"))


def missing_caption_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection: pairs, missing and blank captions per language, and complete pairs."""
    # NULL for a missing caption
    blank = {f"{lang}_blank": F.when(F.col(column).isNotNull(), is_blank(F.col(column)))
             for lang, column in snapshot.LANG_COLUMNS}
    cur = current_values(spark, base_dir, "collection_id", **blank)
    return cur.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("en_blank").isNull()).alias("missing_en"),
        F.count_if("en_blank").alias("blank_en"),
        F.count_if(F.col("ar_blank").isNull()).alias("missing_ar"),
        F.count_if("ar_blank").alias("blank_ar"),
        F.count_if(both_present("en_blank", "ar_blank")).alias("complete"),
    )


def broken_rules(max_words: int = 200) -> Column:
    """Every rule that a row's captions break (an empty array for a valid pair)."""
    en, ar = F.col("caption_en"), F.col("caption_ar")
    rules = [
        ("missing_en", en.isNull()),
        ("missing_ar", ar.isNull()),
        ("blank_en", is_blank(en)),
        ("blank_ar", is_blank(ar)),
        ("arabic_in_en", en.rlike(P.ARABIC_CHAR)),
        ("no_arabic_in_ar", ar.isNotNull() & ~is_blank(ar) & ~ar.rlike(P.ARABIC_CHAR)),
        ("too_long_en", word_count(en) > max_words),
        ("too_long_ar", word_count(ar) > max_words),
    ]
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda r: r.isNotNull())


def validation_reasons(cur: DataFrame, max_words: int = 200) -> DataFrame:
    """Add ``reasons``: every rule a current pair breaks (an empty array for a valid pair)."""
    return cur.withColumn("reasons", broken_rules(max_words))


def caption_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per failing current pair and reason; ``jobs`` also writes the clean and quarantine tables."""
    checked = current_values(spark, base_dir, reasons=broken_rules())
    return checked.select("pair_id", F.explode("reasons").alias("reason"))


def orphan_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current pairs naming an image that the image table does not hold."""
    cur = current(spark, base_dir, "image_id", "collection_id")
    known = images(spark, base_dir).select("image_id")
    return cur.join(known, "image_id", "left_anti").select("pair_id", "image_id", "collection_id")


def captions_per_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per image in either table: current pairs, complete pairs and whether the image table holds it."""
    cur = current_values(spark, base_dir, "image_id", complete=both_present())
    counts = cur.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("complete").alias("complete_pairs"))
    known = images(spark, base_dir).select("image_id", F.lit(True).alias("in_images"))
    return counts.join(known, "image_id", "full").select(
        "image_id",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("complete_pairs", F.lit(0)).cast("long").alias("complete_pairs"),
        F.coalesce("in_images", F.lit(False)).alias("in_images"),
    )


def images_below_caption_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images with fewer complete current pairs than their collection's caption target."""
    targets = F.broadcast(collections(spark, base_dir).filter(F.col("captions_per_image").isNotNull())
                          .select("collection_id", F.col("captions_per_image").alias("target")))
    imgs = images(spark, base_dir).select("image_id", "collection_id").join(targets, "collection_id")
    done = (current_values(spark, base_dir, "image_id", complete=both_present()).where("complete")
            .groupBy("image_id").agg(F.count(F.lit(1)).alias("complete_pairs")))
    return (
        imgs.join(done, "image_id", "left")
        .withColumn("complete_pairs", F.coalesce("complete_pairs", F.lit(0)).cast("long"))
        .filter(F.col("complete_pairs") < F.col("target"))
        .select("image_id", "collection_id", "target", "complete_pairs")
    )


def annotator_caption_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotator: pairs, complete pairs and mean caption lengths, with kind and native language."""
    cur = current_values(spark, base_dir, "annotator_id", **caption_lengths()).filter(F.col("annotator_id").isNotNull())
    stats = cur.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(both_present("en_length", "ar_length")).alias("complete_pairs"),
        F.avg("en_length").alias("avg_length_en"),
        F.avg("ar_length").alias("avg_length_ar"),
    )
    profile = annotators(spark, base_dir).select("annotator_id", "kind", "native_language")
    return stats.join(profile, "annotator_id", "left").select(
        "annotator_id", "kind", "native_language", "pairs", "complete_pairs", "avg_length_en", "avg_length_ar")


def late_arrivals(spark: SparkSession, base_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of writing: revisions, those arriving over a day late, and the worst delay in seconds."""
    revs = distinct_revisions(caption_pairs(spark, base_dir).select("pair_id", "revision", "created_at", "ingested_at"))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    revs = revs.select(utc_date("created_at").alias("day"), delay_us.alias("_delay_us"))
    return revs.groupBy("day").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(F.col("_delay_us") > late_after_seconds * 1_000_000).alias("late_revisions"),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def script_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of current captions by dominant script per caption column: latin, arabic, mixed or none."""
    from qalam.operators.snapshot import captions_long

    def script(column: str) -> Column:
        latin, arabic = F.col(column).rlike(P.LATIN_LETTER), F.col(column).rlike(P.ARABIC_LETTER)
        return (F.when(latin & arabic, "mixed").when(latin, "latin").when(arabic, "arabic")
                .when(F.col(column).isNotNull(), "none"))

    columns = ("caption_en", "caption_ar")
    cur = current_values(spark, base_dir, **{f"{c}_script": script(c) for c in columns})
    long = captions_long(cur, keep=(), columns=[(c, f"{c}_script") for c in columns], text="script")
    return long.groupBy(F.col("lang").alias("source_column"), "script").agg(
        F.count(F.lit(1)).alias("captions"))


def _comparable(text):
    """Text with whitespace runs collapsed to one space, trimmed and lower-cased."""
    collapsed = F.regexp_replace(F.btrim(text, F.lit(P.WS_CHARS)), "[" + P.WS_CLASS + "]++", " ")
    return F.lower(collapsed)


def revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each revision after the first did to each caption, compared with the revision before it.

    ``change`` is 'unchanged', 'blanked' (had words, now NULL or blank), 'filled' (was
    NULL or blank, now has words), 'spacing_or_case' (same words once whitespace runs
    and case are ignored) or 'rewritten'. The window per pair holds only its
    revisions, a handful of rows.
    """
    from qalam.operators.snapshot import captions_long

    # one shuffle by pair serves both the distinct, which drops identical copies, and the window
    revs = (caption_pairs(spark, base_dir).select("pair_id", "revision", "caption_en", "caption_ar")
            .repartition("pair_id").distinct())
    long = captions_long(revs, ["pair_id", "revision"], drop_null=False)
    before = Window.partitionBy("pair_id", "lang").orderBy("revision")
    paired = long.withColumn("_prev", F.lag("text").over(before)).withColumn(
        "_first", F.row_number().over(before) == 1).filter(~F.col("_first"))
    def has_words(c):
        return F.coalesce(c.isNotNull() & ~is_blank(c), F.lit(False))

    now, prev = F.col("text"), F.col("_prev")
    change = (
        F.when(now.eqNullSafe(prev), "unchanged")
        .when(has_words(prev) & ~has_words(now), "blanked")
        .when(~has_words(prev) & has_words(now), "filled")
        .when(~has_words(prev) & ~has_words(now), "unchanged")
        .when(_comparable(now) == _comparable(prev), "spacing_or_case")
        .otherwise("rewritten")
    )
    return paired.select("pair_id", "revision", "lang", change.alias("change"))


def caption_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which revision of each pair the store showed from when to when, with its captions.

    A revision is shown from its arrival until a higher one of the pair arrives; one that
    arrives no earlier than a higher one is never shown. ``valid_to`` is NULL for the
    current revision.
    """
    revs = caption_pairs(spark, base_dir).select("pair_id", "revision", "ingested_at", "caption_en", "caption_ar")
    # copies of a revision are identical, so the first of them stands for all
    copies = Window.partitionBy("pair_id").orderBy(F.desc("revision"))
    higher = copies.rangeBetween(Window.unboundedPreceding, -1)
    shown = (revs.repartition("pair_id")
             .withColumns({"valid_to": F.min("ingested_at").over(higher), "_above": F.lag("revision").over(copies)})
             .where("(valid_to is null or ingested_at < valid_to) and (_above is null or _above <> revision)"))
    return shown.select("pair_id", "revision", F.col("ingested_at").alias("valid_from"), "valid_to",
                        "caption_en", "caption_ar")


def caption_quality_score_by_annotator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotator and validation rule, how many of their current pairs break it; ``any`` stands for all rules."""
    cur = current_values(spark, base_dir, "annotator_id", reasons=broken_rules()).where("annotator_id is not null")
    failing = {reason: F.array_contains("reasons", reason) for reason in REASONS} | {"any": F.size("reasons") > 0}
    counts = cur.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("pairs"), *(F.count_if(fails).alias(reason) for reason, fails in failing.items()))
    handles = annotators(spark, base_dir).select("annotator_id", "handle")
    rows = F.array(*(F.struct(F.lit(reason).alias("reason"), F.col(reason).alias("failing")) for reason in failing))
    return (counts.join(handles, "annotator_id", "left").select("annotator_id", "handle", "pairs", F.inline(rows))
            .select("annotator_id", "handle", "reason", "pairs", "failing", (F.col("failing") / F.col("pairs")).alias("share")))


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable summary of the current pairs per collection, translation method and month of writing."""
    # only whether a caption is there matters
    flags = {f"caption_{lang}": F.when(F.col(f"caption_{lang}").isNotNull(), True) for lang in ("en", "ar")}
    return coverage.summarise(current_values(
        spark, base_dir, "image_id", "collection_id", "annotator_id", "translation", "created_at", **flags))


def coverage_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs, complete pairs and about how many images and annotators, for every combination of the dimensions.

    The dimensions are collection, translation method and month; NULL in one stands for all of
    its values. Images and annotators are estimates with a standard error of 0.8%.
    """
    return coverage.cube(coverage_summary(spark, base_dir))


def annotator_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work sessions of each annotator, split at pauses of an hour; revisions that came a day late don't count."""
    rows = distinct_revisions(caption_pairs(spark, base_dir).select(
        "pair_id", "revision", "annotator_id", "created_at", "ingested_at")).where("annotator_id is not null")
    on_time = F.unix_micros("ingested_at") - F.unix_micros("created_at") <= 86_400_000_000
    return work_sessions(rows.where(on_time), "annotator_id", "created_at").select(
        "annotator_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("rows").alias("revisions"))
