"""Keyword reports: which words captions use most, overall and by collection, month or source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.functions.text import clean_text, tokenize_whitespace, utc_date, utc_month
from qalam.operators import bursts
from qalam.operators.keywords import (
    CLEAN_STOP_LISTS,
    RAW_STOP_LISTS,
    clean_keyword_set,
    clean_keywords,
    clean_words,
    drop_stop_words,
    is_stop_word,
    raw_tokens,
    script_matches,
    top_words,
    word_frequency,
    word_script,
)
from qalam.operators.evaluate import evaluate_once
from qalam.operators.ordering import ordinal_rank
from qalam.operators.phrases import frequent_sequences
from qalam.operators.snapshot import captions_long
from qalam.operators.spelling import likely_misspelt
from qalam.plans.base import complete_values, current, current_values
from qalam.session import pin
from qalam.sources.tables import collections, export_lines

_TOP = ["lang", "word", "frequency", "rank"]

# The analyses this module offers, by name.
ANALYSES = (
    "keywords_raw",
    "keywords_raw_export",
    "keywords_clean",
    "keywords_clean_min_length",
    "keywords_clean_lines",
    "keywords_by_collection",
    "keywords_by_month",
    "keyword_month_over_month",
    "keyword_share_by_translation",
    "keyword_document_frequency",
    "vocabulary_growth",
    "stopword_share",
    "distinctive_terms_by_collection",
    "bilingual_cooccurrence",
    "keyword_translation_consistency",
    "collection_vocabulary_overlap",
    "frequent_phrases",
    "misspelt_keywords",
    "keyword_bursts",
)


def raw_keyword_frequencies(captions: DataFrame) -> DataFrame:
    """(lang, word, frequency) of raw space tokens minus the case-sensitive long stop lists."""
    tokens = drop_stop_words(raw_tokens(captions, keep=()), RAW_STOP_LISTS)
    return word_frequency(tokens)


def keywords_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 raw space-separated tokens per language after the case-sensitive stop lists."""
    freq = raw_keyword_frequencies(current(spark, base_dir, "caption_en", "caption_ar"))
    return top_words(freq, k=10).select(*_TOP)


def ranked_raw_keywords(captions: DataFrame) -> DataFrame:
    """The whole raw frequency table with its exact rank per language (no cut-off)."""
    freq = raw_keyword_frequencies(captions)
    return ordinal_rank(freq, ["lang"], [F.col("frequency").desc(), F.col("word").asc()]).select(*_TOP)


def keywords_raw_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full stop-filtered raw frequency table per language, ranked; ``jobs`` writes it as CSV."""
    return ranked_raw_keywords(current(spark, base_dir, "caption_en", "caption_ar"))


def keywords_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned, lower-cased keywords per script with the short stop lists."""
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar"), keep=())
    return top_words(word_frequency(words), k=10).select(*_TOP)


def keywords_clean_min_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """keywords_clean with words shorter than two characters also dropped."""
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar"), keep=(), min_length=2)
    return top_words(word_frequency(words), k=10).select(*_TOP)


def clean_line_keywords(lines: DataFrame, value: str = "value") -> DataFrame:
    """(lang, word, frequency) over raw text lines, language taken from each word's first character."""
    words = lines.select(F.explode(tokenize_whitespace(clean_text(value))).alias("word"))
    words = evaluate_once(words, ["word"], lang=word_script(F.col("word"))).filter(F.col("lang").isNotNull())
    return word_frequency(drop_stop_words(words, CLEAN_STOP_LISTS))


def keywords_clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned keywords per script over export-file lines taken as plain text, header included."""
    return top_words(clean_line_keywords(export_lines(spark, base_dir)), k=10).select(*_TOP)


def keywords_by_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned keywords per image collection and language, with the collection's name."""
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar", "collection_id"),
                           keep=("collection_id",))
    top = top_words(word_frequency(words, ("collection_id", "lang")), ("collection_id", "lang"), k=10)
    names = F.broadcast(collections(spark, base_dir).select("collection_id", "name"))
    return top.join(names, "collection_id", "left").select(
        "collection_id", "name", "lang", "rank", "word", "frequency")


def keywords_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned keywords per UTC month of writing and language."""
    cur = current(spark, base_dir, "caption_en", "caption_ar", "created_at")
    words = clean_keywords(cur.withColumn("month", utc_month("created_at")), keep=("month",))
    top = top_words(word_frequency(words, ("month", "lang")), ("month", "lang"), k=10)
    return top.select("month", "lang", "rank", "word", "frequency")


def keyword_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly frequency of every cleaned keyword and its change from the calendar month before."""
    cur = current(spark, base_dir, "caption_en", "caption_ar", "created_at")
    words = clean_keywords(cur.withColumn("month", utc_month("created_at")), keep=("month",))
    freq = word_frequency(words, ("month", "lang"))
    prev = freq.select(F.add_months("month", 1).alias("month"), "lang", "word",
                       F.col("frequency").alias("previous"))
    return (
        freq.join(prev, ["month", "lang", "word"], "left")
        .withColumn("previous", F.coalesce("previous", F.lit(0)).cast("long"))
        .withColumn("change", F.col("frequency") - F.col("previous"))
        .select("month", "lang", "word", "frequency", "previous", "change")
    )


def keyword_share_by_translation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned Arabic keywords for each way the Arabic caption was made, with their share."""
    cur = current(spark, base_dir, "caption_ar", "translation").withColumn("caption_en", F.lit(None).cast("string"))
    words = clean_keywords(cur, keep=("translation",)).filter(F.col("lang") == "ar")
    freq = word_frequency(words, ("translation",))
    totals = freq.groupBy("translation").agg(F.sum("frequency").alias("_total"))
    top = top_words(freq, ("translation",), k=10)
    return (
        top.join(totals, top["translation"].eqNullSafe(totals["translation"]))
        .select(top["translation"], "rank", "word", "frequency",
                (F.col("frequency") / F.col("_total")).alias("share"))
    )


def keyword_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned keywords per language by the number of caption pairs using them."""
    words = current_values(spark, base_dir, en=clean_keyword_set("en", "caption_en"), ar=clean_keyword_set("ar", "caption_ar"))
    per_pair = captions_long(words, [], (("en", "en"), ("ar", "ar")), "words").select("lang", F.explode("words").alias("word"))
    freq = per_pair.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("pairs"))
    return top_words(freq, k=10, by="pairs").select("lang", "word", "pairs", "rank")


def vocabulary_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cleaned words per month and the running vocabulary size, per language."""
    cur = current(spark, base_dir, "caption_en", "caption_ar", "created_at")
    words = clean_words(cur.withColumn("month", utc_month("created_at")), keep=("month",))
    active = words.select("month", "lang").distinct()
    first = words.groupBy("lang", "word").agg(F.min("month").alias("month"))
    new = first.groupBy("month", "lang").agg(F.count(F.lit(1)).alias("new_words"))
    grown = active.join(new, ["month", "lang"], "left").withColumn(
        "new_words", F.coalesce("new_words", F.lit(0)).cast("long"))
    running = Window.partitionBy("lang").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grown.withColumn("vocabulary", F.sum("new_words").over(running)).select(
        "month", "lang", "new_words", "vocabulary")


def stopword_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of raw space tokens that the long stop lists remove, per collection and language."""
    tokens = raw_tokens(current(spark, base_dir, "caption_en", "caption_ar", "collection_id"),
                        keep=("collection_id",))
    stop = is_stop_word(F.col("lang"), F.col("word"), RAW_STOP_LISTS)
    return (
        tokens.groupBy("collection_id", "lang")
        .agg(F.count(F.lit(1)).alias("tokens"), F.count_if(stop).alias("stop_tokens"))
        .withColumn("share", F.col("stop_tokens") / F.col("tokens"))
    )


def distinctive_terms_by_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cleaned keywords per collection and language by TF-IDF, collections being the documents."""
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar", "collection_id"),
                           keep=("collection_id",))
    freq = word_frequency(words, ("collection_id", "lang"))
    doc_freq = freq.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("_df"))
    docs = freq.groupBy("lang").agg(F.countDistinct("collection_id").alias("_docs"))
    scored = (
        freq.join(doc_freq, ["lang", "word"]).join(F.broadcast(docs), "lang")
        .withColumn("score", F.col("frequency") * F.log((F.col("_docs") + 1) / (F.col("_df") + 1)))
    )
    # equal scores may differ in their last bits, depending on how they were reached
    ranked = scored.withColumn("_rounded", F.round("score", 9))
    top = top_words(ranked, ("collection_id", "lang"), k=10, by="_rounded")
    names = F.broadcast(collections(spark, base_dir).select("collection_id", "name"))
    return top.join(names, "collection_id", "left").select(
        "collection_id", "name", "lang", "rank", "word", "frequency", "score")


def bilingual_cooccurrence(spark: SparkSession, base_dir: str, min_pairs: int = 20, k: int = 5) -> DataFrame:
    """For each English keyword used by at least ``min_pairs`` pairs, the k Arabic keywords most often beside it."""
    words = complete_values(spark, base_dir, en=clean_keyword_set("en", "caption_en"), ar=clean_keyword_set("ar", "caption_ar"))
    en = words.select("pair_id", F.explode("en").alias("word_en"))
    en_pairs = en.groupBy("word_en").agg(F.count(F.lit(1)).alias("en_pairs")).filter(F.col("en_pairs") >= min_pairs)
    frequent = en.join(en_pairs, "word_en", "left_semi")
    # each pair's Arabic words stay one row until the join
    together = (frequent.join(words.select("pair_id", "ar").hint("shuffle_hash"), "pair_id")
                .select("word_en", F.explode("ar").alias("word_ar"))
                .groupBy("word_en", "word_ar").agg(F.count(F.lit(1)).alias("pairs")))
    top = top_words(together, ("word_en",), k=k, by="pairs", word="word_ar")
    return top.join(en_pairs, "word_en").select("word_en", "rank", "word_ar", "pairs", "en_pairs")


def keyword_translation_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each English keyword's most frequent Arabic companion, and how often human and machine translations use it.

    ``word_ar`` shares the most caption pairs with ``word_en``, whatever their translation
    (ties: the lower code point). The shares tell how many of the pairs with ``word_en``
    hold it, among human and among machine translations; NULL where there are none.
    """
    present = F.col("caption_en").isNotNull() & F.col("caption_ar").isNotNull()
    cur = current_values(spark, base_dir, "translation", en=F.when(present, clean_keyword_set("en", "caption_en")),
                         ar=F.when(present, clean_keyword_set("ar", "caption_ar")))
    # the NULL beside each caption's Arabic words counts the pairs that hold the English word
    together = (cur.select("translation", "ar", F.explode("en").alias("word_en"))
                .select("translation", "word_en", F.explode(F.array_append("ar", F.lit(None))).alias("word_ar")))
    counts = together.groupBy("word_en", "word_ar").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("translation") == "human").alias("human"),
        F.count_if(F.col("translation") == "machine").alias("machine"))
    companion = F.col("word_ar").isNotNull()
    found = counts.groupBy("word_en").agg(
        F.max(F.when(~companion, F.struct("pairs", "human", "machine"))).alias("all"),
        F.min(F.when(companion, F.struct((-F.col("pairs")).alias("fewest"), "word_ar", "human", "machine"))).alias("best"))
    return found.where("best is not null").select(
        "word_en", "best.word_ar", "all.pairs",
        F.col("all.human").alias("human_pairs"), F.col("best.human").alias("human_matches"),
        F.try_divide("best.human", "all.human").alias("human_share"),
        F.col("all.machine").alias("machine_pairs"), F.col("best.machine").alias("machine_matches"),
        F.try_divide("best.machine", "all.machine").alias("machine_share"))


def collection_vocabulary_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard similarity of the clean keyword vocabularies of every two collections, per language.

    Each word is reduced to the collections that use it, so what follows grows with the
    number of collections, a small fixed table, and not with the captions.
    """
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar", "collection_id"),
                           keep=("collection_id",))
    users = words.groupBy("lang", "word").agg(F.collect_set("collection_id").alias("users"))
    shared = (users.select("lang", "users", F.explode("users").alias("collection_a"))
              .select("lang", "collection_a", F.explode("users").alias("collection_b"))
              .where("collection_a <= collection_b")
              .groupBy("lang", "collection_a", "collection_b").agg(F.count(F.lit(1)).alias("shared")))
    sizes = shared.where("collection_a = collection_b")
    a = sizes.select("lang", "collection_a", F.col("shared").alias("words_a"))
    b = sizes.select("lang", "collection_b", F.col("shared").alias("words_b"))
    return (a.join(b, "lang").where("collection_a < collection_b")
            .join(shared, ["lang", "collection_a", "collection_b"], "left")
            .withColumn("shared", F.coalesce("shared", F.lit(0).cast("long")))
            .select("lang", "collection_a", "collection_b", "words_a", "words_b", "shared",
                    (F.col("shared") / (F.col("words_a") + F.col("words_b") - F.col("shared"))).alias("jaccard")))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases of two or more words that at least ten captions, and one in a thousand of their language, hold.

    A phrase begins and ends with a keyword; any words may stand between.
    """
    words = current_values(spark, base_dir, **{lang: tokenize_whitespace(clean_text(f"caption_{lang}")) for lang in ("en", "ar")})
    texts = captions_long(words, ["pair_id"], (("en", "en"), ("ar", "ar")), "words").where(F.size("words") > 0)
    found = frequent_sequences(pin(texts.withColumnRenamed("pair_id", "id")))
    for place in (1, -1):
        outer = F.substring_index("phrase", " ", place)
        found = found.where(script_matches(F.col("lang"), outer) & ~is_stop_word(F.col("lang"), outer, CLEAN_STOP_LISTS))
    return found.select("lang", "phrase", "words", F.col("texts").alias("captions"))


def misspelt_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rare keywords within one or two edits of one that is at least a hundred times as frequent."""
    words = clean_keywords(current(spark, base_dir, "caption_en", "caption_ar"), keep=())
    return likely_misspelt(pin(word_frequency(words)))


def keyword_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which captions used a keyword far more than usual, by day of writing."""
    words = current_values(spark, base_dir, day=utc_date("created_at"), en=clean_keyword_set("en", "caption_en"),
                           ar=clean_keyword_set("ar", "caption_ar"))
    captions = captions_long(words, ["day"], (("en", "en"), ("ar", "ar")), "words").where(F.size("words") > 0)
    return bursts.keyword_bursts(pin(captions))
