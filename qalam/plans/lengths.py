"""How long captions are: means, distributions and trends of word counts per language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.functions.text import space_count, utc_month, word_count
from qalam.operators.lengths import lengths_long, mean_lengths
from qalam.plans.base import complete_lengths, current_values
from qalam.sources.tables import collections

_MEANS = ["avg_length_en", "avg_length_ar"]

# The analyses this module offers, by name.
ANALYSES = (
    "mean_length_space",
    "mean_length_whitespace",
    "caption_token_counts",
    "caption_length_histogram",
    "caption_length_stats",
    "caption_length_by_collection",
    "mean_length_by_translation",
    "mean_length_by_month",
    "length_ratio_outliers",
    "length_ratio_by_translation",
)


def mean_length_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of single-space pieces per caption and language over complete pairs."""
    return mean_lengths(complete_lengths(spark, base_dir, measure="space")).select(*_MEANS)


def mean_length_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of whitespace-separated words per caption and language over complete pairs.

    A caption table in CSV is read in the spreadsheet dialect.
    """
    return mean_lengths(complete_lengths(spark, base_dir, spreadsheet=True)).select(*_MEANS)


def caption_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current pair, English and Arabic counts under the space and whitespace tokenizers."""
    return current_values(
        spark, base_dir,
        en_space_count=space_count("caption_en"),
        ar_space_count=space_count("caption_ar"),
        en_word_count=word_count("caption_en"),
        ar_word_count=word_count("caption_ar"),
    ).drop("revision")


def length_distribution(lengths: DataFrame) -> DataFrame:
    """(lang, length, captions): exact histogram."""
    return lengths.groupBy("lang", "length").agg(F.count(F.lit(1)).alias("captions"))


def caption_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact histogram of whitespace word counts per language over complete pairs."""
    return length_distribution(lengths_long(complete_lengths(spark, base_dir)))


def caption_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes, median and 90th percentile of word counts per language.

    The exact percentiles come from the histogram, which has one row per distinct
    length (bounded by the longest caption, not by the number of captions): a
    running count in length order finds the first length whose cumulative share
    reaches the wanted fraction.
    """
    hist = length_distribution(lengths_long(complete_lengths(spark, base_dir)))
    by_lang = Window.partitionBy("lang")
    upto = by_lang.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    n, mean = F.sum("captions").over(by_lang), F.sum(F.col("length") * F.col("captions")).over(by_lang)
    counted = (hist.withColumns({"_upto": F.sum("captions").over(upto), "_n": n, "_mean": mean / n})
               .withColumn("_squares", F.col("captions") * F.pow(F.col("length") - F.col("_mean"), 2)))
    return counted.groupBy("lang").agg(
        F.sum("captions").alias("captions"),
        F.first("_mean").alias("mean"),
        F.when(F.first("_n") > 1, F.sqrt(F.sum("_squares") / (F.first("_n") - 1))).alias("stddev"),
        F.min("length").alias("min"),
        F.max("length").alias("max"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_n"), F.col("length"))).alias("median"),
        F.min(F.when(F.col("_upto") * 10 >= F.col("_n") * 9, F.col("length"))).alias("p90"),
    )


def caption_length_by_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean whitespace word count per language for each image collection, with its name."""
    means = mean_lengths(complete_lengths(spark, base_dir, "collection_id"), group_cols=("collection_id",), with_count=True)
    names = F.broadcast(collections(spark, base_dir).select("collection_id", "name"))
    return means.join(names, "collection_id", "left").select("collection_id", "name", "pairs", *_MEANS)


def mean_length_by_translation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean whitespace word counts per language for each way the Arabic caption was made."""
    return mean_lengths(complete_lengths(spark, base_dir, "translation"), group_cols=("translation",), with_count=True)


def mean_length_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean whitespace word counts per language, by UTC month of writing."""
    df = complete_lengths(spark, base_dir, "created_at").withColumn("month", utc_month("created_at"))
    return mean_lengths(df, group_cols=("month",), with_count=True)


def length_ratio_outliers(spark: SparkSession, base_dir: str, low: float = 0.25, high: float = 4.0) -> DataFrame:
    """Complete pairs whose Arabic-to-English word-count ratio is below ``low`` or above ``high``."""
    df = current_values(spark, base_dir, en_words=word_count("caption_en"), ar_words=word_count("caption_ar"))
    df = df.filter((F.col("en_words") >= 1) & (F.col("ar_words") >= 1))
    df = df.withColumn("ratio", F.col("ar_words") / F.col("en_words")).drop("revision")
    return df.filter((F.col("ratio") < low) | (F.col("ratio") > high))


def length_ratio_by_translation(spark: SparkSession, base_dir: str, low: float = 0.25,
                                high: float = 4.0) -> DataFrame:
    """Per translation method: pairs with words in both captions, their mean Arabic-to-English
    word-count ratio, and the share whose ratio is below ``low`` or above ``high``.

    Compares how machine, human and post-edited translations track the English length;
    NULL translation is its own group.
    """
    df = current_values(spark, base_dir, "translation",
                        en_words=word_count("caption_en"), ar_words=word_count("caption_ar"))
    df = df.filter((F.col("en_words") >= 1) & (F.col("ar_words") >= 1)).withColumn(
        "_ratio", F.col("ar_words") / F.col("en_words"))
    suspect = (F.col("_ratio") < low) | (F.col("_ratio") > high)
    return df.groupBy("translation").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("_ratio").alias("mean_ratio"),
        (F.count_if(suspect) / F.count(F.lit(1))).alias("suspect_share"),
    )
