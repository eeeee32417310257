"""A search index: which documents hold a word, and how much each counts for it (BM25).

The written index is cut into buckets by word, each a folder of its own, and sorted by word
inside. A lookup computes the word's bucket, so it lists and reads that folder only, and skips
the row groups of other words in it. A very frequent word spreads over several files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.session import pin

#: Entries of a bucket, on average.
BUCKET_ENTRIES = 2_000_000


def weighted_postings(words: DataFrame, doc: str, saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """(lang, word, <doc>, frequency, weight) for words given as (lang, word, <doc>) with repeats.

    ``weight`` is the BM25 weight: high for words that few documents hold, growing with the
    occurrences in the document towards a limit, and lower in documents longer than the mean.
    """
    counts = pin(words.groupBy("lang", "word", doc).agg(F.count(F.lit(1)).alias("frequency")))
    lengths = counts.groupBy("lang", doc).agg(F.sum("frequency").alias("length"))
    sizes = lengths.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), F.avg("length").alias("mean_length"))
    holding = counts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.col("docs") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    frequency = F.col("frequency")
    norm = saturation * (1 - length_share + length_share * F.col("length") / F.col("mean_length"))
    return (counts.join(holding, ["lang", "word"]).join(lengths, ["lang", doc]).join(F.broadcast(sizes), "lang")
            .select("lang", "word", doc, "frequency",
                    (rarity * (saturation + 1) * frequency / (frequency + norm)).alias("weight")))


def _bucket(lang: Column, word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(lang, word), F.lit(buckets)).cast("int")


def write_index(postings: DataFrame, doc: str, folder: str, mode: str = "errorifexists",
                bucket_entries: int = BUCKET_ENTRIES) -> None:
    """Write ``weighted_postings`` so that one word can be looked up without reading the others."""
    postings = pin(postings)
    buckets = max(1, math.ceil(postings.count() / bucket_entries))
    keys = ["bucket", "lang", "word", doc]
    (postings.withColumn("bucket", _bucket(F.col("lang"), F.col("word"), buckets))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode(mode).partitionBy("bucket").parquet(f"{folder}/postings"))
    # written last, so that an index that broke off can't be read
    postings.sparkSession.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode(mode).parquet(f"{folder}/layout")


def look_up(spark: SparkSession, folder: str, lang: str, word: str) -> DataFrame:
    """The index entries of one word."""
    buckets = spark.read.parquet(f"{folder}/layout").first()["buckets"]
    bucket = _bucket(F.lit(lang), F.lit(word), buckets)  # a constant, so only its folder is listed
    return (spark.read.parquet(f"{folder}/postings")
            .where((F.col("bucket") == bucket) & (F.col("lang") == lang) & (F.col("word") == word)).drop("bucket"))


def search(spark: SparkSession, folder: str, doc: str, words: dict[str, list[str]], k: int = 10) -> DataFrame:
    """(<doc>, score): the ``k`` documents that fit best to the words, given by language."""
    entries = [look_up(spark, folder, lang, word) for lang, group in words.items() for word in dict.fromkeys(group)]
    found = entries[0]
    for more in entries[1:]:
        found = found.unionByName(more)
    return found.groupBy(doc).agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), doc).limit(k)
