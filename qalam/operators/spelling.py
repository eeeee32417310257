"""Finding words within one or two edits of each other without comparing all of them.

Two words within k edits become equal when at most k characters are deleted from each. So every
word is filed under itself and what remains after one or two deletions, and only words that are
filed together are compared. Only the first characters are used for filing: the same holds for
the beginnings of two words, and it bounds the entries of very long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEGINNING = 10


def _without_one(word: Column) -> Column:
    """What remains of ``word`` after deleting each of its characters."""
    places = F.when(F.char_length(word) > 0, F.sequence(F.lit(1), F.char_length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substr(word, F.lit(1), at - 1), F.substr(word, at + 1)))


def deletions(word: str, reach: Column) -> Column:
    """The beginning of ``word`` and all that up to ``reach`` (1 or 2) deletions make of it."""
    beginning = F.substr(F.col(word), F.lit(1), F.lit(_BEGINNING))
    once = _without_one(beginning)
    twice = F.when(reach > 1, F.flatten(F.transform(once, _without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(beginning), once, twice))


def likely_misspelt(frequencies: DataFrame, ratio: int = 100) -> DataFrame:
    """(lang, word, frequency, correction, correction_frequency, edits) of words that look misspelt.

    ``frequencies`` has one row per (lang, word). A word is misspelt if one at least ``ratio``
    times as frequent is within reach: one edit for words of 4 to 7 characters, two for longer
    ones. An edit inserts, deletes or replaces a character. The correction is the closest such
    word, then the most frequent, then the first by code point.
    """
    length = F.char_length("word")
    suspects = frequencies.where(length >= 4).withColumn("reach", F.when(length <= 7, 1).otherwise(2))
    filed = suspects.select("lang", "word", "frequency", "reach", F.explode(deletions("word", F.col("reach"))).alias("rest"))
    known = (frequencies.where(F.col("frequency") >= ratio)
             .select("lang", F.col("word").alias("correction"), F.col("frequency").alias("correction_frequency"),
                     F.explode(deletions("word", F.lit(2))).alias("rest")))
    together = (filed.join(known, ["lang", "rest"])
                .where((F.col("correction_frequency") >= ratio * F.col("frequency")) & (F.col("word") != F.col("correction")))
                .withColumn("edits", F.levenshtein("word", "correction", 2)).where("edits between 1 and reach"))
    best = F.min(F.struct("edits", (-F.col("correction_frequency")).alias("order"), "correction")).alias("best")
    return together.groupBy("lang", "word", "frequency").agg(best).select(
        "lang", "word", "frequency", "best.correction", (-F.col("best.order")).alias("correction_frequency"), "best.edits")
