"""How predictable a text is, given the word sequences of all other texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalam.session import pin

#: Stands before the first word and after the last one; cleaned words have no such character.
MARK = "|"


def perplexities(texts: DataFrame, doc: str = "pair_id") -> DataFrame:
    """(lang, doc, words, perplexity) of every row of (doc, lang, words) that has words.

    The chance of a word is the mean of its share among the words that follow the previous one
    and of its smoothed share among all words, or the latter alone if the previous word is
    unknown. Each text is left out of its own counts: these are the totals less its own.

    As one mark stands at both ends, every word is followed by as many words as it has
    occurrences, so two tables of totals suffice. Those of single words are joined to the
    distinct pairs of words first. A text's own counts are complete before its pairs of words are
    shuffled to meet these totals, so only numbers go back to the text.

    Hardly any two texts share most of their pairs of words, so a task would need a hash table of
    all of them to count each text's own. Two sorts count them instead, and the pairs then pass by
    the totals unsorted.
    """
    mark = F.array(F.lit(MARK))
    steps = F.arrays_zip(F.concat(mark, "words").alias("before"), F.concat("words", mark).alias("word"))
    steps = texts.where(F.size("words") > 0).select("lang", doc, F.inline(steps).alias("before", "word"))
    pairs = pin(steps.groupBy("lang", "before", "word").agg(F.count(F.lit(1)).alias("times")))
    single = pairs.groupBy("lang", "word").agg(F.sum("times").alias("word_times"))
    corpus = single.groupBy("lang").agg(F.sum("word_times").alias("all_words"), F.count(F.lit(1)).alias("distinct_words"))
    known = (pairs.join(single, ["lang", "word"])
             .join(single.select("lang", F.col("word").alias("before"), F.col("word_times").alias("before_times")),
                   ["lang", "before"])
             .join(F.broadcast(corpus), "lang"))  # a row per language

    def of_text(*columns: str):
        return Window.partitionBy("lang", doc, *columns)

    # the orders let four windows share two sorts
    times, whole = F.count(F.lit(1)), (Window.unboundedPreceding, Window.unboundedFollowing)
    following_words = of_text("before").orderBy("word")
    own = steps.withColumns({
        "length": times.over(of_text().orderBy("word").rowsBetween(*whole)), "own_word": times.over(of_text("word")),
        "own_before": times.over(following_words.rowsBetween(*whole)), "own": times.over(of_text("before", "word")),
        "last": F.lag("word").over(following_words)})
    own = own.where("last is null or last <> word").drop("last")  # each pair of words once
    counted = own.join(known.hint("shuffle_hash"), ["lang", "before", "word"]).withColumns({
        "others_before": F.col("before_times") - F.col("own_before"), "others_word": F.col("word_times") - F.col("own_word")})
    share = (F.col("others_word") + 1) / (F.col("all_words") - F.col("length") + F.col("distinct_words"))
    following = F.try_divide(F.col("times") - F.col("own"), F.col("others_before"))
    chance = F.coalesce((following + share) / 2, share)
    return (counted.groupBy("lang", doc)
            .agg((F.sum("own") - 1).cast("int").alias("words"),
                 F.exp(-F.sum(F.col("own") * F.log(chance)) / F.sum("own")).alias("perplexity")))
