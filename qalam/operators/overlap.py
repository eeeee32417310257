"""How much of a text's word sequences its references hold (BLEU)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.operators.evaluate import evaluate_once


def word_sequences(words: str, longest: int) -> Column:
    """For each n from 1 to ``longest`` all runs of n words as (n, texts), repeats included."""

    def runs(n: int) -> Column:
        last = F.size(words) - (n - 1)
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))

    return F.array(*(F.struct(F.lit(n).alias("n"), runs(n).alias("texts")) for n in range(1, longest + 1)))


def count_sequences(texts: DataFrame, keep: list[str], longest: int) -> DataFrame:
    """(<keep>, n, sequence, times): the distinct runs of 1 to ``longest`` ``words`` of each row, as 64-bit hashes.

    They are sorted and counted inside the row. A hash aggregate would hold the sequences of all
    texts of a task at once, hardly any of which are equal.
    """
    keep = [*keep, "n"]
    sequences = texts.select(*keep[:-1], F.inline(word_sequences("words", longest)))
    hashed = evaluate_once(sequences, keep, _all=F.sort_array(F.transform("texts", lambda text: F.xxhash64(text))))
    first = F.filter(F.sequence(F.lit(0), F.size("_all") - 1),
                     lambda at: (at == 0) | (F.get("_all", at) != F.get("_all", F.greatest(at - 1, F.lit(0)))))
    starts = evaluate_once(hashed.where(F.size("_all") > 0), [*keep, "_all"], _starts=first)
    return starts.select(*keep, "_all", "_starts", F.posexplode("_starts").alias("_at", "_start")).select(
        *keep, F.get("_all", F.col("_start")).alias("sequence"),
        (F.coalesce(F.get("_starts", F.col("_at") + 1), F.size("_all")) - F.col("_start")).alias("times"))


def bleu(texts: DataFrame, topic: str, groups: list[str], longest: int = 4) -> DataFrame:
    """(<groups>, candidates, precision_1.., brevity_penalty, bleu) of candidates against references.

    ``texts`` has a unique ``id``, the column ``topic``, ``words`` (an array with at least one
    word) and ``is_reference``. Candidates are compared with all references of their topic, and
    those of a topic without references are left out.

    References are reduced to the most occurrences of a sequence in one of them. So a sequence of
    a candidate meets one row at most, however many texts its topic has. Sequences travel as their
    length and a 64-bit hash, far shorter than their words.
    """
    most = (count_sequences(texts.where("is_reference"), [topic], longest)
            .groupBy(topic, "n", "sequence").agg(F.max("times").alias("most")))
    matched = (count_sequences(texts.where("not is_reference"), [topic, *groups], longest)
               .join(most, [topic, "n", "sequence"]).groupBy(*groups).agg(*(
                   F.sum(F.when(F.col("n") == n, F.least("times", "most"))).alias(f"matched_{n}") for n in range(1, longest + 1))))

    lengths = texts.select(topic, *groups, "is_reference", F.size("words").alias("length"))
    known = lengths.where("is_reference").groupBy(topic).agg(F.collect_set("length").alias("lengths"))
    nearest = F.array_min(F.transform("lengths", lambda one: F.struct(F.abs(one - F.col("length")), one.alias("closest"))))
    sizes = (lengths.where("not is_reference").groupBy(topic, *groups, "length").agg(F.count(F.lit(1)).alias("texts"))
             .join(known, topic).withColumn("closest", nearest["closest"]).groupBy(*groups).agg(
                 F.sum("texts").alias("candidates"), F.sum(F.col("texts") * F.col("length")).alias("words"),
                 F.sum(F.col("texts") * F.col("closest")).alias("closest"),
                 *(F.sum(F.col("texts") * F.greatest(F.col("length") - (n - 1), F.lit(0))).alias(f"runs_{n}")
                   for n in range(1, longest + 1))))

    precisions = {f"precision_{n}": F.try_divide(F.coalesce(f"matched_{n}", F.lit(0)), F.col(f"runs_{n}"))
                  for n in range(1, longest + 1)}
    scored = (sizes.join(matched, groups, "left").withColumns(precisions)
              .withColumn("brevity_penalty", F.least(F.lit(1.0), F.exp(1 - F.col("closest") / F.col("words")))))
    means = sum(F.log(name) for name in precisions) / longest  # ln(0) is NULL, like the logarithm of a missing one
    return scored.select(*groups, "candidates", *precisions, "brevity_penalty",
                         F.coalesce(F.col("brevity_penalty") * F.exp(means), F.lit(0.0)).alias("bleu"))
