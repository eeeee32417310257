"""Frequent phrases of any length.

A phrase can only be frequent if the two phrases one word shorter inside it are. So the search
goes by length: it keeps the places where frequent phrases of n words begin, and a phrase of
n + 1 words is counted only where two such places follow each other. Few places are left after
the first steps, and the search ends with the longest frequent phrase. Pairs of words are read off
the texts themselves, so the places of single words are never stored.

The places of a text stay together on one executor's disk through all steps. Only counts of
phrases travel, and the frequent phrases, whose number the needed share of texts limits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.session import pin


def _needed(sizes: DataFrame, least: int, share: float) -> Column:
    """Whether ``texts`` of them are enough for the row's language, which has as many as ``sizes`` tells."""
    sizes = sizes.select("lang", F.greatest(F.lit(least), F.ceil(F.col("texts") * share)).alias("needed"))
    enough = F.lit(False)
    for row in sizes.collect():  # a row per language
        enough = enough | ((F.col("lang") == row["lang"]) & (F.col("texts") >= row["needed"]))
    return enough


def frequent_sequences(texts: DataFrame, least: int = 10, share: float = 0.001) -> DataFrame:
    """(lang, phrase, words, texts): all frequent sequences of two or more words.

    ``texts`` has a unique ``id`` per ``lang`` and ``words``, an array with at least one word. It is
    read twice, so it should be stored. A sequence counts once for each text, and must be in
    ``least`` texts and in the given share of the language's texts. ``phrase`` is its words joined
    by single spaces.
    """
    found = texts.sparkSession.createDataFrame([], "lang string, phrase string, texts long, words int")
    # the NULL beside each text's distinct words counts the texts
    held = texts.select("lang", F.explode(F.array_union("words", F.array(F.lit(None).cast("string")))).alias("word"))
    counts = pin(held.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("texts")))
    enough = _needed(counts.where("word is null"), least, share)
    common = counts.where(enough).select("lang", "word")

    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (texts.select("lang", "id", "words").repartition(partitions, "lang", "id")
             .select("lang", "id", "words", F.posexplode("words").alias("place", "word"))
             .select("lang", "id", "place", "word", F.get("words", F.col("place") + 1).alias("next_word")))
    for column in ("word", "next_word"):
        pairs = pairs.join(F.broadcast(common.withColumnRenamed("word", column)), ["lang", column], "left_semi")
    # unlike a checkpoint, a persisted table is known to be partitioned by text, so no step shuffles it again
    places = pairs.select("lang", "id", "place", F.concat_ws(" ", "word", "next_word").alias("phrase")).persist(StorageLevel.DISK_ONLY)
    following = Window.partitionBy("lang", "id").orderBy("place")
    words, shorter = 2, None
    while not places.isEmpty():  # also stores them, so that the next plan knows how they are partitioned
        frequent = pin(places.select("lang", "id", "phrase").distinct()
                       .groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("texts")).where(enough))
        if shorter is not None:
            shorter.unpersist()
        found = found.unionByName(frequent.withColumn("words", F.lit(words)))
        kept = places.join(F.broadcast(frequent.select("lang", "phrase")), ["lang", "phrase"], "left_semi")
        added = F.substring_index(F.lead("phrase").over(following), " ", -1)
        words, shorter = words + 1, places
        places = (kept.withColumns({"next_place": F.lead("place").over(following), "added": added})
                  .where("next_place = place + 1").select("lang", "id", "place", F.concat_ws(" ", "phrase", "added").alias("phrase"))
                  .persist(StorageLevel.DISK_ONLY))
    for table in (shorter, places):
        if table is not None:
            table.unpersist()
    return found
