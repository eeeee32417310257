"""Topics: texts grouped by their words with k-means.

Words are hashed into a fixed number of slots, so the vectors and the centres that the driver
receives in every iteration stay bounded however many words there are.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.operators.keywords import top_words, word_script
from qalam.operators.tfidf import smooth_idf_plus_one
from qalam.session import pin

SLOTS = 1 << 16


def assign_topics(texts: DataFrame, topics: int = 10, iterations: int = 50, seed: int = 1) -> DataFrame:
    """``texts`` with a ``topic`` from 1 to ``topics`` for each row; ``terms`` holds its words, repeats included.

    A word weighs tf * (ln((N + 1) / (df + 1)) + 1) and every row's vector has length 1. Rows
    without words must be left out.
    """
    texts = pin(texts)
    counting = HashingTF(inputCol="terms", outputCol="_counts", numFeatures=SLOTS)
    # equal texts are one row with a weight: less to do, and no two first centres are the same
    alike = pin(texts.groupBy(F.array_sort("terms").alias("terms")).agg(F.count(F.lit(1)).alias("_rows")))
    topics = min(topics, alike.count())
    if topics < 2:
        return texts.withColumn("topic", F.lit(1))
    idf = IDF(inputCol="_counts", outputCol="_unused").fit(counting.transform(texts)).idf
    weighing = ElementwiseProduct(inputCol="_counts", outputCol="_weights", scalingVec=Vectors.dense(idf.toArray() + 1))
    vectors = PipelineModel([counting, weighing, Normalizer(inputCol="_weights", outputCol="_vector")])
    # chosen at random, since the other way to choose first centres prefers outliers
    means = KMeans(featuresCol="_vector", predictionCol="_topic", weightCol="_rows", k=topics, maxIter=iterations,
                   tol=0.0, seed=seed, initMode="random").fit(vectors.transform(alike))
    found = means.transform(vectors.transform(texts))
    return found.select(*texts.columns, (F.col("_topic") + 1).alias("topic"))


def topic_words(assigned: DataFrame, k: int = 10) -> DataFrame:
    """(topic, lang, word, weight, rank): the keywords that weigh most in each topic of ``assign_topics``.

    A word's weight is its occurrences in the topic times its rarity among all rows.
    """
    assigned = pin(assigned.select("pair_id", "topic", "terms"))
    words = (assigned.select("pair_id", "topic", F.explode("terms").alias("word"))
             .groupBy("pair_id", "topic", "word").agg(F.count(F.lit(1)).alias("times")))
    counts = words.groupBy("topic", "word").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("rows"))
    holding = counts.groupBy("word").agg(F.sum("rows").alias("holding"))
    idf = smooth_idf_plus_one(F.lit(assigned.count()), F.col("holding"))
    weighted = counts.join(holding, "word").select(
        "topic", word_script(F.col("word")).alias("lang"), "word", F.round(F.col("times") * idf, 6).alias("weight"))
    return top_words(weighted, ("topic", "lang"), k, by="weight")
