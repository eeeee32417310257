"""What captions are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators.keywords import clean_keyword_list
from qalam.operators.topics import assign_topics
from qalam.plans.base import complete_values

# The analyses this module offers, by name.
ANALYSES = ("caption_topics",)


def captions_with_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """(pair_id, terms, topic) of every complete pair that has keywords."""
    terms = F.concat(clean_keyword_list("en", "caption_en"), clean_keyword_list("ar", "caption_ar"))
    return assign_topics(complete_values(spark, base_dir, terms=terms).where(F.size("terms") > 0).select("pair_id", "terms"))


def caption_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic, 1 to 10, of every complete caption pair, from the keywords of both languages.

    Topics are clusters of similar pairs. Their numbers have no meaning and may change when
    the captions do; ``qalam.operators.topics.topic_words`` tells what they are about.
    """
    return captions_with_topics(spark, base_dir).select("pair_id", "topic")
