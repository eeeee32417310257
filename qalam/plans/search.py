"""Finding images by the words of their captions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalam.operators.keywords import clean_keywords
from qalam.operators.search import weighted_postings
from qalam.plans.base import current

# The analyses this module offers, by name.
ANALYSES = ("image_search_index",)


def image_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyword of each image's current captions with its occurrences and BM25 weight.

    All captions of an image form one document per language. ``qalam.operators.search`` writes
    the result as an index and searches it.
    """
    captions = current(spark, base_dir, "image_id", "caption_en", "caption_ar")
    return weighted_postings(clean_keywords(captions, keep=("image_id",)), "image_id")
