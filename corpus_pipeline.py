"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps, the
last one their pieces in sequences. Between stages the rows are written and read again, so
a lost executor never repeats more than one stage. Columns other than ``doc_id`` and ``text``
pass through, whatever their names. Null and blank texts fail the quality rules. Of equal rows
with the same ``doc_id`` all stay or all go.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm import compression_classifier, line_dedup, packing, quality_rules, simhash
from qalam.session import checkpoint_root


def _numbered_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with other names for all columns but the id and text, so that operators can't replace them."""
    return docs.toDF(*(name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    kept = quality_rules.apply_rules(_numbered_columns(docs)).where("rejected_by is null")
    return kept.drop("rejected_by").toDF(*docs.columns)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones in ``base_dir``, holds for good.

    It learns from all labelled documents, also those that earlier stages removed, since
    they show what bad texts look like.
    """
    everything = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = compression_classifier.fit_classifier(everything, labels)
    return docs.where(model.score_column("text") >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text.

    A group of near duplicates counts as one document. Otherwise every copy of a text with
    ten copies would lose all its lines, and none would be left to keep.
    """
    index = line_dedup.LineIndex(spark, f"{checkpoint_root(spark)}/line-index-{uuid.uuid4()}")
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    # copies are taken out again, not left out, so that the index knows their lines as rare ones
    index.insert(docs)
    index.delete(docs.join(copies, "doc_id", "left_semi"))
    kept = index.drop_lines(_numbered_columns(docs)).drop("n_lines", "n_dropped").toDF(*docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("packing", pack),
]


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``base_dir``; returns the packed pieces.

    Each stage's rows are deleted once the next one's are written, so two copies of the corpus exist at most.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number > 1:
            _remove(spark, f"{folder}/stage-{number - 1}")
    return docs
