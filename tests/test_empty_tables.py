"""Every analysis runs on empty tables and on tables without complete pairs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from qalam.plans.catalog import analyses
from qalam.plans.streams import ANALYSES as STREAMING
from tests.helpers import TABLES

BATCH = sorted(set(analyses()) - set(STREAMING))
GLOBAL = {"mean_length_space", "mean_length_whitespace", "lexical_sophistication", "mean_length_space_csv_default",
          "mean_length_whitespace_export"}


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir, scratch):
    folder = scratch / f"empty-{uuid.uuid4().hex}"
    for t in TABLES:
        spark.read.parquet(str(data_dir / "sf0.001" / f"{t}.parquet")).limit(0).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def one_sided_dir(spark, data_dir, scratch):
    # every caption pair misses its Arabic caption, so there is no complete pair
    folder = scratch / f"one-sided-{uuid.uuid4().hex}"
    for t in TABLES:
        df = spark.read.parquet(str(data_dir / "sf0.001" / f"{t}.parquet"))
        if t == "caption_pairs":
            df = df.withColumn("caption_ar", F.lit(None).cast("string"))
        df.write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", BATCH)
def test_empty_tables(spark, empty_dir, name):
    rows = analyses()[name](spark, empty_dir).collect()
    if name in GLOBAL:
        assert len(rows) == 1 and all(v is None for v in rows[0])
    else:
        assert rows == []


@pytest.mark.parametrize("name", ["mean_length_space", "lexical_sophistication", "document_tfidf_dense_sample",
                                  "tfidf_matrix_cells", "caption_length_stats", "bilingual_cooccurrence",
                                  "keywords_raw", "keywords_clean"])
def test_no_complete_pairs(spark, one_sided_dir, name):
    rows = analyses()[name](spark, one_sided_dir).collect()
    if name in ("mean_length_space", "lexical_sophistication"):
        assert all(v is None for v in rows[0])
    elif name in ("keywords_raw", "keywords_clean"):
        assert {r["lang"] for r in rows} == {"en"}
    else:
        assert rows == []


def test_streams_on_empty_tables(spark, empty_dir):
    from qalam.plans import streams

    assert streams.current_captions_stream(spark, empty_dir).collect() == []
    assert streams.keywords_stream(spark, empty_dir).collect() == []
    row = streams.mean_length_stream(spark, empty_dir).first()
    assert row["pairs"] == 0 and row["avg_length_en"] is None
