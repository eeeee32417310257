"""Physical-plan properties that keep the analyses scalable."""

from __future__ import annotations

import re

import pytest

from qalam.plans import keywords, tfidf
from qalam.plans.catalog import analyses
from qalam.plans.streams import ANALYSES as STREAMING

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
BATCH = sorted(set(analyses()) - set(STREAMING))


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cross_joins(spark, data_dir, name):
    plan = physical(analyses()[name](spark, str(data_dir / "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical(keywords.keywords_raw(spark, str(data_dir / "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<pair_id:bigint,revision:int,caption_en:string,caption_ar:string>"]


@pytest.mark.parametrize("name", [
    "mean_length_space", "mean_length_whitespace", "mean_length_by_translation", "mean_length_by_month",
    "caption_length_by_collection", "caption_length_histogram", "caption_length_stats",
    "caption_length_quantiles_approx", "caption_token_counts", "length_ratio_outliers",
    "length_ratio_by_translation", "annotator_caption_stats", "missing_caption_report", "captions_per_image",
    "images_below_caption_target", "script_mix_report", "caption_validation"])
def test_captions_are_not_shuffled_for_small_values(spark, data_dir, name):
    execution = analyses()[name](spark, str(data_dir / "sf0.001"))._jdf.queryExecution()
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = execution.explainString(formatted)
    exchanges = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]", plan)
    assert exchanges and not [columns for columns in exchanges if re.search(r"caption_(en|ar)#", columns)]


@pytest.mark.parametrize("fn", [keywords.keywords_raw, keywords.keywords_by_collection, keywords.keyword_document_frequency])
def test_top_k_is_limited_before_the_shuffle(spark, data_dir, fn):
    df = fn(spark, str(data_dir / "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_corpus_mean_builds_no_dense_matrix(spark, data_dir):
    plan = physical(tfidf.lexical_sophistication(spark, str(data_dir / "sf0.001")))
    assert "posexplode" not in plan and "sequence(" not in plan


# Costly text functions that must not be copied into pushed-down filters.
COSTLY = ("regexp_replace", "regexp_extract_all", "regexp_count", "from_csv")


@pytest.mark.parametrize("name", ["length_ratio_outliers", "duplicate_captions", "distinct_captions_approx",
                                  "export_csv_records", "mean_length_space_csv_default",
                                  "export_store_overlap"])
def test_costly_expressions_are_not_repeated_in_filters(spark, data_dir, name):
    plan = analyses()[name](spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if re.match(r"^[\s:+\-]*Filter ", line)]
    assert not [line for line in filters if any(fn in line for fn in COSTLY)]
