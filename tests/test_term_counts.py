"""Terms are counted inside each caption, so that no aggregate holds the terms of all captions."""

from __future__ import annotations

import random
import re

import pytest
from qalam.plans import keywords, tfidf
from tests.helpers import most_rows, write_caption_pairs


@pytest.fixture(scope="module")
def base(spark, scratch):
    # made-up captions: 15 of the same 30 words each
    rng = random.Random(1)
    words = [f"{a}{b}zz" for a in "bcdfgh" for b in "aeiou"]
    return write_caption_pairs(spark, scratch / "common_words", [(i, " ".join(rng.sample(words, 15)), "قطة") for i in range(400)])


@pytest.mark.parametrize("analysis", [keywords.keyword_document_frequency, tfidf.lexical_sophistication,
                                      tfidf.tfidf_vocabulary, tfidf.lexical_sophistication_by_collection,
                                      tfidf.caption_tfidf_weights, keywords.bilingual_cooccurrence])
def test_aggregates_hold_words_not_captions(spark, base, analysis):
    found = analysis(spark, base)
    assert found.collect()
    assert 0 < most_rows(found, "HashAggregate") < 1_000


def test_document_weights_sort_no_terms(spark, base):
    plan = tfidf.document_tfidf(spark, base)._jdf.queryExecution().executedPlan().toString()
    sorts = re.findall(r"Sort \[(.*?)\]", plan)
    assert sorts and all("revision" in columns for columns in sorts)  # only the choice of the latest revision
