"""Hand-checkable results on a seven-row bilingual table.

Row 4 has a double space, a trailing space, a vowel mark and an Arabic-Indic
digit; row 7 holds only stop words; rows 5 and 6 miss one language each.
"""

from __future__ import annotations

import pytest

from qalam.plans import keywords, lengths, tfidf
from tests.helpers import write_caption_pairs

ROWS = [
    (1, "A dog runs in the park", "كلب يجري في الحديقة"),
    (2, "The dog and the cat", "الكلب و القطة"),
    (3, "A cat sits on a mat.", "قطة تجلس فوق سجادة"),
    (4, "dog  dog 2 balls ", "كلب كَلب ٢ كرات"),
    (5, None, "قطة في الحديقة"),
    (6, "no dog", None),
    (7, "a", "و"),
]


@pytest.fixture(scope="module")
def base(spark, scratch):
    return write_caption_pairs(spark, scratch / "seven_rows", ROWS)


def freq(df, lang):
    return {r["word"]: r["frequency"] for r in df.filter(f"lang = '{lang}'").collect()}


def test_raw_keywords(spark, base):
    df = keywords.keywords_raw(spark, base)
    en = {w: f for w, f in freq(df, "en").items() if f > 1}
    ar = {w: f for w, f in freq(df, "ar").items() if f > 1}
    assert en == {"dog": 5, "": 2, "A": 2, "cat": 2}
    assert ar == {"الحديقة": 2, "قطة": 2, "كلب": 2}
    ranks = [r["rank"] for r in df.filter("lang = 'en'").orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_clean_keywords(spark, base):
    df = keywords.keywords_clean(spark, base)
    en, ar = freq(df, "en"), freq(df, "ar")
    assert {w: f for w, f in en.items() if f > 1} == {"dog": 5, "cat": 2}
    assert {w: f for w, f in ar.items() if f > 1} == {"كلب": 3, "الحديقة": 2, "قطة": 2}
    assert len(en) == 7 and len(ar) == 9


def test_mean_lengths(spark, base):
    space = lengths.mean_length_space(spark, base).first()
    words = lengths.mean_length_whitespace(spark, base).first()
    assert space["avg_length_en"] == pytest.approx(4.8) and space["avg_length_ar"] == pytest.approx(3.2)
    assert words["avg_length_en"] == pytest.approx(4.4) and words["avg_length_ar"] == pytest.approx(3.2)


def test_lexical_sophistication(spark, base):
    row = tfidf.lexical_sophistication(spark, base).first()
    assert row["avg_tfidf_en"] == pytest.approx(0.237743, abs=1e-6)
    assert row["avg_tfidf_ar"] == pytest.approx(0.224517, abs=1e-6)
    vocab = tfidf.tfidf_vocabulary(spark, base)
    assert vocab.filter("lang = 'en'").count() == 9 and vocab.filter("lang = 'ar'").count() == 12


def test_matrix_mean_equals_mean_of_cell_weights(spark, base):
    weights = tfidf.caption_tfidf_weights(spark, base)
    vocab = tfidf.tfidf_vocabulary(spark, base)
    total = {r["lang"]: r["s"] for r in weights.groupBy("lang").agg({"weight": "sum"}).withColumnRenamed("sum(weight)", "s").collect()}
    sizes = {r["lang"]: r["count"] for r in vocab.groupBy("lang").count().collect()}
    row = tfidf.lexical_sophistication(spark, base).first()
    assert total["en"] / (5 * sizes["en"]) == pytest.approx(row["avg_tfidf_en"])
    assert total["ar"] / (5 * sizes["ar"]) == pytest.approx(row["avg_tfidf_ar"])


def test_document_tfidf_sample(spark, base):
    df = tfidf.document_tfidf_sample(spark, base)
    assert df.filter("lang = 'en'").count() == 15 and df.filter("lang = 'ar'").count() == 13
    two = {r["term"]: round(r["weight"], 6) for r in df.filter("pair_id = 2 AND lang = 'en'").collect()}
    assert two == {"and": 0.461114, "cat": 0.372024, "dog": 0.308813, "the": 0.744047}
    assert [round(r["weight"], 6) for r in df.filter("pair_id = 2 AND lang = 'ar'").collect()] == [0.707107] * 2
    assert df.filter("pair_id = 7").count() == 0
    norms = df.groupBy("pair_id", "lang").agg({"weight": "sum"}).collect()
    assert norms


def test_dense_sample_and_cells(spark, base):
    dense = {(r["pair_id"], r["lang"]): r for r in tfidf.document_tfidf_dense_sample(spark, base).collect()}
    assert len(dense) == 10
    seven = dense[(7, "en")]
    assert seven["weights"] == [0.0] * len(seven["weights"]) and len(seven["weights"]) > 0
    assert seven["weights_text"].split(", ")[0] == "0.000000"
    cells = tfidf.tfidf_matrix_cells(spark, base)
    v_en = len(dense[(1, "en")]["weights"])
    assert cells.filter("lang = 'en'").count() == 5 * v_en
