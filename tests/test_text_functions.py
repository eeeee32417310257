"""The four tokenizers and the cleaning step on edge-case inputs."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from qalam.functions.text import (
    clean_text,
    space_count,
    tokenize_lower,
    tokenize_space,
    tokenize_whitespace,
    tokenize_words,
    word_count,
)

CASES = [
    ("A  b ", ["A", "", "b", ""], ["a", "", "b"], ["A", "b"], [], "a  b"),
    (" a", ["", "a"], ["", "a"], ["a"], [], "a"),
    ("", [""], [""], [], [], ""),
    ("  ", ["", "", ""], [], [], [], ""),
    ("aa\tb\nc", ["aa\tb\nc"], ["aa", "b", "c"], ["aa", "b", "c"], ["aa"], "aa\tb\nc"),
    ("a b", ["a b"], ["a b"], ["a", "b"], [], "a b"),
    ("Don't x_1,42", ["Don't", "x_1,42"], ["don't", "x_1,42"], ["Don't", "x_1,42"], ["don", "x_1", "42"], "dont x_"),
    ("École!", ["École!"], ["école!"], ["École!"], ["école"], "école"),
    ("كَلب٢", ["كَلب٢"], ["كَلب٢"], ["كَلب٢"], ["لب٢"], "كلب"),
    (None, None, None, None, None, None),
]


def test_tokenizers_and_cleaning(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    got = df.select(
        "text", tokenize_space("text"), tokenize_lower("text"), tokenize_whitespace("text"),
        tokenize_words("text"), clean_text("text"), space_count("text"), word_count("text"),
    ).collect()
    for row, case in zip(got, CASES):
        assert tuple(row[1:6]) == case[1:], case[0]
        if case[0] is None:
            assert row[6] is None and row[7] is None
        else:
            assert row[6] == len(case[1]) and row[7] == len(case[3])


# Python's own Unicode whitespace split and word-character runs, as the brute-force answer.
def py_words(text: str) -> list[str]:
    return text.split()


def py_terms(text: str) -> list[str]:
    return re.findall(r"\w{2,}", text.lower())


ALPHABET = st.sampled_from(list("ab Z\t\n  é_1٢,.كَلب"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_whitespace_tokenizer_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(tokenize_whitespace("text").alias("w"), word_count("text").alias("n")).collect()
    for text, row in zip(texts, rows):
        assert row["w"] == py_words(text)
        assert row["n"] == len(py_words(text))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_digit_free(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(clean_text("text").alias("c"), clean_text(clean_text("text")).alias("cc")).collect()
    for row in rows:
        assert row["c"] == row["cc"]
        assert not any(ch.isdecimal() for ch in row["c"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_word_tokenizer_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(tokenize_words("text").alias("t")).collect()
    for text, row in zip(texts, rows):
        assert row["t"] == py_terms(text)


def py_clean(text: str) -> str:
    # Python's Unicode-aware word, whitespace and digit classes, step by step.
    text = re.sub(r"[^\w\s]", "", text)
    text = re.sub(r"\d+", "", text)
    return text.strip().lower()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ é_1٢٣,.!كَلب\t\n\xa0 ـ😀½Ⅻ")), max_size=14),
                min_size=1, max_size=8))
def test_cleaning_matches_python_steps(spark, texts):
    from qalam.functions.text import strip_digits, strip_punctuation, trim_lower

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(clean_text("text").alias("c"),
                     trim_lower(strip_digits(strip_punctuation("text"))).alias("steps")).collect()
    for text, row in zip(texts, rows):
        assert row["c"] == py_clean(text)
        assert row["steps"] == row["c"]
