"""Fill-in-the-middle texts compared with cutting them line by line."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from qalam.llm import queries
from qalam.llm.fill_in_middle import MARKS, fill_in_middle, restored_text


def expected(doc_id, text, rate=100):
    text = text or ""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    lines = [line for line in lines if line]
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in MARKS) or chance % 100 >= rate:
        return len(lines), "plain", None, None, text
    start, stop = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:start]), "".join(lines[start:stop]), "".join(lines[stop:])
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_cuts_and_order(spark, docs, documents, rate):
    marked = spark.createDataFrame([(900, "a text\nwith <M> in it"), (901, "<\n<S\nP>\n>")], "doc_id long, text string")
    rows = fill_in_middle(docs.select("doc_id", "text").union(marked), rate=rate)
    rows = rows.withColumn("restored", restored_text()).collect()
    source = [*documents, *map(tuple, marked.collect())]
    assert Counter(map(tuple, rows)) == Counter((i, *expected(i, text, rate), text or "") for i, text in source)


def test_other_units_and_marks(spark):
    docs = spark.createDataFrame([(i, "one two  three ") for i in range(20)], "doc_id int, text string")
    rows = fill_in_middle(docs, unit=r"\S*\s", marks=("[a]", "[b]", "[c]"))
    assert {row.n for row in rows.collect()} == {4}
    restored = rows.select(restored_text(marks=("[a]", "[b]", "[c]")).alias("text")).distinct().collect()
    assert [row.text for row in restored] == ["one two  three "]


def test_marks_that_overlap_are_refused(docs):
    for marks in (("<<", "<S>", "<M>"), ("ab", "bc", "x"), ("", "a", "b"), ("a", "a", "b")):
        with pytest.raises(ValueError, match="confused"):
            fill_in_middle(docs, marks=marks)


def test_no_documents(no_docs):
    assert fill_in_middle(no_docs).count() == 0


def test_digests_of_all_documents(spark, data_dir):
    base = str(data_dir / "odd")
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{base}/documents.parquet").collect()}
    for row in queries.rearranged_documents(spark, base).collect():
        *cut, output = expected(row.doc_id, texts[row.doc_id])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (output, texts[row.doc_id])]
        assert [*row][1:] == [*cut, *digests]
