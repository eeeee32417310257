"""From raw documents to packed sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from qalam.llm.byte_bpe import ByteBpe


def test_a_text_with_many_copies_is_kept_once(spark, tmp_path, vocabulary):
    chance = random.Random(10)

    def text():  # made-up words
        return "\n".join(" ".join(f"w{chance.getrandbits(24):x}" for _ in range(12)) for _ in range(10))

    copied, others = text(), [text() for _ in range(12)]
    near = copied + " end"
    stock = "\nAll rights reserved."
    texts = [copied] * 20 + [near] + [other + stock for other in others]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    found = {}
    for piece in packed:
        found[piece["doc_id"]] = found.get(piece["doc_id"], b"") + bytes(piece["ids"])
    encode = ByteBpe(vocabulary).encode
    assert found == {i: encode(kept) + bytes(4) for i, kept in [(0, copied), *enumerate(others, 21)]}


@pytest.fixture()
def labelled(spark, documents, tmp_path):
    """A folder with the odd documents and a label for each; long texts are the good ones."""
    known = {i: text for i, text in documents if i is not None}
    spark.createDataFrame(list(known.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(len(text or "") > 40)) for i, text in known.items()], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, docs, no_docs, labelled, name, stage):
    kept = stage(spark, docs, labelled)
    assert kept.schema.names == docs.columns
    rows = kept.collect()
    assert {(row["n_lines"], row["shard"], row["rejected_by"]) for row in rows} == {("x", "y", "z")}
    ids = Counter(row["doc_id"] for row in rows)
    assert not ids - Counter(row["doc_id"] for row in docs.collect()) and ids[3] in (0, 2)
    assert stage(spark, no_docs, labelled).isEmpty()


def test_odd_documents_and_empty_tables(spark, docs, no_docs, labelled, tmp_path):
    packed = corpus_pipeline.run(spark, labelled).collect()
    assert {row["doc_id"] for row in packed} >= {10, 11} and not {row["doc_id"] for row in packed} & {0, 1, 2, 3, 4}
    no_docs.select("doc_id", "text").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()
