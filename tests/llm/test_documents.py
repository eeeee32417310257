"""Quality, duplicates, sharding and fingerprints against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from qalam.llm import chunk_fingerprints, compression_classifier, line_dedup, quality_rules, sharding, simhash
from qalam.llm.cuckoo import CuckooFilter
from qalam.session import checkpoint_root


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


# quality rules ---------------------------------------------------------------------------

def test_measures_of_a_text():
    text = quality_rules.TextMeasures("a b c d e f\n\na b c d e f\nx #1 <b>")
    assert (text.n_words, text.word_chars, text.n_symbols, text.n_dup_lines) == (15, 18, 3, 1)
    assert text.n_repeat_words == 12


def test_cascade_keeps_what_no_rule_rejects(docs, no_docs, documents):
    found = rows(quality_rules.apply_rules(docs, measures=("n_words",), sampled=1.0), "doc_id", "n_words", "rejected_by", "shard")
    by_name = {rule.name: rule for rule in quality_rules.RULES}
    assert [row[:2] for row in found] == sorted([(i, len((t or "").split())) for i, t in documents], key=repr)
    texts = dict(documents)
    for doc_id, _, reason, shard in found:
        measures = quality_rules.TextMeasures(texts[doc_id])
        assert shard == "y"
        assert by_name[reason].rejects(measures) if reason else not any(r.rejects(measures) for r in quality_rules.RULES)
    assert quality_rules.apply_rules(no_docs).isEmpty()


# line dedup ------------------------------------------------------------------------------

def without_shared_lines(texts, enough):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    return ["\n".join(line for line in (text or "").split("\n") if counts[key(line)] < enough) for text in texts]


def test_shared_lines_go_and_come_back_with_deletions(spark, docs, documents):
    ids, texts = zip(*documents, strict=True)
    index = line_dedup.LineIndex(spark, f"{checkpoint_root(spark)}/line-index-test", min_documents=10)
    index.insert(docs)
    wanted = sorted(zip(ids, without_shared_lines(texts, 10), strict=True), key=repr)
    assert rows(index.drop_lines(docs), "doc_id", "text") == wanted
    assert index.drop_lines(docs).agg({"n_dropped": "sum"}).first()[0] == 25

    fewer = docs.where("doc_id between 10 and 14")
    index.delete(fewer)
    assert rows(index.drop_lines(docs), "doc_id", "text") == sorted([(i, t or "") for i, t in documents], key=repr)
    index.insert(fewer)
    reopened = line_dedup.LineIndex(spark, f"{checkpoint_root(spark)}/line-index-test", 10, version=index.version)
    assert rows(reopened.drop_lines(docs), "doc_id", "text") == wanted


def test_filters_larger_than_memory(spark, docs, monkeypatch):
    index = line_dedup.LineIndex(spark, f"{checkpoint_root(spark)}/line-index-large", min_documents=2)
    index.insert(docs)
    at_once = rows(index.drop_lines(docs), "doc_id", "text", "n_lines", "n_dropped", "shard")
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", 0)
    assert rows(index.drop_lines(docs), "doc_id", "text", "n_lines", "n_dropped", "shard") == at_once


def test_shards_follow_the_number_of_frequent_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 8)
    folder = f"{checkpoint_root(spark)}/line-index-growing"
    index = line_dedup.LineIndex(spark, folder, min_documents=2)
    table = spark.createDataFrame([(i, "\n".join(f"line {j}" for j in range(10 * i, 10 * i + 20))) for i in range(12)],
                                  "doc_id long, text string")
    seen = []
    for part in (table.where("doc_id < 2"), table.where("doc_id >= 2")):
        index.insert(part)
        seen.append(spark.read.parquet(f"{folder}/version-{index.version}/filters").agg({"shards": "max"}).first()[0])
    assert seen == [2, 16]
    kept = {r["doc_id"]: r["text"].split("\n") for r in index.drop_lines(table).collect()}
    assert kept[0] == [f"line {j}" for j in range(10)] and kept[11] == [f"line {j}" for j in range(120, 130)]
    assert all(kept[i] == [""] for i in range(1, 11))
    index.delete(table.where("doc_id = 5"))
    assert len(index.drop_lines(table).where("doc_id = 5").first()["text"].split("\n")) == 20


def test_line_index_without_documents(spark, no_docs):
    index = line_dedup.LineIndex(spark, f"{checkpoint_root(spark)}/line-index-empty")
    index.insert(no_docs)
    assert index.drop_lines(no_docs).isEmpty()


def test_cuckoo_filter_adds_and_removes():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, (6000, 2)).astype("<u8")
    known = CuckooFilter(expected=1000)
    known.add(hashes[:5000])
    known = CuckooFilter.from_bytes(known.to_bytes())
    assert known.contains(hashes[:5000]).all() and not known.contains(hashes[5000:]).any()
    known.remove(hashes[:2500])
    assert not known.contains(hashes[:2500]).any() and known.contains(hashes[2500:5000]).all()


# near duplicates -------------------------------------------------------------------------

def test_links_join_exactly_the_fingerprints_within_three_bits(spark):
    chance = random.Random(4)
    prints = {chance.getrandbits(64) for _ in range(30)}
    for base in list(prints):
        for _ in range(12):
            near = base
            for bit in chance.sample(range(64), chance.randint(1, 5)):
                near ^= 1 << bit
            prints.add(near)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    found = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")).collect()

    def groups(links):
        parent = {p: p for p in signed.values()}

        def root(p):
            while parent[p] != p:
                p = parent[p]
            return p

        for one, two in links:
            parent[max(root(one), root(two))] = min(root(one), root(two))
        return {p: root(p) for p in parent}

    ordered = sorted(prints)
    wanted = [(signed[a], signed[b]) for i, a in enumerate(ordered) for b in ordered[:i] if (a ^ b).bit_count() <= 3]
    assert groups([tuple(link) for link in found]) == groups(wanted)


def test_near_duplicates_of_odd_documents(docs, no_docs, documents):
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 0), (22, 22), (23, 22), (4, 4)} <= found
    kept = {r["doc_id"] for r in simhash.one_of_each_group(docs).collect()}
    assert {0, 22, None} <= kept and not {1, 2, 3, 23} & kept
    assert simhash.near_duplicates(no_docs).isEmpty()


# sharding --------------------------------------------------------------------------------

@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_and_its_inverse(total):
    places = sharding.permuted(np.arange(total), total, seed=3)
    assert sorted(places) == list(range(total))
    assert (sharding.permuted(places, total, seed=3, undo=True) == np.arange(total)).all()


def test_shards_are_even_and_reproducible(docs, no_docs, documents):
    first = rows(sharding.shuffled_shards(docs, ["doc_id", "text"], 5), "shard", "slot", "doc_id")
    assert first == rows(sharding.shuffled_shards(docs.repartition(7), ["doc_id", "text"], 5), "shard", "slot", "doc_id")
    sizes = Counter(shard for shard, _, _ in first)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sum(sizes.values()) == len(documents)
    assert {(s, slot) for s, slot, _ in first} == {(s, slot) for s, n in sizes.items() for slot in range(n)}
    assert sharding.shuffled_shards(no_docs, ["doc_id"], 5).isEmpty()


# fingerprints ----------------------------------------------------------------------------

def test_chunks_join_to_the_text_and_survive_an_insertion():
    chance = random.Random(6)
    data = bytes(chance.choices(b"abcdefgh ", k=20_000))
    chunks = chunk_fingerprints.chunks(data)
    assert b"".join(chunks) == data and max(map(len, chunks)) <= chunk_fingerprints.LENGTHS[2]
    shifted = chunk_fingerprints.chunks(data[:5000] + b"inserted" + data[5000:])
    assert len(set(chunks) - set(shifted)) <= 5


def test_short_texts_share_chunks_with_their_edited_ones():
    chance = random.Random(7)
    halves = ["".join(chance.choices("abcdefgh ", k=40)) for _ in range(300)]
    edited = [(set(chunk_fingerprints.chunks((a + b).encode())), set(chunk_fingerprints.chunks((a + c).encode())))
              for a, b, c in zip(halves[::3], halves[1::3], halves[2::3], strict=True)]
    assert sum(not one.isdisjoint(other) for one, other in edited) >= 80


def test_containment(spark):
    chance = random.Random(8)
    one, two = (" ".join(f"{chance.getrandbits(24):x}" for _ in range(300)) for _ in range(2))
    pairs = [(one, one), (one, one + two), (one, two), ("", None), ("", one), (one, "")]
    found = (spark.createDataFrame(pairs, "a string, b string")
             .select(chunk_fingerprints.chunk_fingerprint("a").alias("a"), chunk_fingerprints.chunk_fingerprint("b").alias("b"))
             .select(chunk_fingerprints.containment("a", "b").alias("share")).collect())
    shares = [row["share"] for row in found]
    assert shares[0] == 1 and shares[1] > 0.9 and shares[2] == 0 and shares[3:] == [1, 0, 0]


# quality classifier ----------------------------------------------------------------------

def test_classifier_on_held_out_texts(spark, no_docs):
    chance = random.Random(9)
    words = ["river", "stone", "walks", "slowly", "under", "the", "old", "bridge", "and", "sings"]

    def text(good):  # made-up prose, and made-up junk with symbols
        return " ".join(chance.choice(words) + ("" if good else chance.choice(["$$$", "***", "%%"])) for _ in range(80))

    table = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([row[:2] for row in table] + [(None, "x"), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in table if i < 400] + [(900, 1), (None, 0), (7000, None)],
                                   "doc_id long, quality int")
    model = compression_classifier.fit_classifier(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", model.score_column("text").alias("score")).collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    assert sum((scores[i] >= 0.5) == label for i, _, label in table[400:]) >= 195
    unlabelled = compression_classifier.fit_classifier(docs, labels.where("false"))
    assert unlabelled.score("anything") == pytest.approx(0.5)
    assert compression_classifier.fit_classifier(no_docs, labels).score(None) > 0.5
