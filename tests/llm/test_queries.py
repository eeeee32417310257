"""Every corpus query over a folder of tables, compared with plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from qalam.llm import queries
from tests.llm.conftest import TEXTS

# made-up texts: near copies, a shared line in ten documents and more, and one very repetitive text
MORE = [f"the quick brown fox jumps over the lazy dog near the old river bank number {i // 4} today" + "!" * (i % 4) for i in range(20)]
MORE += ["again and again " * 40, "\nshort\n\nlines\n", "all rights reserved.\nAll Rights Reserved. \n"]
DOCUMENTS = {7 * i: text for i, text in enumerate([*TEXTS, *MORE])}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def base(spark, scratch):
    folder = str(scratch / "corpus")
    rows = [(i, text, "en", "web", len(text or "")) for i, text in DOCUMENTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in DOCUMENTS], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df):
    rows = {row["doc_id"]: row.asDict() for row in df.collect()}
    assert sorted(rows) == sorted(DOCUMENTS)
    return rows


@pytest.fixture(scope="module")
def token_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in DOCUMENTS.items()}


def test_piece_round_trip(spark, base, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    for i, row in by_id(queries.piece_round_trip(spark, base)).items():
        ids = library.encode(DOCUMENTS[i] or "", add_bos=True, add_eos=True)
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert row["decoded_sha256"] == sha(library.decode(ids))


def test_quality_report(spark, base):
    for i, row in by_id(queries.quality_report(spark, base)).items():
        text, words = DOCUMENTS[i] or "", words_of(DOCUMENTS[i])
        windows = Counter(tuple(words[at:at + 5]) for at in range(len(words) - 4))
        repeated = {at + k for at in range(len(words) - 4) if windows[tuple(words[at:at + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        measures = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        assert tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == measures
        assert not (failed and row["kept"])


def test_shared_lines_dropped(spark, base):
    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\v\f\r"))

    lines = {i: (text or "").split("\n") for i, text in DOCUMENTS.items()}
    held = Counter(k for group in lines.values() for k in {key(line) for line in group})
    dropped = 0
    for i, row in by_id(queries.shared_lines_dropped(spark, base)).items():
        kept = [line for line in lines[i] if not key(line) or held[key(line)] < 10]
        assert (row["n_lines"], row["n_dropped"], row["kept_sha256"]) == (len(lines[i]), len(lines[i]) - len(kept), sha("\n".join(kept)))
        dropped += row["n_dropped"]
    assert dropped > 20


def test_near_duplicate_documents(spark, base):
    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = words_of(words)
        shingles = [" ".join(words[at:at + 3]) for at in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in DOCUMENTS.items()}
    component = {i: i for i in DOCUMENTS}
    for _ in DOCUMENTS:
        component = {i: min(component[j] for j in DOCUMENTS if (prints[i] ^ prints[j]).bit_count() <= 3) for i in DOCUMENTS}
    for i, row in by_id(queries.near_duplicate_documents(spark, base)).items():
        assert (row["fingerprint"], row["component_id"]) == (f"{prints[i]:016x}", component[i])


def test_token_file_contents(spark, base, token_ids):
    found, start = by_id(queries.token_file_contents(spark, base)), 0
    for i in sorted(DOCUMENTS):
        assert found[i] == {"doc_id": i, "start": start, "n_tokens": len(token_ids[i]), "ids_crc32": zlib.crc32(token_ids[i].tobytes())}
        start += len(token_ids[i])


def test_token_length_histogram(spark, base, token_ids):
    lengths = [len(ids) - 1 for ids in token_ids.values()]
    rows = queries.token_length_histogram(spark, base).collect()
    assert {row["n_tokens"]: row["documents"] for row in rows} == Counter(lengths)
    for row in rows:
        limit = row["n_tokens"]
        assert row["longer_documents"] == sum(n > limit for n in lengths) and row["source"] == "web"
        assert row["tokens"] == sum(n for n in lengths if n <= limit)
        assert row["truncated_tokens"] == sum(min(n, limit) for n in lengths)


def test_document_shards(spark, base):
    slots = defaultdict(list)
    for i, row in by_id(queries.document_shards(spark, base)).items():
        data = (DOCUMENTS[i] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_sequences(spark, base, token_ids):
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for row in queries.packed_sequences(spark, base).collect():
        ids = token_ids[row["doc_id"]]
        assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:row["start"] + row["length"]].tobytes()) and row["doc_tokens"] == len(ids)
        pieces[row["doc_id"]][row["start"]] = row["length"]
        sequences[row["sequence_id"]][row["offset"]] = row["length"]
    for held, size in [(pieces[i], len(ids)) for i, ids in token_ids.items()] + [(held, None) for held in sequences.values()]:
        end = 0
        for at in sorted(held):
            assert at == end
            end += held[at]
        assert end == size if size else end <= 1024


def test_quality_scores(spark, base):
    for i, row in by_id(queries.quality_scores(spark, base)).items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
