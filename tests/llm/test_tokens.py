"""Tokenising, token files, token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from qalam.llm import packing, pieces, token_counts, token_files
from qalam.llm.byte_bpe import ByteBpe
from qalam.session import checkpoint_root

PARTS = [" ", "  ", "\n", "\n\n", "\t", " \n", "\r\n", "a", "Hello", "'s", "'re", "12", "½", ".", "!!", "\x1c", "\x85",
         "\xa0", "　", "é", "é", "漢", "<|endoftext|>", "<s>", "🙂", "\0", "▁", "ﬁ", "①", "ｶﾞ"]


def mixed_texts(count):
    chance = random.Random(3)
    return ["".join(chance.choices(PARTS, k=chance.randint(0, 12))) for _ in range(count)]


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="session")
def expected(vocabulary, documents):
    """(doc_id, ids and the end id) of every document, by the library."""
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return [(i, tokenizer.encode(text or "", add_special_tokens=False).ids + [0]) for i, text in documents]


def test_byte_bpe_equals_the_library(vocabulary):
    own, library = ByteBpe(vocabulary), Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    for text in mixed_texts(5000):
        assert ids_of(own.encode(text)) == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("character_map", [None, "plain", "trimmed"])
def test_pieces_and_spans_equal_the_library(piece_model, tmp_path, character_map):
    path = piece_model
    if character_map:  # the same pieces with a Unicode character map, and with extra spaces removed
        with open(piece_model, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
        model.normalizer_spec.remove_extra_whitespaces = character_map == "trimmed"
        path = str(tmp_path / "mapped.model")
        with open(path, "wb") as file:
            file.write(model.SerializeToString())
    encoder = pieces.PieceEncoder(path)
    for text in mixed_texts(2000):
        ids, spans = encoder.encode(text)
        library = encoder.processor.encode(text, return_type="proto").pieces
        assert ids.tolist() == [piece.id for piece in library], repr(text)
        if character_map == "trimmed" and ("\x1c" in text or "\0" in text):
            continue  # deleted characters among removed spaces may go to either neighbour
        # the library gives all bytes of a character to the last of its byte pieces
        for own, piece in zip(spans.tolist(), library, strict=True):
            assert encoder.processor.is_byte(piece.id) or own == [piece.begin, piece.end], repr(text)


def test_piece_round_trip(docs, no_docs, documents, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    encoded = pieces.encode_pieces(docs, piece_model)
    found = [(row["doc_id"], ids_of(row["ids"]), row["text"]) for row in pieces.decode_pieces(encoded, piece_model).collect()]
    wanted = [(i, library.encode(text or "", add_bos=True, add_eos=True)) for i, text in documents]
    assert sorted(found, key=repr) == sorted([(i, ids, library.decode(ids)) for i, ids in wanted], key=repr)
    assert pieces.encode_pieces(no_docs, piece_model).isEmpty()


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 1001) == ids).all()


def test_random_access_in_a_token_file():
    ids = np.random.default_rng(1).integers(0, 50257, 3 * token_files.BLOCK_IDS + 5).astype("<u4")
    for bits in (16, 17):
        file = token_files.TokenFile(token_files.token_file(7, [4, None], [ids[:10].tobytes(), ids[10:].tobytes()], bits))
        for start, stop in ((0, 0), (0, 5), (65_530, 65_540), (10, len(ids)), (len(ids) - 3, len(ids))):
            assert (file.ids(start, stop) == ids[start:stop]).all()
        assert file.order == 7 and file.lengths.tolist() == [10, len(ids) - 10]


def test_token_files_round_trip(spark, docs, no_docs, expected, vocabulary):
    folder = f"{checkpoint_root(spark)}/token-file-test"
    token_files.write_token_files(docs, folder, vocabulary)
    rows = token_files.read_token_files(spark, folder).orderBy("file_order", "file_start").collect()
    assert sorted([(r["doc_id"], ids_of(r["ids"])) for r in rows], key=repr) == sorted(expected, key=repr)
    assert [-1 if r["doc_id"] is None else r["doc_id"] for r in rows] == sorted(-1 if i is None else i for i, _ in expected)
    token_files.write_token_files(no_docs, f"{folder}-empty", vocabulary)
    assert token_files.read_token_files(spark, f"{folder}-empty").isEmpty()


def test_packing_places_every_token_once(docs, no_docs, expected, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, sequence_length=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        texts[row["doc_id"], row["doc_tokens"]].append((row["start"], ids_of(row["ids"])))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    whole = {(i, len(ids)): ids for i, ids in expected}
    for key, parts in texts.items():
        copies = sum(1 for i, ids in expected if (i, len(ids)) == key)
        joined = [part for start in sorted({s for s, _ in parts}) for part in next(p for s, p in parts if s == start)]
        assert joined == whole[key] and sum(len(p) for _, p in parts) == copies * key[1]
    assert packing.pack_documents(no_docs, vocabulary).isEmpty()


def test_best_fit_decreasing_equals_a_search_of_all_sequences():
    chance = random.Random(5)
    lengths = [chance.randint(1, 50) for _ in range(400)]
    placed = packing.best_fit_decreasing(lengths, 50)
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if not fitting:
            rooms.append(50)
            fitting = [len(rooms) - 1]
        rooms[min(fitting, key=lambda i: rooms[i])] -= length
    assert len({sequence for sequence, _ in placed}) == len(rooms)


def test_length_histogram_answers_every_limit(docs, no_docs, expected, vocabulary):
    histogram = token_counts.length_histogram(docs, vocabulary, "shard").cache()
    lengths = [len(ids) - 1 for _, ids in expected]
    for row in histogram.collect():
        limit = row["n_tokens"]
        assert row["documents"] == lengths.count(limit)
        assert row["longer_documents"] == sum(n > limit for n in lengths)
        assert row["tokens"] == sum(n for n in lengths if n <= limit)
        assert row["truncated_tokens"] == sum(min(n, limit) for n in lengths)
    limits = [0, 3, 20, 1024, 10**6]
    totals = {r["limit"]: r["truncated_tokens"] for r in token_counts.truncated_totals(histogram, limits, "shard").collect()}
    assert totals == {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    for share in (0.1, 0.5, 1.0):
        least = min(n for n in lengths if sum(m <= n for m in lengths) >= share * len(lengths))
        assert token_counts.length_quantile(histogram, share, "shard").first()["n_tokens"] == least
    assert token_counts.length_histogram(no_docs, vocabulary, "shard").isEmpty()


def test_character_map_with_a_long_string():
    string = b"x" * 300
    # a trie of one branch, compiled by hand: every unit holds the byte that leads to it and the way to its children
    units, at = np.zeros(302 * 256, np.uint32), 0
    for depth, label in enumerate(string):
        below = (depth + 1) * 256
        units[at] |= (at ^ below) << 10
        at = below ^ label
        units[at] = label
    end = 301 * 256
    units[at] |= (at ^ end) << 10 | 1 << 8
    units[end] = 1 << 31
    compiled = len(units.tobytes()).to_bytes(4, "little") + units.tobytes() + b"y\0"
    known = pieces.CharacterMap(compiled)
    assert known.reach == 300 and known.longest(string + b"x") == (300, b"y")
