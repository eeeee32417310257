"""SentencePiece encoding that keeps the place of every piece in the original text.

Normalisation is done here: the model's compiled character map replaces, at each place,
the longest string that it knows, and every normalised byte remembers the byte it came
from. The sentencepiece library then merges the normalised text into pieces, whose
lengths project them back to byte spans of the original text.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from qalam.llm.batches import map_batches
from qalam.llm.chunk_cache import ChunkCache

SPACE = "▁"  # stands for a space in pieces

#: Words that a worker remembers in each generation of its cache; their pieces take more room than plain ids.
WORDS = 150_000

_SPACED = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


class CharacterMap:
    """The compiled character map of a model: strings and what replaces them.

    The map is a double-array trie followed by the replacements, each ended by a zero
    byte. A unit holds the label of the edge that leads to it and the offset to its
    children; the value of a string, an index into the replacements, is in the child with
    label zero.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = array("I", compiled[4:4 + size])
        self._replacements = compiled[4 + size:]
        strings = [found.decode() for found in self._strings()]
        #: Bytes of the longest string.
        self.reach = max((len(s.encode()) for s in strings), default=0)
        single = sorted({s for s in strings if len(s) == 1})
        longer = sorted({s[:2] for s in strings if len(s) > 1})
        second = sorted({s[1] for s in longer})
        # where a string of the map can begin
        starts = [f"[{re.escape(''.join(single))}]"] * bool(single)
        starts += [f"[{re.escape(''.join(sorted({s[0] for s in longer})))}](?=[{re.escape(''.join(second))}])"] * bool(longer)
        self.starts = re.compile("|".join(starts) or r"(?!)", re.DOTALL)

    def _children(self, unit: int) -> int:
        return (unit >> 10) << ((unit & (1 << 9)) >> 6)

    def _strings(self) -> list[bytes]:
        units = np.array(self._units, np.int64)
        places = np.flatnonzero((units & 0xFF > 0) & (units >> 31 == 0))
        below = defaultdict(list)  # by the offset that an edge's label was added to
        for base, place in zip((places ^ (units[places] & 0xFF)).tolist(), places.tolist(), strict=True):
            below[base].append(place)
        found, stack = [], [(self._children(self._units[0]), b"")]
        while stack:
            base, prefix = stack.pop()
            for place in below.get(base, ()):
                string = prefix + bytes([self._units[place] & 0xFF])
                if self._units[place] >> 8 & 1:
                    found.append(string)
                stack.append((place ^ self._children(self._units[place]), string))
        return found

    def longest(self, text: bytes) -> tuple[int, bytes] | None:
        """Length of the longest string of the map that ``text`` begins with, and its replacement."""
        found, at = None, self._children(self._units[0])
        for length, label in enumerate(text, 1):
            at ^= label
            if at >= len(self._units) or self._units[at] & 0x800000FF != label:
                break
            has_value = self._units[at] >> 8 & 1
            at ^= self._children(self._units[at])
            if has_value:
                start = self._units[at] & 0x7FFFFFFF
                found = length, self._replacements[start:self._replacements.index(b"\0", start)]
        return found


class PieceEncoder:
    """Encodes texts as ``SentencePieceProcessor(model_file=path).encode`` does, with source spans."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        self._rules = model.normalizer_spec
        self._suffix = model.trainer_spec.treat_whitespace_as_suffix
        compiled = self._rules.precompiled_charsmap
        self._map = CharacterMap(compiled) if compiled else None
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)

        # the same vocabulary for text that is normalised already
        plain = sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False,
            escape_whitespaces=self._rules.escape_whitespaces)
        prepared = sentencepiece_model_pb2.ModelProto()
        prepared.CopyFrom(model)
        prepared.normalizer_spec.CopyFrom(plain)
        self._merger = sentencepiece.SentencePieceProcessor(model_proto=prepared.SerializeToString())

        self._unknown = self._merger.unk_id()
        self._lengths = [1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces]

        # Where no piece goes on after a word with another space, words are merged alone.
        merges = [p.piece for p in model.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
        by_word = (model.trainer_spec.byte_fallback and not self._suffix
                   and model.trainer_spec.model_type == model.trainer_spec.BPE
                   and all(SPACE not in piece.lstrip(SPACE) for piece in merges))
        self._words = ChunkCache(self._merge_word, WORDS) if by_word else None

    def _merge(self, normalised: str) -> bytes:
        """Id and byte length of each piece, as uint32 pairs."""
        ids = self._merger.encode(normalised)
        if self._unknown in ids:  # an unknown piece is as long as what it covers
            lengths = [len(piece.encode()) for piece in self._merger.encode(normalised, out_type=str)]
        else:
            lengths = [self._lengths[i] for i in ids]
        return array("I", chain.from_iterable(zip(ids, lengths, strict=True))).tobytes()

    def _merge_word(self, word: str) -> bytes:
        return self._merge(SPACE + word)

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        """Text after the character map, and for each byte of it the byte of ``text`` it came from."""
        whole = text.encode()
        if self._map is None:
            return whole, np.arange(len(whole) + 1)
        out, sources, at, char_at = [], [], 0, 0
        for match in self._map.starts.finditer(text):
            begin = at + len(text[char_at:match.start()].encode())
            if match.start() < char_at:
                continue
            found = self._map.longest(whole[begin:begin + self._map.reach])
            if found is None:
                continue
            length, replacement = found
            out += whole[at:begin], replacement
            sources += np.arange(at, begin), np.full(len(replacement), begin)
            char_at = match.start() + len(whole[begin:begin + length].decode())
            at = begin + length
        out.append(whole[at:])
        sources.append(np.arange(at, len(whole) + 1))
        return b"".join(out), np.concatenate(sources)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each byte of it and its end the byte of ``text`` it came from."""
        replaced, source = self._replaced(text)
        raw = np.frombuffer(replaced, np.uint8)
        is_space = raw == 32
        begin = 0  # of the first piece, deleted characters before it included
        if self._rules.remove_extra_whitespaces:
            begin = source[len(replaced) - len(replaced.lstrip(b" "))] if replaced[:1] == b" " else 0
            keep = ~is_space
            keep[1:] |= ~is_space[:-1]  # the first of each run
            last = len(raw) - len(replaced) + len(replaced.rstrip(b" "))
            keep[last:] = False
            keep[:len(replaced) - len(replaced.lstrip(b" "))] = False
            raw, is_space = raw[keep], is_space[keep]
            source = np.append(source[:-1][keep], source[last] if len(source) > last else source[-1])
        if not text or self._rules.remove_extra_whitespaces and not len(raw):
            return "", source[-1:]
        normalised = raw.tobytes().decode()
        if self._rules.escape_whitespaces:
            normalised = normalised.replace(" ", SPACE)
            source = np.repeat(source, np.append(np.where(is_space, 3, 1), 1))
        if self._rules.add_dummy_prefix:
            mark = SPACE if self._rules.escape_whitespaces else " "
            size = len(mark.encode())
            if self._suffix:
                normalised += mark
                source = np.append(source, np.repeat(source[-1], size))
            else:
                normalised = mark + normalised
                source = np.append(np.repeat(begin, size), source)
        return normalised, source

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) and an array of (begin, end) byte spans, without begin and end ids."""
        normalised, source = self.normalise(text or "")
        if not normalised:
            return np.zeros(0, "<u4"), np.zeros((0, 2), "<u4")
        if self._words is None:
            pairs = self._merge(normalised)
        else:
            first, *words = normalised.split(SPACE)
            if "" in words:  # spaces in a row stay together
                words = _SPACED.findall(normalised, len(first))
            pairs = (self._merge(first) if first else b"") + self._words.join(words)
        ids, lengths = np.frombuffer(pairs, "<u4").reshape(-1, 2).T
        edges = source[np.append(0, np.cumsum(lengths, dtype=np.int64))]
        return ids, np.stack([edges[:-1], edges[1:]], axis=1).astype("<u4")


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The model at ``path``, loaded once in each Python worker."""
    return PieceEncoder(path)


@functools.lru_cache(maxsize=2)
def _decoder(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, spans) of every text, with the model's begin and end ids.

    ``ids`` holds little-endian uint32, ``spans`` two of them per id: the first byte of the
    original text that the piece covers and the byte after its last. Begin and end ids
    cover nothing. A null text is an empty one; repeated rows and null ``doc_id`` values
    are encoded like any other, and other columns are left out.
    """

    def convert(batch: pa.RecordBatch) -> dict:
        encoder = piece_encoder(model_path)
        begin, end = encoder.processor.bos_id(), encoder.processor.eos_id()
        all_ids, all_spans = [], []
        for text in batch.column(1).to_pylist():
            ids, spans = encoder.encode(text)
            stop = len(text.encode()) if text else 0
            all_ids.append(np.concatenate([[begin], ids, [end]]).astype("<u4").tobytes())
            all_spans.append(np.concatenate([[[0, 0]], spans, [[stop, stop]]]).astype("<u4").tobytes())
        return {"doc_id": batch.column(0).cast(pa.int64()), "ids": pa.array(all_ids, pa.binary()),
                "spans": pa.array(all_spans, pa.binary())}

    return map_batches(docs.select("doc_id", "text"), convert, "doc_id bigint, ids binary, spans binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, text): the text that the library decodes from ``ids``; null ids give an empty text."""

    def convert(batch: pa.RecordBatch) -> dict:
        decode = _decoder(model_path).decode
        texts = [decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "ids": batch.column(1), "text": pa.array(texts, pa.string())}

    return map_batches(encoded.select("doc_id", "ids"), convert, "doc_id bigint, ids binary, text string")
