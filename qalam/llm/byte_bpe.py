"""Token ids of whole texts by a byte-level BPE vocabulary of the tokenizers library."""

from __future__ import annotations

import functools
import json
import re
from array import array

import regex
from tokenizers import Tokenizer

from qalam.llm.chunk_cache import ChunkCache

# White space as the vocabulary's split pattern sees it (the Unicode property, which
# leaves out the four separators U+001C to U+001F that Python's own \s includes).
_SPACE = r"\t-\r \x85\xa0  -     　"

# A word with the one space before it, or white space up to the last character before a
# word. The split pattern has a boundary at each of these places whatever surrounds it.
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# The split pattern of byte-level vocabularies, for the inside of a chunk.
_PART = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+")

# Below this character every Unicode version agrees on which characters are letters and numbers.
_SETTLED = "Ͱ"


def _byte_characters() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    others = iter(range(256, 512))
    return "".join(chr(b) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else chr(next(others))
                   for b in range(256))


_BYTE_CHARACTERS = _byte_characters()
_SPACE_SYMBOL = _BYTE_CHARACTERS[ord(" ")]

# Marks that usually end a word; a run of them is a part of its own in the split pattern.
_MARKS = ".,;:!?"


class ByteBpe:
    """Ids of ``tokenizer.encode(text, add_special_tokens=False)`` as little-endian uint32 bytes.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._by_word = self._splits_at_words()
        self._words = ChunkCache(self._encode_word)
        self._marks = ChunkCache(self._encode_part)

    def _splits_at_words(self) -> bool:
        """Whether words can be encoded alone: plain byte-level splitting and no normaliser."""
        parts = json.loads(self._tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        return (parts["normalizer"] is None and split.get("type") == "ByteLevel"
                and split.get("use_regex", True) and not split["add_prefix_space"])

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        symbols = part.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [token.id for token in self._model.tokenize(symbols)]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if max(chunk) >= _SETTLED:
            return self._encode_whole(chunk)
        if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            return self._encode_part(chunk)
        return b"".join(map(self._encode_part, _PART.findall(chunk)))

    def _encode_word(self, word: str) -> bytes:
        """A word as ``encode`` cuts it: the space before it is left out, a line feed is kept."""
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and max(letters) < _SETTLED:
            if len(letters) < len(word):
                return self._words[letters] + self._marks[word[len(letters):]]
            if letters.isascii():
                return array("I", [token.id for token in self._model.tokenize(_SPACE_SYMBOL + letters)]).tobytes()
        return b"".join(map(self._encode_chunk, _CHUNK.findall(word if word[:1] == "\n" else " " + word)))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a null text is an empty one."""
        if not text:
            return b""
        if not self._by_word:
            return self._encode_whole(text)
        cut = text.replace("\n", " \n")
        if "  " in cut or " \n " in cut or cut[-1] == " " or not text.replace("\n", "").isprintable():
            # white space in a row, whose pieces depend on what follows
            return b"".join([self._words[c[1:]] if c[0] == " " and not (c[1:2] or " ").isspace() else self._encode_chunk(c)
                             for c in _CHUNK.findall(text)])
        first, *words = cut.split(" ")
        return (self._encode_chunk(first) if first else b"") + self._words.join(words)


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once in each Python worker."""
    return ByteBpe(path)
