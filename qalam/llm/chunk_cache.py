"""Encoding texts by remembered chunks.

A subword vocabulary never merges characters across certain places in a text, such as
the end of a word and the space after it. Cutting a text at those places and encoding
the chunks one by one gives the ids of the whole text, and since most chunks are common
words, their ids come from a table that each Python worker keeps.
"""

from __future__ import annotations

from collections.abc import Callable

#: Chunks a worker remembers in each of its two generations, together up to about 130 MB at usual word lengths.
REMEMBERED = 350_000


class ChunkCache(dict):
    """chunk -> encoded bytes, computed by ``encode`` on first use.

    Once ``limit`` chunks are held they become the older generation and replace the one
    before; chunks used again move back from there, so common words stay.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = REMEMBERED):
        super().__init__()
        self._encode = encode
        self._limit = limit
        self._older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        encoded = self._older.get(chunk)
        if encoded is None:
            encoded = self._encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[chunk] = encoded
        return encoded

    def join(self, chunks: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, chunks))
