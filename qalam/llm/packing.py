"""Packing documents into training sequences of fixed length with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full ones; the
remaining pieces go, longest first, into the open sequence that they fill most tightly.
Each task packs its own documents in blocks of bounded size, so nothing is shuffled and
only the last few sequences of a block stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from qalam.llm.batches import small_slices
from qalam.llm.byte_bpe import byte_bpe

#: Tokens that a task gathers before it packs them.
BLOCK_TOKENS = 6_000_000

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")


class OpenSequences:
    """Partly filled sequences, found by the space they have left.

    A segment tree over the possible remaining capacities counts the open sequences
    below each node, so the tightest one with room is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the open sequence with the least room for ``length``, removed from here."""
        node = length + self._leaves
        if not self._count[node]:
            # up to the first right neighbour that holds a sequence, then down its left side
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return room, self._open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) for each piece, given their lengths from 1 to ``capacity``."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    still_open = OpenSequences(capacity)
    used = 0
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece]
        found = still_open.take(length) if length < capacity else None
        if found is None:
            found = capacity, used
            used += 1
        room, sequence = found
        placed[piece] = sequence, capacity - room
        if room > length:
            still_open.put(room - length, sequence)
    return placed


def _packed(block: list[tuple[int | None, bytes]], capacity: int, first_sequence: int) -> Iterator[pa.RecordBatch]:
    """The pieces of some documents, given as (doc_id, ids), packed among themselves."""
    pieces = [(doc_id, start, ids) for doc_id, ids in block for start in range(0, len(ids) // 4, capacity)]
    lengths = [min(capacity, len(ids) // 4 - start) for _, start, ids in pieces]
    placed = best_fit_decreasing(lengths, capacity)
    for at in range(0, len(pieces), 4096):
        some, places = pieces[at:at + 4096], placed[at:at + 4096]
        longs = {
            "doc_id": [doc_id for doc_id, _, _ in some],
            "start": [start for _, start, _ in some],
            "length": lengths[at:at + 4096],
            "doc_tokens": [len(ids) // 4 for _, _, ids in some],
            "sequence_id": [first_sequence + sequence for sequence, _ in places],
            "offset": [offset for _, offset in places],
        }
        yield pa.RecordBatch.from_pydict(
            {name: pa.array(values, pa.int64()) for name, values in longs.items()}
            | {"ids": pa.array([ids[4 * start:4 * (start + capacity)] for _, start, ids in some], pa.binary())})


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their place in a sequence: one row per piece.

    A document is the ids of its text, as the byte-level vocabulary at ``tokenizer_path``
    gives them, and ``end_id``. ``start`` counts the ids of the document before the piece,
    ``offset`` those of the sequence before it, and ``ids`` holds the piece as
    little-endian uint32. Sequence ids are unique but have gaps.

    A null or empty text is the end id alone. Repeated rows and null ``doc_id`` values are
    packed like any other; other columns are left out. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_bpe(tokenizer_path).encode, end_id.to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 33
        block: list[tuple[int | None, bytes]] = []
        tokens = 0
        for batch in small_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                block.append((doc_id, encode(text) + end))
                tokens += len(block[-1][1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from _packed(block, sequence_length, next_sequence)
                    next_sequence += tokens  # no block uses more sequences than it has tokens
                    block, tokens = [], 0
        yield from _packed(block, sequence_length, next_sequence)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
