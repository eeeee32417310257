"""Token files: document ids packed into the fewest bits that the vocabulary needs.

A file is a whole number of documents in a layout that numpy reads without Spark
(all numbers little-endian):

    8 bytes   TOKENPAK
    6 int64   place of the file in the order of all files, bits per id, ids per block,
              number of documents D, number of ids N, number of blocks B
    D int64   doc_id of each document (the lowest int64 stands for null)
    D int64   number of ids of each document
    B int64   byte offset of each block from the first one
    blocks    ids of ``bits`` bits each, lowest bit first, each block from a new byte

A line feed ends the file. Blocks are found by their offsets, so any range of ids is
read and unpacked alone. Spark's own file writer commits the files, on any storage that
Spark can write to, and repeats a lost task without leaving half-written ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.batches import small_slices
from qalam.llm.byte_bpe import byte_bpe

_MAGIC = b"TOKENPAK"
_NULL = -(1 << 63)

#: Ids that are packed and unpacked at once.
BLOCK_IDS = 1 << 16
#: Ids after which a task begins a new file.
FILE_IDS = 4_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack(data: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block, as uint32."""
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype("<u4")
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits,
                                   bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """One token file held in memory or mapped from disk."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != _MAGIC:
            raise ValueError("not a token file")
        self.order, self.bits, self.block_ids, documents, self.n_ids, blocks = np.frombuffer(data, "<i8", 6, 8).tolist()
        self.doc_ids = np.frombuffer(data, "<i8", documents, 56)
        self.lengths = np.frombuffer(data, "<i8", documents, 56 + 8 * documents)
        self._offsets = np.frombuffer(data, "<i8", blocks, 56 + 16 * documents)
        self._blocks = memoryview(data)[56 + 16 * documents + 8 * blocks:]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        first = start // self.block_ids
        found = [unpack(self._blocks[self._offsets[b]:], self.bits, min(self.block_ids, self.n_ids - b * self.block_ids))
                 for b in range(first, -(-stop // self.block_ids))]
        return np.concatenate([np.zeros(0, "<u4"), *found])[start - first * self.block_ids:stop - first * self.block_ids]


def token_file(order: int, doc_ids: list[int | None], documents: list[bytes], bits: int) -> bytes:
    """The bytes of one file; ``documents`` holds ids as little-endian uint32."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    blocks = [pack(ids[at:at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1]
    numbers = [order, bits, BLOCK_IDS, len(documents), len(ids), len(blocks),
               *(_NULL if d is None else d for d in doc_ids), *(len(d) // 4 for d in documents), *offsets]
    return b"".join([_MAGIC, np.array(numbers, "<i8").tobytes(), *blocks])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order to a new folder.

    A null or empty text is the end id alone. A null ``doc_id`` comes first; rows with the
    same ``doc_id`` are all kept, in order of their text. Other columns are left out, and an
    empty table gives a folder without token files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = byte_bpe(tokenizer_path), end_id.to_bytes(4, "little")
        bits = max(vocabulary.vocabulary_size - 1, end_id, 1).bit_length()
        order = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        documents: list[bytes] = []
        n_ids = 0
        for batch in small_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                documents.append(vocabulary.encode(text) + end)
                n_ids += len(documents[-1]) // 4
                if n_ids >= FILE_IDS:
                    yield pa.RecordBatch.from_pydict({"value": [token_file(order, doc_ids, documents, bits)]})
                    order, doc_ids, documents, n_ids = order + 1, [], [], 0
        if documents:
            yield pa.RecordBatch.from_pydict({"value": [token_file(order, doc_ids, documents, bits)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # the text format writes a value's bytes as they are, one value to a file here
    (ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files.

    ``file_order`` and ``file_start`` (ids before the document in its file) together sort
    the documents as they were written; ``ids`` holds little-endian uint32.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                stops = np.cumsum(file.lengths)
                starts = stops - file.lengths
                for at in range(0, len(stops), 1024):
                    own = slice(at, at + 1024)
                    first = int(starts[at])
                    ids = file.ids(first, int(stops[own][-1])).tobytes()
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[own], mask=file.doc_ids[own] == _NULL),
                        "file_order": pa.array([file.order] * len(stops[own]), pa.int64()),
                        "file_start": pa.array(starts[own]),
                        "n_tokens": pa.array(file.lengths[own]),
                        "ids": pa.array([ids[4 * (a - first):4 * (b - first)]
                                         for a, b in zip(starts[own].tolist(), stops[own].tolist(), strict=True)],
                                        pa.binary()),
                    })

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, "doc_id bigint, file_order bigint, file_start bigint, n_tokens bigint, ids binary"))
