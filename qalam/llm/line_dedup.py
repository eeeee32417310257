"""Removing lines that many documents share, with an index that documents can leave again.

The index counts, exactly, in how many documents each line occurs. Lines at or above a
threshold are also held in cuckoo filters, one per shard of the hash space, which are
small enough for every worker. Adding and deleting documents changes the counts, and only
lines that cross the threshold enter or leave the filters. When the frequent lines outgrow
their shards, the filters are built anew from the counts with more of them.

Dropping lines then needs no shuffle of texts: a line goes if the filters know it. The few
rare lines that the filters would take for frequent ones are found beforehand by testing
every counted line, so the result is exact. Filters too large for the workers' memory are
passed over: line hashes are then joined with the counts, which gives the same result.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.batches import small_slices
from qalam.llm.cuckoo import CuckooFilter

_BLANK = b" \t\n\x0b\x0c\r"
_COUNTS = "line binary, n_docs bigint, was_frequent boolean"
_FILTERS = "shard int, shards int, filter binary"

#: Frequent lines for which one shard of the hash space, with a filter of its own, is meant.
SHARD_LINES = 100_000
#: Bytes of filters that a worker may hold.
FILTER_BYTES = 128_000_000


def line_hash(line: bytes) -> bytes | None:
    """128-bit hash of a line without edge blanks and with A-Z in lower case; None for a blank line."""
    key = line.strip(_BLANK).lower()
    return xxhash.xxh3_128_digest(key) if key else None


def _hashes(lines: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(lines), "<u8").reshape(-1, 2)


def _shards(lines: list[bytes], shards: int) -> np.ndarray:
    """The shard of each hash, from its last four bytes."""
    return np.frombuffer(b"".join(lines), ">u4")[3::4] % shards


def count_lines(docs: DataFrame) -> DataFrame:
    """(line, n_docs): the number of rows of ``docs`` in which each line occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 16_000_000):
            counts: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                counts.update({line_hash(line) for line in (text or "").encode().split(b"\n")} - {None})
            yield pa.RecordBatch.from_pydict({"line": pa.array(counts.keys(), pa.binary()),
                                              "n": pa.array(counts.values(), pa.int64())})

    return (docs.select("text").mapInArrow(run, "line binary, n bigint")
            .groupBy("line").agg(F.sum("n").alias("n_docs")))


class LineIndex:
    """Document counts of lines and filters of the frequent ones, as tables in ``folder``.

    Every change writes a new version beside the old ones, so a job that fails midway leaves
    the index as it was. To open an index again, give the version that it had reached.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 10, version: int = 0):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self.min_documents = min_documents
        self.version = version

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self.version:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(f"{self._folder}/version-{self.version}/{name}")

    def counts(self) -> DataFrame:
        """(line, n_docs, was_frequent) of every line of the documents in the index."""
        return self._table("counts", _COUNTS)

    def insert(self, docs: DataFrame) -> None:
        """Add documents; every row counts as one."""
        self._change(count_lines(docs))

    def delete(self, docs: DataFrame) -> None:
        """Take out documents that were inserted before, given with the same texts."""
        self._change(count_lines(docs).withColumn("n_docs", -F.col("n_docs")))

    def _change(self, changes: DataFrame) -> None:
        enough = self.min_documents
        target = f"{self._folder}/version-{self.version + 1}"
        before = self.counts().select("line", "n_docs", F.col("n_docs").alias("before"))
        (before.unionByName(changes.withColumn("before", F.lit(0).cast("long")))
         .groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before"))
         .where("n_docs > 0 or before > 0")
         .select("line", "n_docs", (F.col("before") >= enough).alias("was_frequent"))
         .write.parquet(f"{target}/counts"))

        filters = self._table("filters", _FILTERS)
        self.version += 1
        lines = self.counts().withColumn("enters", F.col("n_docs") >= enough)
        crossing = lines.where("enters <> was_frequent")
        shards = filters.agg(F.max("shards")).first()[0] or 0
        needed = 1 << (lines.where("enters").count() // SHARD_LINES).bit_length()
        if needed > shards:
            shards, filters, crossing = needed, filters.where("false"), lines.where("enters")

        def updated(old: pa.Table, crossing: pa.Table) -> pa.Table:
            shard = (old if old.num_rows else crossing).column("shard")[0].as_py()
            lines, enters = crossing.column("line").to_pylist(), crossing.column("enters").to_pylist()
            new = [line for line, entering in zip(lines, enters, strict=True) if entering]
            known = (CuckooFilter.from_bytes(old.column("filter")[0].as_py()) if old.num_rows
                     else CuckooFilter(expected=len(new)))
            known.remove(_hashes([line for line, entering in zip(lines, enters, strict=True) if not entering]))
            known.add(_hashes(new))
            return pa.table({"shard": pa.array([shard], pa.int32()), "shards": pa.array([shards], pa.int32()),
                             "filter": [known.to_bytes()]})

        shard = (F.conv(F.hex(F.substring("line", 13, 4)), 16, 10).cast("long") % shards).cast("int")
        (filters.groupBy("shard")
         .cogroup(crossing.select(shard.alias("shard"), "line", "enters").groupBy("shard"))
         .applyInArrow(updated, _FILTERS).write.parquet(f"{target}/filters"))

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines found in ``min_documents`` documents or more.

        Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of those names are
        replaced and all others kept. Lines are split at line feeds. A null or empty text is
        one empty line and becomes an empty text; blank lines always stay. The documents
        must be in the index, or have left it with the last change. Repeated rows are treated alike.
        """
        docs = docs.drop("n_lines", "n_dropped")
        size = self._table("filters", _FILTERS).agg(F.sum(F.length("filter"))).first()[0] or 0
        if size <= FILTER_BYTES:
            return _without(docs, docs.columns, self._known_lines())
        # equal texts lose equal lines, so a digest of the text is key enough
        digest = F.sha2(F.coalesce("text", F.lit("")), 256)
        frequent = self.counts().where(F.col("n_docs") >= self.min_documents).select("line")
        gone = (docs.select(digest.alias("_digest"), "text").mapInArrow(_lines_of_texts, "_digest string, line binary")
                .join(frequent, "line", "left_semi")
                .groupBy("_digest").agg(F.collect_set("line").alias("_gone")))
        found = docs.withColumn("_digest", digest).join(gone, "_digest", "left").select(*docs.columns, "_gone")
        return _without(found, docs.columns, lambda batch, lines: {
            line for row in batch.column(batch.num_columns - 1).to_pylist() for line in row or ()})

    def _known_lines(self) -> Callable[[pa.RecordBatch, set[bytes]], set[bytes]]:
        """A function that finds the frequent ones of a batch's lines with the filters."""
        filters = self._table("filters", _FILTERS).collect()  # up to FILTER_BYTES
        shards = filters[0]["shards"] if filters else 1
        known = self._spark.sparkContext.broadcast({row["shard"]: bytes(row["filter"]) for row in filters})

        def frequent(lines: list[bytes]) -> np.ndarray:
            """Whether the filters know each hash."""
            loaded = _loaded_filters(known)
            hashes, own_shards = _hashes(lines), _shards(lines, shards)
            found = np.zeros(len(lines), bool)
            for shard in np.unique(own_shards).tolist():
                if shard in loaded:
                    own = own_shards == shard
                    found[own] = loaded[shard].contains(hashes[own])
            return found

        def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = batch.column(0)
                yield pa.RecordBatch.from_pydict({"line": lines.filter(pa.array(frequent(lines.to_pylist())))})

        rare = self.counts().where(F.col("n_docs") < self.min_documents).select("line")
        exceptions = {bytes(row["line"]) for row in rare.mapInArrow(mistaken, "line binary").collect()}

        def find(batch: pa.RecordBatch, lines: set[bytes]) -> set[bytes]:
            asked = list(lines - exceptions)
            return {line for line, known in zip(asked, frequent(asked), strict=True) if known}

        return find


def _lines_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, line hash) of the distinct lines of each text."""
    for batch in small_slices(batches):
        texts = dict(zip(*(column.to_pylist() for column in batch.columns), strict=True))
        pairs = [(digest, line) for digest, text in texts.items()
                 for line in {line_hash(line) for line in (text or "").encode().split(b"\n")} - {None}]
        yield pa.RecordBatch.from_arrays([pa.array([digest for digest, _ in pairs], pa.string()),
                                          pa.array([line for _, line in pairs], pa.binary())], ["_digest", "line"])


def _without(docs: DataFrame, names: list[str], find: Callable[[pa.RecordBatch, set[bytes]], set[bytes]]) -> DataFrame:
    """The columns ``names`` of ``docs`` without the lines that ``find`` names for each batch, and the numbers of lines."""
    at = [name.lower() for name in names].index("text")
    schema = docs.select(names).withColumns({"text": F.lit(""), "n_lines": F.lit(None).cast("long"),
                                             "n_dropped": F.lit(None).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            split = [(text or "").encode().split(b"\n") for text in batch.column(at).to_pylist()]
            hashed = [[line_hash(line) for line in lines] for lines in split]
            gone = find(batch, {h for hashes in hashed for h in hashes if h})
            kept = [[line for line, h in zip(lines, hashes, strict=True) if h not in gone]
                    for lines, hashes in zip(split, hashed, strict=True)]
            columns = batch.columns[:len(names)]
            columns[at] = pa.array([b"\n".join(lines).decode() for lines in kept], pa.string())
            counts = [pa.array(map(len, lines), pa.int64()) for lines in (split, kept)]
            yield pa.RecordBatch.from_arrays([*columns, counts[0], pa.compute.subtract(*counts)], schema.names)

    return docs.mapInArrow(run, schema)


@functools.lru_cache(maxsize=1)
def _loaded_filters(known: Broadcast) -> dict[int, CuckooFilter]:
    """The filters of a broadcast variable, read once in each Python worker."""
    return {shard: CuckooFilter.from_bytes(data) for shard, data in known.value.items()}
