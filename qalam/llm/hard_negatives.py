"""Hard negatives: for an anchor and a positive, rows of other labels that are nearly as similar.

Scores are inner products of integer vectors. Most pairs are ruled out by short codes:

* A vector is rotated at random, its signs are one code, and its inner product with that code
  is stored beside it. What is left of the vector is coded again, a few times over.
* Counting the bits in which two codes differ estimates the score of two vectors. By the
  Cauchy-Schwarz inequality the error is at most what the codes leave over of the two vectors,
  so the true score surely lies in an interval around the estimate.
* Only pairs whose interval reaches a score that could still matter are scored in integers.

No pair is lost, so the result is exact. Rows are spread over lanes of bounded size. A lane
keeps its rows in memory while all anchors stream past, and returns the best rows of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.operators.ordering import top_k
from qalam.session import pin

#: Codes of one vector; each leaves about two thirds of the length that the one before left.
CODES = 4
#: Rows that one task holds in memory. Every lane receives all anchors.
LANE_ROWS = 32_768
#: Anchors and rows compared at once, so that the estimates stay in the processor's cache.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 128, 4096
#: Smallest size of a component with which scores might not fit in 64 bits.
TOO_LARGE = 16_384
_LOWEST, _HIGHEST = -(2**62), 2**62


class CodedVectors:
    """Integer vectors with their sign codes and what these leave over."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        count, dims = vectors.shape
        rotation, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, dims)))
        left = vectors @ rotation
        coded = np.zeros_like(left)
        codes = np.zeros((CODES, count, math.ceil(dims / 64) * 8), np.uint8)
        self.alignments = np.zeros((CODES, count), np.float32)
        for code in range(CODES):
            codes[code, :, :math.ceil(dims / 8)] = np.packbits(left >= 0, axis=1)
            signs = np.where(left >= 0, 1.0, -1.0) / math.sqrt(dims)
            alignment = np.einsum("ij,ij->i", left, signs)
            self.alignments[code] = alignment
            coded += alignment[:, None] * signs
            left -= alignment[:, None] * signs
        self.codes = codes.view(np.uint64)
        self.coded, self.left = np.linalg.norm(coded, axis=1), np.linalg.norm(left, axis=1)

    def intervals(self, of: slice, other: CodedVectors, to: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products of the vectors ``of`` with the ``other`` ones ``to``."""
        differing = np.zeros((len(self.ids[of]), len(other.ids[to])), np.float32)
        for mine, alignment in zip(self.codes[:, of], self.alignments[:, of], strict=True):
            for theirs, weight in zip(other.codes[:, to], other.alignments[:, to], strict=True):
                for word in range(mine.shape[1]):
                    bits = np.bitwise_count(mine[:, None, word] ^ theirs[None, :, word])
                    differing += bits * weight * alignment[:, None]
        differing *= 2 / self.vectors.shape[1]
        total, other_total = self.alignments[:, of].sum(axis=0), other.alignments[:, to].sum(axis=0)
        coded, left, other_coded, other_left = self.coded[of], self.left[of], other.coded[to], other.left[to]
        # the last two terms cover the rounding of 32-bit numbers
        mine = np.stack([total, coded, left, 1e-5 * coded, np.ones(len(coded))], axis=1).astype(np.float32)
        theirs = np.stack([other_total, other_left, other_coded + other_left, other_coded, np.ones(len(other_coded))])
        theirs = theirs.astype(np.float32)
        upper = mine @ theirs - differing
        theirs[1:] *= -1
        return mine @ theirs - differing, upper


class BestRows:
    """The best rows of a lane for every anchor and each of the score ranges that it asks for."""

    def __init__(self, anchors: CodedVectors, lows: np.ndarray, highs: np.ndarray, same_label: bool, keep: int):
        self.anchors, self.lows, self.highs, self.same_label = anchors, lows, highs, same_label
        self.scores = np.full((*lows.shape, keep), _LOWEST)
        self.ids = np.zeros((*lows.shape, keep), np.int64)

    def search(self, rows: CodedVectors) -> None:
        for first in range(0, len(self.anchors.ids), ANCHORS_AT_ONCE):
            start, size = 0, 256  # the first, small steps show early which scores matter
            while start < len(rows.ids):
                self._compare(slice(first, first + ANCHORS_AT_ONCE), rows, slice(start, start + size))
                start, size = start + size, min(size * 2, ROWS_AT_ONCE)

    def _compare(self, part: slice, rows: CodedVectors, piece: slice) -> None:
        lows, highs = self.lows[part], self.highs[part]
        wanted = np.maximum(lows, self.scores[part][:, :, -1])  # what fills a place or takes the last one
        floor = np.where(lows <= highs, wanted, _HIGHEST).min(axis=1).astype(np.float32)
        lower, upper = self.anchors.intervals(part, rows, piece)
        possible = (upper >= floor[:, None]) & (lower <= highs.max(axis=1).astype(np.float32)[:, None])
        possible &= (self.anchors.labels[part][:, None] == rows.labels[piece]) == self.same_label
        possible &= self.anchors.ids[part][:, None] != rows.ids[piece]
        anchor, row = np.nonzero(possible)
        score = np.empty(len(anchor), np.int64)
        for at in range(0, len(anchor), 65_536):
            some = slice(at, at + 65_536)
            score[some] = np.einsum("ij,ij->i", self.anchors.vectors[part][anchor[some]], rows.vectors[piece][row[some]])
        for place in range(lows.shape[1]):
            fits = (score >= wanted[anchor, place]) & (score <= highs[anchor, place])
            self._merge(part, place, anchor[fits], score[fits], rows.ids[piece][row[fits]])

    def _merge(self, part: slice, place: int, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take new rows in, higher scores and then smaller ids first."""
        best, best_ids = self.scores[part][:, place], self.ids[part][:, place]
        held = np.nonzero(best > _LOWEST)
        anchor = np.concatenate((held[0], anchor))
        score, ids = np.concatenate((best[held], score)), np.concatenate((best_ids[held], ids))
        order = np.lexsort((ids, -score, anchor))
        anchor, score, ids = anchor[order], score[order], ids[order]
        position = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = position < best.shape[1]
        best[anchor[kept], position[kept]] = score[kept]
        best_ids[anchor[kept], position[kept]] = ids[kept]

    def found(self) -> pa.RecordBatch:
        anchor, place, position = np.nonzero(self.scores > _LOWEST)
        return pa.RecordBatch.from_pydict({
            "anchor_id": self.anchors.ids[anchor], "place": place.astype(np.int32),
            "row_id": self.ids[anchor, place, position], "score": self.scores[anchor, place, position]})


def _best_rows(rows: DataFrame, anchors: DataFrame, lanes: int, same_label: bool, keep: int) -> DataFrame:
    """(anchor_id, place, row_id, score): the ``keep`` best rows of each lane.

    ``anchors`` has arrays ``lows`` and ``highs`` of the score ranges; ``place`` tells which one a row is in.
    """
    no_range = F.array().cast("array<long>")
    lane = F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int")
    arriving = rows.select(lane.alias("lane"), "*", no_range.alias("lows"), no_range.alias("highs")).unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), "*"))

    def matrix(column: pa.Array, rows: int) -> np.ndarray:
        return np.array(column.flatten()).reshape(rows, -1)

    def coded(batches: list[pa.RecordBatch]) -> CodedVectors:
        return CodedVectors(*(np.concatenate([np.array(b[name]) for b in batches]) for name in ("id", "label")),
                            np.concatenate([matrix(b["vector"], b.num_rows) for b in batches]).astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lane_rows = [], None
        for batch in batches:  # rows first, as their ranges are empty
            n_rows = int((np.diff(np.array(batch["lows"].offsets)) == 0).sum())
            if n_rows:
                held.append(batch.slice(0, n_rows))
            asking = batch.slice(n_rows)
            if asking.num_rows and held:
                lane_rows = lane_rows or coded(held)
                best = BestRows(coded([asking]), matrix(asking["lows"], asking.num_rows),
                                matrix(asking["highs"], asking.num_rows), same_label, keep)
                best.search(lane_rows)
                yield best.found()

    return (arriving.repartitionById(lanes, "lane").sortWithinPartitions(F.size("lows")).drop("lane")
            .mapInArrow(run, "anchor_id long, place int, row_id long, score long"))


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector): each component times ``scale``, rounded down; one row per ``vec_id``."""
    usable = F.forall("embedding", lambda x: F.abs(x) < TOO_LARGE) & (F.size("embedding") > 0)
    return (vectors.where("vec_id is not null and label is not null").where(usable)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``id``. The positives of an anchor are the best other rows of its label. For each, the best
    rows of other labels are returned whose score is ``least`` to ``most`` percent of the
    positive's. Equal scores are ordered by id.

    Rows take no part if the id, label, vector or a component is null, if a component isn't
    finite or is ``TOO_LARGE``, or if the vector doesn't have the most common length. Of rows
    with one id, the one with the lowest label, then vector, counts. Other columns are ignored.
    """
    rows = pin(integer_vectors(vectors))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    length, lanes = (common["length"], math.ceil(common["rows"] / LANE_ROWS)) if common else (0, 1)
    rows = rows.where(F.size("vector") == length)
    anchors = rows.where(is_anchor)

    any_score = anchors.withColumns({"lows": F.array(F.lit(_LOWEST)), "highs": F.array(F.lit(_HIGHEST))})
    similar = pin(top_k(_best_rows(rows, any_score, lanes, True, positives), ["anchor_id"],
                        [F.desc("score"), F.asc("row_id")], positives, "position"))

    # div rounds towards zero, so what is above a multiple of 100 goes first
    low, high = (F.expr(f"({share} - pmod({share}, 100)) div 100") for share in (f"(score * {least} + 99)", f"(score * {most})"))
    ranges = (similar.withColumns({"low": low, "high": high})
              .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("position", "low", "high"))).alias("ranges")))
    missing = F.array_repeat(F.struct(F.lit(0).alias("position"), F.lit(1).cast("long").alias("low"),
                                      F.lit(0).cast("long").alias("high")), positives - F.size("ranges"))
    asking = (anchors.join(ranges, anchors["id"] == ranges["anchor_id"]).withColumn("ranges", F.concat("ranges", missing))
              .select("id", "label", "vector", F.col("ranges.low").alias("lows"), F.col("ranges.high").alias("highs")))
    near = top_k(_best_rows(rows, asking, lanes, False, negatives), ["anchor_id", "place"],
                 [F.desc("score"), F.asc("row_id")], negatives)
    return (near.withColumnRenamed("row_id", "negative_id").withColumnRenamed("score", "negative_score")
            .join(similar.select("anchor_id", (F.col("position") - 1).alias("place"), F.col("row_id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
