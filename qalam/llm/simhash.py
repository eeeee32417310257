"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within three bits meet at a third one that both reach by flipping about
half of the bits in which they differ. So every fingerprint has variants, and fingerprints
with a variant in common are candidates. Which variants are needed follows from parity.
Fingerprints one or three bits apart have different parities (numbers of set bits, even or
odd), and those two bits apart have equal ones:

* every fingerprint has its 64 variants with one flipped bit,
* odd fingerprints are also variants of themselves, which covers one differing bit,
* even fingerprints also have variants with two flipped bits, which covers three. Of any
  three bits two lie in the same half, so pairs of bits within a half are enough.

All fingerprints that reach a variant with at most one flip are within two bits of each
other, and within three bits of those that reach it with two. Linking each of them to the
lowest of the former therefore keeps all groups together with one link per variant,
however many near copies there are.

Variants that share a half travel as one row: a fingerprint is sent to every value within
one bit of its left half and of its right half, and the variants with that half are made
where it arrives. That is 66 rows for each fingerprint instead of over 500.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.llm.batches import map_batches, whole_runs
from qalam.operators.components import connected_components
from qalam.session import pin

#: Bits in which the fingerprints of near duplicates may differ.
MAX_BITS = 3


def simhash(text: str | None, words: int) -> int:
    """64-bit fingerprint of the text's shingles, as a signed integer.

    Shingles are ``words`` words in a row, joined by single spaces, with A-Z in lower case.
    A bit is set if it is set in over half of their XXH64 hashes (seed 42). A text with
    fewer words is one shingle, and one without words has fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], "<u8")
    else:
        stops = np.cumsum([len(word) + 1 for word in found])
        starts = [0, *stops[:-words].tolist()]
        spans = zip(starts, (stops[words - 1:] - 1).tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def convert(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0).cast(pa.int64()),
                "fingerprint": pa.array([simhash(text, words) for text in batch.column(1).to_pylist()], pa.int64())}

    return map_batches(docs.select("doc_id", "text"), convert, "doc_id bigint, fingerprint bigint")


_HALF = np.uint64(0xFFFFFFFF)
_SINGLE = np.uint64(1) << np.arange(32, dtype=np.uint64)
_PAIRS = np.array([a | b for a, b in combinations(_SINGLE, 2)], np.uint64)


def _met(prints: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant, among variants that have one of their halves.

    ``halves`` holds for each fingerprint the half that its variants shall have, and in bit 32
    whether that is the left one.
    """
    left = (halves >> np.uint64(32)).astype(bool)
    shift = np.where(left, np.uint64(32), np.uint64(0))
    other_shift = np.uint64(32) - shift
    flipped = prints >> shift & _HALF ^ halves & _HALF
    odd = np.bitwise_count(prints) % 2 == 1
    whole = flipped == 0  # the half is as in the fingerprint, so the flips are in the other one

    near = [prints[~whole] ^ flipped[~whole] << shift[~whole], prints[whole & odd],
            (prints[whole, None] ^ _SINGLE << other_shift[whole, None]).ravel()]
    sources = np.concatenate([prints[~whole], prints[whole & odd], np.repeat(prints[whole], 32)])
    variants = np.concatenate(near)
    order = np.lexsort((sources, variants))
    variants, sources = variants[order], sources[order]
    known, first = np.unique(variants, return_index=True)
    centres = sources[first]
    found = [(sources, centres[np.searchsorted(known, variants)])]

    even = np.flatnonzero(whole & ~odd)
    for at in range(0, len(even), 1000):
        some = even[at:at + 1000]
        wide = np.sort((prints[some, None] ^ _PAIRS << other_shift[some, None]), axis=1)
        place = np.minimum(np.searchsorted(known, wide), len(known) - 1)
        row, column = np.nonzero(known[place] == wide)
        found.append((prints[some][row], centres[place[row, column]]))
    one, two = (np.concatenate(side) for side in zip(*found, strict=True))
    linked = (one != two) & (np.bitwise_count(one ^ two) <= MAX_BITS)
    links = np.unique(np.stack([one[linked], two[linked]], axis=1), axis=0)
    return links[:, 0], links[:, 1]


def near_links(prints: DataFrame) -> DataFrame:
    """(src, dst) links that join all distinct fingerprints within ``MAX_BITS`` bits into the same groups."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "half"):
            links = _met(*(rows.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "half")))
            for at in range(0, len(links[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(side[at:at + 100_000].view(np.int64)) for side in links],
                                                 ["src", "dst"])

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(32)))
    right = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    left = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(1 << 32)
    sent = (prints.select("fingerprint", F.explode(F.array(left, right)).alias("own"))
            .select("fingerprint", "own", F.explode(flips).alias("flip"))
            .select("fingerprint", F.col("own").bitwiseXOR(F.col("flip")).alias("half")))
    return sent.repartition(partitions, "half").sortWithinPartitions("half").mapInArrow(meet, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the lowest ``doc_id`` that links reach, itself included. Texts
    without words, null ones too, have fingerprint zero and are linked like any other.
    Repeated rows stay; a null ``doc_id`` never names a component unless it has no other.
    """
    prints = pin(fingerprints(docs, words))
    groups = connected_components(near_links(prints.select("fingerprint").distinct()))
    # the lowest doc_id of each fingerprint first, so that a hot fingerprint is one row below
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    grouped = (lowest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    named = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    names = grouped.join(named, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the lowest ``doc_id``.

    Of rows that repeat a ``doc_id`` all stay or all go; rows without one stay.
    """
    going = near_duplicates(docs, words).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(going, "doc_id", "left_anti")
