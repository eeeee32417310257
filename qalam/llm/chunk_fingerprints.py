"""Document fingerprints that survive shifts: digests of chunks cut where the content says.

A gear hash of the last bytes decides where a chunk ends, so an insertion or deletion moves
the boundaries near it and leaves the others at the same content. Chunk lengths are
normalised: up to the usual length a boundary needs more zero bits of the hash, beyond it
fewer. The share of one document's chunks, by length, that another one has tells how much
of it the other contains. Texts of a few dozen bytes have so few chunks that an edit can
change them all, which gives a share of 0.
"""

from __future__ import annotations

import random
from base64 import b64encode
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shortest, usual and longest chunk in bytes.
LENGTHS = (8, 16, 64)
#: Zero bits of the hash that end a chunk before and beyond the usual length.
ZERO_BITS = (5, 3)

# A chunk's field holds 42 bits of its digest and, in the last of eight characters, its length.
_FIELD = 8
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_GEAR = np.array([random.Random(byte).getrandbits(32) for byte in range(256)], np.uint32)


def _gear_hashes(data: bytes) -> np.ndarray:
    """For each byte the sum of the gear values of the last 32, each shifted left by its distance."""
    hashes = _GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8, 16):
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
    return hashes


def chunks(data: bytes) -> list[bytes]:
    """The content-defined chunks of ``data``, in order."""
    shortest, usual, longest = LENGTHS
    hashes = _gear_hashes(data)
    strict, loose = (np.flatnonzero(hashes >> np.uint32(32 - bits) == 0) + 1 for bits in ZERO_BITS)
    strict, loose = strict.tolist(), loose.tolist()
    found, start = [], 0
    while start < len(data):
        stop = min(start + longest, len(data))
        at = bisect_left(strict, start + shortest)
        if at < len(strict) and strict[at] < start + usual:
            stop = min(stop, strict[at])
        else:
            at = bisect_left(loose, start + usual)
            if at < len(loose):
                stop = min(stop, loose[at])
        found.append(data[start:stop])
        start = stop
    return found


def text_fingerprint(text: str | None) -> str:
    """The distinct chunks of a text as sorted fields of eight characters, in base 64."""
    fields = {xxhash.xxh64_intdigest(chunk) >> 22 << 6 | len(chunk) - 1 for chunk in chunks((text or "").encode())}
    return b64encode(b"".join(field.to_bytes(6, "big") for field in sorted(fields))).decode()


def _text_fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(text_fingerprint)


def chunk_fingerprint(texts: str | Column) -> Column:
    """Fingerprint of each text; a null text has that of an empty one, the empty string."""
    return F.pandas_udf(_text_fingerprints, "string")(texts)


def containment(one: str | Column, other: str | Column) -> Column:
    """Share of the first fingerprint's text, by length, that the second one's contains, from 0 to 1.

    Equal fingerprints give 1, also two empty ones, and an empty one with another gives 0.
    """
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))

    def size(fields: Column) -> Column:
        lengths = F.transform(fields, lambda f: F.instr(F.lit(_BASE64), F.substring(f, _FIELD, 1)))
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    mine, theirs = (F.regexp_extract_all(fields, F.lit(f".{{{_FIELD}}}"), F.lit(0)) for fields in (one, other))
    return (F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0)
            .otherwise(size(F.array_intersect(mine, theirs)) / size(mine)))
