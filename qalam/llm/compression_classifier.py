"""A quality classifier that asks which examples help to compress a text.

Two zstandard dictionaries are built, from good and from bad labelled texts. A text
resembles the class whose dictionary compresses it better; the difference of the two
sizes, per byte of text, is turned into a probability by logistic regression on labelled
texts that are in neither dictionary. Texts that repeat themselves need no dictionary, so
their difference is near zero, well below that of good texts.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class to learn from, at most; half fill the dictionaries, half calibrate.
TEXTS_PER_CLASS = 3000
#: Size of each dictionary.
DICTIONARY_BYTES = 112_640
#: A text is compressed in blocks of this size, so that the dictionary matters to all of a long one.
BLOCK_BYTES = 2048


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=content, write_checksum=False, write_content_size=False,
                                    write_dict_id=False)


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of good and bad texts, and the line that turns a size difference into log odds."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def difference(self, text: str | None) -> float:
        """Bytes that the dictionary of good texts saves over the other one, per byte of text."""
        data = (text or "").encode()
        good, bad = _compressor(self.good), _compressor(self.bad)
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)] or [b""]
        with_good, with_bad = (sum(len(by.compress(block)) for block in blocks) for by in (good, bad))
        return (with_bad - with_good) / max(1, len(data))

    def score(self, text: str | None) -> float:
        """Probability that the text is a good one."""
        odds = self.slope * self.difference(text) + self.intercept
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    def score_column(self, texts: str | Column) -> Column:
        """``score`` of a text column; a null text scores like an empty one."""
        @F.pandas_udf("double")
        def scores(values: pd.Series) -> pd.Series:
            return values.map(self.score).astype("float64")

        return scores(texts)


def _dictionary(texts: list[str], size: int) -> bytes:
    samples = [text.encode()[at:at + BLOCK_BYTES] for text in texts for at in range(0, len(text.encode()), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
        return b"".join(samples)[:size]


def _logistic(differences: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised, weighted logistic regression, by Newton's method."""
    inputs = np.stack([differences, np.ones(len(differences))], axis=1)
    line = np.zeros(2)
    penalty = np.diag([1e-4, 1e-4])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        gradient = inputs.T @ (weights * (odds - labels)) + penalty @ line
        step = np.linalg.solve((inputs * (weights * odds * (1 - odds))[:, None]).T @ inputs + penalty, gradient)
        line = line - step
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0]), float(line[1])


def fit_from_texts(good: list[str], bad: list[str], good_share: float) -> CompressionClassifier:
    """Fit on example texts; ``good_share`` is the share of good texts to expect."""
    halves = [(texts[::2], texts[1::2] or texts) for texts in (good, bad)]
    model = CompressionClassifier(*(_dictionary(first, DICTIONARY_BYTES) for first, _ in halves), 1.0, 0.0)
    differences = [np.array([model.difference(text) for text in second]) for _, second in halves]
    weights = [np.full(len(d), share / max(1, len(d))) * 1000
               for d, share in zip(differences, (good_share, 1 - good_share), strict=True)]
    labels = np.concatenate([np.ones(len(differences[0])), np.zeros(len(differences[1]))])
    slope, intercept = _logistic(np.concatenate(differences), labels, np.concatenate(weights))
    return CompressionClassifier(model.good, model.bad, slope, intercept)


def fit_classifier(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> CompressionClassifier:
    """Fit on the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    Takes at most ``texts_per_class`` labelled documents of each class, chosen by a hash of
    ``doc_id``; other columns are not looked at. Without any text of a class every text gets the share of
    good labels, one half if there are none.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    good_share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    chosen = functools.reduce(DataFrame.unionByName, [
        known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
        for quality in (1, 0)]).distinct()
    # at most 2 * texts_per_class ids
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text <> ''")
             .select("quality", "text", "doc_id").limit(2 * texts_per_class).collect())
    found.sort(key=lambda row: (row["doc_id"] * 0x9E3779B97F4A7C15 & 0xFFFFFFFF, row["text"]))
    good, bad = ([row["text"] for row in found if row["quality"] == quality] for quality in (1, 0))
    if not good or not bad:
        return CompressionClassifier(b"", b"", 0.0, math.log(good_share / (1 - good_share)))
    return fit_from_texts(good, bad, good_share)
