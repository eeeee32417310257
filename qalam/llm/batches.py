"""Passing document texts through Python workers as Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of input that a worker turns into output at once.
SLICE_BYTES = 4_000_000


def small_slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes at most; one longer row stays whole."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, least: int = 500_000) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of about ``least`` rows, none of which parts rows of equal keys."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        if waiting.num_rows > least:
            keys = np.array(waiting[key])
            complete = int(np.searchsorted(keys, keys[-1]))
            if complete:
                yield waiting.slice(0, complete)
                waiting = waiting.slice(complete)
    if waiting and waiting.num_rows:
        yield waiting


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Rows that ``convert`` makes of each small batch, as a mapping of column name to values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            yield pa.RecordBatch.from_pydict(convert(batch))

    return df.mapInArrow(run, schema)
