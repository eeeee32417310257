"""Fill-in-the-middle: texts cut into prefix, middle and suffix and put in another order.

A model trained on such texts learns to write the middle when it is given both sides. A text
is cut between units, by default lines. One full match of the repeated unit keeps the end of
every repetition, which gives the number of units and both cuts at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.llm.batches import map_batches

LINES = r"[^\n]*\n|[^\n]+"
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks that could overlap would leave open where a text was cut."""
    for i, one in enumerate(marks):
        for j, other in enumerate(marks):
            overlap = any(one.endswith(other[:n]) for n in range(1, len(other)))
            if not one or overlap or (i != j and one in other):
                raise ValueError(f"the marks {one!r} and {other!r} could be confused")


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the id and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, unit: str = LINES, marks: tuple[str, str, str] = MARKS, seed: int = 7,
                   rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): one row per document.

    ``n`` counts the units of the text, which must match as a whole when ``unit`` is repeated.
    Of 100 documents about ``rate`` are rearranged, and of those about ``suffix_first`` have
    form ``spm``, which gives the suffix before the prefix; the others have form ``psm``.
    Form ``plain`` leaves the text as it is: chosen by ``rate``, or if the text is empty or
    contains a mark. It has no prefix_chars and middle_chars.

    A null text counts as empty. Cuts depend on ``doc_id`` and ``seed`` alone, so repeated rows
    give equal results; documents without an id all draw the same numbers. Other columns of
    ``docs`` are left out.
    """
    _check_marks(marks)
    for_prefix, for_suffix, for_middle = marks
    units = regex.compile(f"({unit})*+")

    def arrange(doc_id: int | None, text: str) -> tuple:
        match = units.fullmatch(text)
        if match is None:
            raise ValueError(f"document {doc_id}: the text is no sequence of units")
        ends = match.ends(1)
        n = len(ends)
        first, second, chance, order = _draws(doc_id, seed)
        if not text or any(mark in text for mark in marks) or chance % 100 >= rate:
            return n, "plain", None, None, text
        ends = [0, *ends]
        start, stop = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
        prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
        if order % 100 < suffix_first:
            return n, "spm", start, stop - start, "".join((for_suffix, suffix, for_prefix, prefix, for_middle, middle))
        return n, "psm", start, stop - start, "".join((for_prefix, prefix, for_suffix, suffix, for_middle, middle))

    def convert(batch: pa.RecordBatch) -> dict:
        ids = batch.column("doc_id")
        rows = [arrange(doc_id, text or "") for doc_id, text in zip(ids.to_pylist(), batch.column("text").to_pylist())]
        n, form, prefix_chars, middle_chars, output = zip(*rows) if rows else [()] * 5
        return {"doc_id": ids, "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix_chars, pa.int64()), "middle_chars": pa.array(middle_chars, pa.int64()),
                "output": pa.array(output, pa.string())}

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(source, convert, f"doc_id long, {ADDED}")


def restored_text(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(output, "|".join(regex.escape(mark) for mark in marks))
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(output)))
