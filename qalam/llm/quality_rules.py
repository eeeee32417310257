"""Quality rules for documents, applied as a cascade that stops at the first rejection.

How long each rule takes and how much it rejects is measured on a sample of the documents.
The rules then run in the order of rejections per second, so most bad documents are
rejected by cheap rules and never reach the costly ones. The order affects only the time
taken and which rule is named; a document is kept if no rule rejects it.
"""

from __future__ import annotations

import functools
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.llm.batches import small_slices

#: Share of the documents on which rules are measured.
SAMPLED = 0.01

_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"
_WINDOW = 5


class TextMeasures:
    """Counts of one text, each computed when first asked for. A null text is an empty one."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @functools.cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than space, tab and the four line-end characters."""
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @functools.cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _BLANKS))

    @functools.cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, _SYMBOLS))

    @functools.cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return len(self._lines)

    @functools.cached_property
    def _lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(_BLANKS)]

    @functools.cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @functools.cached_property
    def n_repeat_words(self) -> int:
        """Words in a window of five words that occurs again in the text."""
        words = self.words
        windows = list(zip(*(words[i:] for i in range(_WINDOW)), strict=False))
        if len(set(windows)) == len(windows):
            return 0
        counts, covered, stop = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + _WINDOW - max(start, stop)
                stop = start + _WINDOW
        return covered


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells from the measures of a text whether the document goes."""

    name: str
    rejects: Callable[[TextMeasures], bool]


#: Too short to be useful.
FEW_WORDS = Rule("few_words", lambda text: text.n_words < 10)
#: Over 20 % of the words in repeated passages.
REPEATED_WORDS = Rule("repeated_words", lambda text: 100 * text.n_repeat_words > 20 * text.n_words)
#: Over one symbol in ten words: markup, tables or noise.
SYMBOLS = Rule("symbols", lambda text: 10 * text.n_symbols > text.n_words)
#: Over half of the lines are copies of earlier ones.
REPEATED_LINES = Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > text.n_lines)
#: Words of under 2 or over 20 characters on average: lists of letters, or text without spaces.
WORD_LENGTH = Rule("word_length", lambda text: not 2 * text.n_words <= text.word_chars <= 20 * text.n_words)

RULES = (FEW_WORDS, REPEATED_WORDS, SYMBOLS, REPEATED_LINES, WORD_LENGTH)

#: Measures that ``apply_rules`` can return as columns.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rules_by_yield(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sampled: float = SAMPLED) -> list[Rule]:
    """``rules`` ordered by rejected documents per second, as measured on a sample."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for i, rule in enumerate(rules):
                    started = time.perf_counter()
                    rejected[i] += rule.rejects(TextMeasures(text))
                    seconds[i] += time.perf_counter() - started
        yield pa.RecordBatch.from_pydict({"rule": pa.array(range(len(rules)), pa.int32()), "seconds": seconds,
                                          "rejected": pa.array(rejected, pa.int64())})

    found = (docs.select("text").sample(sampled, seed=1)
             .mapInArrow(measure, "rule int, seconds double, rejected bigint")
             .groupBy("rule").agg((F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("yield")))
    yields = {row["rule"]: row["yield"] for row in found.collect()}  # a row per rule
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -yields.get(i, 0.0))]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (),
                sampled: float = SAMPLED) -> DataFrame:
    """``docs`` with ``rejected_by``, the name of a rule that rejects the document or null.

    Columns named in ``measures`` are added for every document. Columns that have these
    names already are replaced; all others stay, in every row. A null text is an empty one.
    Which documents are rejected never changes, but of several rules that reject one,
    ``rejected_by`` names the first by measured yield, which may differ between runs.
    """
    cascade = rules_by_yield(docs, rules, sampled)
    kept = docs.drop("rejected_by", *measures)
    at = [c.lower() for c in kept.columns].index("text")
    names = kept.columns + ["rejected_by", *measures]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            reasons, counted = [], [[] for _ in measures]
            for value in batch.column(at).to_pylist():
                text = TextMeasures(value)
                reasons.append(next((rule.name for rule in cascade if rule.rejects(text)), None))
                for column, measure in zip(counted, measures, strict=True):
                    column.append(getattr(text, measure))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(reasons, pa.string()), *(pa.array(c, pa.int64()) for c in counted)], names)

    schema = kept.withColumns({"rejected_by": F.lit(None).cast("string")}
                              | {measure: F.lit(None).cast("long") for measure in measures}).schema
    return kept.mapInArrow(run, schema)
