"""Cleaning, tokenizing and counting captions with native Spark expressions.

Four tokenizers that look alike but differ on case, repeated spaces, newlines and
empty text are all kept, because different analyses are defined on different ones:

* ``tokenize_space``      split at every U+0020; case, punctuation and empty tokens stay.
* ``tokenize_lower``      lower-case, drop trailing ASCII whitespace, split at each ASCII
                          whitespace character (leading and inner empty tokens stay).
* ``tokenize_whitespace`` maximal runs of non-whitespace (Unicode whitespace).
* ``tokenize_words``      lower-case runs of two or more word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qalam.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character that is not a letter, number, underscore or whitespace ('a,b' -> 'ab')."""
    return F.regexp_replace(_col(c), r"[^\p{L}\p{N}_" + P.WS_CLASS + r"]+", "")


def strip_digits(c: Column | str) -> Column:
    """Delete decimal digits of any script (Arabic-Indic included)."""
    return F.regexp_replace(_col(c), r"\p{Nd}+", "")


def trim_lower(c: Column | str) -> Column:
    """Strip Unicode whitespace at both ends, then lower-case."""
    return F.lower(F.btrim(_col(c), F.lit(P.WS_CHARS)))


def clean_text(c: Column | str) -> Column:
    """Delete punctuation, decimal digits, symbols and marks; trim Unicode whitespace; lower-case.

    Inner whitespace is kept as it was, so ``'a,b'`` becomes ``'ab'`` and
    ``'A  b '`` becomes ``'a  b'``. Cleaning twice changes nothing. NULL stays NULL.
    Equal to ``trim_lower(strip_digits(strip_punctuation(c)))``, done with one
    regular expression: the deleted set is exactly what those two steps delete.
    """
    c = _col(c)
    stripped = F.btrim(F.regexp_replace(c, P.DELETABLE, ""), F.lit(P.WS_CHARS))
    return F.lower(stripped)


def tokenize_space(c: Column | str) -> Column:
    """Split at every U+0020 and keep empty pieces: ``''`` gives ``['']``."""
    return F.split(_col(c), " ")


def space_count(c: Column | str) -> Column:
    """Number of pieces when splitting at every U+0020 (``''`` counts 1); NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))).cast("int") + 1)


def tokenize_lower(c: Column | str) -> Column:
    """Lower-case and split at each ASCII whitespace character, as a classic ML tokenizer does.

    Trailing empty tokens are dropped, leading and inner ones stay, and a
    non-empty caption made only of ASCII whitespace gives no tokens.
    """
    c = _col(c)
    pieces = F.split(F.regexp_replace(F.lower(c), P.ASCII_WS_TAIL, ""), P.ASCII_WS)
    return F.when(c.rlike(P.ASCII_WS_ONLY), F.array().cast("array<string>")).otherwise(pieces)


def tokenize_whitespace(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters (Unicode whitespace separates)."""
    return F.regexp_extract_all(_col(c), F.lit(P.NON_WS_RUN), 0)


def word_count(c: Column | str) -> Column:
    """Number of whitespace-separated words; 0 for blank text and NULL for NULL."""
    return F.regexp_count(_col(c), F.lit(P.NON_WS_RUN)).cast("int")


def tokenize_words(c: Column | str) -> Column:
    """Lower-cased runs of two or more letters, numbers or underscores; a vowel mark splits a word."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(P.WORD_RUN), 0)


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL text with no non-whitespace character ('' included)."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(P.NON_WS_RUN)


def starts_latin(c: Column | str) -> Column:
    return _col(c).rlike(P.LATIN_START)


def starts_arabic(c: Column | str) -> Column:
    return _col(c).rlike(P.ARABIC_START)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def round_weights(weights: Column | str, digits: int = 6) -> Column:
    """Round every element of an array of doubles, halves to even."""
    return F.transform(_col(weights), lambda x: F.bround(x, digits))


def weights_to_text(weights: Column | str, digits: int = 6) -> Column:
    """Join an array of doubles as fixed-decimal text separated by ', '."""
    return F.array_join(F.transform(_col(weights), lambda x: F.format_string(f"%.{digits}f", x)), ", ")
