"""Token tables and word frequencies.

Two token families feed the keyword reports:

* raw tokens: each caption split at every U+0020, exactly as written;
* clean words: the caption cleaned (punctuation, digits and marks deleted, trimmed,
  lower-cased) and split into whitespace runs, keeping only words whose first
  character belongs to the column's script (ASCII letter for English, U+0621-U+064A
  for Arabic).

Frequencies are plain ``groupBy().count()``: Spark combines counts inside each map
task before the shuffle, which also absorbs very common words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.functions.patterns import ARABIC_START, LATIN_START
from qalam.functions.stopwords import stop_list
from qalam.functions.text import clean_text, tokenize_space, tokenize_whitespace
from qalam.operators.ordering import top_k
from qalam.operators.snapshot import captions_long

# Stop lists of the raw-token reports and of the clean-word reports, per language.
RAW_STOP_LISTS = {"en": "EN_LONG", "ar": "AR_BASE"}
CLEAN_STOP_LISTS = {"en": "EN_SHORT", "ar": "AR_PLUS"}


def script_matches(lang: Column, word: Column) -> Column:
    """English words start with an ASCII letter, Arabic ones with a letter in U+0621-U+064A."""
    return F.when(lang == "en", word.rlike(LATIN_START)).when(lang == "ar", word.rlike(ARABIC_START)).otherwise(False)


def word_script(word: Column) -> Column:
    """'en', 'ar' or NULL from a word's first character."""
    return F.when(word.rlike(LATIN_START), F.lit("en")).when(word.rlike(ARABIC_START), F.lit("ar"))


def raw_tokens(current: DataFrame, keep=("pair_id",)) -> DataFrame:
    """(keep..., lang, word): every U+0020-separated token of every non-NULL caption."""
    long = captions_long(current, list(keep))
    return long.select(*keep, "lang", F.explode(tokenize_space("text")).alias("word"))


def clean_words(current: DataFrame, keep=("pair_id",)) -> DataFrame:
    """(keep..., lang, word): cleaned words of every caption, in the column's script, stop words kept."""
    long = captions_long(current, list(keep))
    words = long.select(*keep, "lang", F.explode(tokenize_whitespace(clean_text("text"))).alias("word"))
    return words.filter(script_matches(F.col("lang"), F.col("word")))


def is_stop_word(lang: Column, word: Column, lists: dict[str, str]) -> Column:
    """Exact (case-sensitive) membership in the language's stop list."""
    return reduce(lambda a, b: a | b, [(lang == l) & word.isin(*stop_list(n)) for l, n in lists.items()])


def drop_stop_words(df: DataFrame, lists: dict[str, str], min_length: int | None = None,
                    lang: str = "lang", word: str = "word") -> DataFrame:
    """Drop stop words (exact match) and, when ``min_length`` is set, words shorter than it."""
    keep = ~is_stop_word(F.col(lang), F.col(word), lists)
    if min_length:
        keep = keep & (F.length(word) >= min_length)
    return df.filter(keep)


def word_frequency(tokens: DataFrame, group_cols=("lang",), word: str = "word") -> DataFrame:
    """(group..., word, frequency): exact occurrence counts."""
    return tokens.groupBy(*group_cols, word).agg(F.count(F.lit(1)).alias("frequency"))


def top_words(freq: DataFrame, group_cols=("lang",), k: int = 10, by: str = "frequency",
              word: str = "word") -> DataFrame:
    """The k words with the highest ``by`` per group; ties go to the lower code point."""
    return top_k(freq, list(group_cols), [F.col(by).desc(), F.col(word).asc()], k)


def clean_keywords(current: DataFrame, keep=("pair_id",), min_length: int | None = None) -> DataFrame:
    """Clean words minus the short stop lists: the token set of every clean keyword report."""
    return drop_stop_words(clean_words(current, keep), CLEAN_STOP_LISTS, min_length)


def clean_keyword_list(lang: str, text: str) -> Column:
    """The words of one caption that ``clean_keywords`` gives for it, in order, as an array."""
    stop_words = stop_list(CLEAN_STOP_LISTS[lang])
    return F.filter(tokenize_whitespace(clean_text(text)),
                    lambda word: script_matches(F.lit(lang), word) & ~word.isin(*stop_words))


def clean_keyword_set(lang: str, text: str) -> Column:
    """The distinct words of ``clean_keyword_list``."""
    return F.array_distinct(clean_keyword_list(lang, text))
