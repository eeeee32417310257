"""Column-level building blocks: character classes, cleaning, tokenizers and stop lists."""

from qalam.functions.patterns import ARABIC_START, LATIN_START, WORD_CLASS, WS_CLASS
from qalam.functions.stopwords import AR_BASE, AR_PLUS, EN_LONG, EN_SHORT, stop_list
from qalam.functions.text import (
    clean_text,
    is_blank,
    space_count,
    tokenize_lower,
    tokenize_space,
    tokenize_whitespace,
    tokenize_words,
    word_count,
)

__all__ = [
    "ARABIC_START",
    "AR_BASE",
    "AR_PLUS",
    "EN_LONG",
    "EN_SHORT",
    "LATIN_START",
    "WORD_CLASS",
    "WS_CLASS",
    "clean_text",
    "is_blank",
    "space_count",
    "stop_list",
    "tokenize_lower",
    "tokenize_space",
    "tokenize_whitespace",
    "tokenize_words",
    "word_count",
]
