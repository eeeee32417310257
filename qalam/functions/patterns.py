"""Regular-expression building blocks shared by Spark (Java regex) and DuckDB (RE2).

Java's ``\\w``, ``\\d`` and ``\\s`` are ASCII-only, which would delete every Arabic
letter, so the Unicode classes are spelled out. All patterns reach Spark through
``F.lit`` so that no SQL string escaping is applied to them.
"""

# Body of a character class matching Unicode whitespace: tab to carriage return,
# the four information separators, next-line and every separator (Z) character.
WS_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Body of a character class matching a word character: any letter, any number, underscore.
WORD_CLASS = r"\p{L}\p{N}_"

# Every whitespace character as a plain string, for character-set functions such as
# btrim and translate (cheaper than a property-class regex): tab to carriage return,
# the four information separators, next-line, and the Z characters (space separators
# U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000, then U+2028, U+2029).
WS_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x20)]
    + ["\x85", " ", "\xa0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)

# A run of characters that cleaning deletes: not a letter, not a non-decimal number
# (Nl, No), not underscore and not whitespace. Decimal digits, punctuation, symbols,
# emoji and combining marks (such as Arabic vowel marks) all match.
DELETABLE = r"[^\p{L}\p{Nl}\p{No}_" + WS_CLASS + r"]+"

# Leading or trailing whitespace runs.
OUTER_WS = r"^[" + WS_CLASS + r"]+|[" + WS_CLASS + r"]+\z"

# One whitespace-separated word (possessive: a maximal run never needs backtracking).
NON_WS_RUN = r"[^" + WS_CLASS + r"]++"

# One term of the word tokenizer: two or more word characters.
WORD_RUN = r"[" + WORD_CLASS + r"]{2,}+"

# ASCII whitespace as split on by the lower-casing tokenizer: space and tab to carriage return.
ASCII_WS = r"[\t-\r ]"
ASCII_WS_TAIL = r"[\t-\r ]+\z"
ASCII_WS_ONLY = r"^[\t-\r ]+\z"

# Script of a word, decided by its first character only.
LATIN_START = r"^[a-zA-Z]"
ARABIC_START = r"^[\x{0621}-\x{064A}]"

# Any character of the Arabic block, and any Latin-script letter.
ARABIC_CHAR = r"[\x{0600}-\x{06FF}]"
ARABIC_LETTER = r"[\p{L}&&[\x{0600}-\x{06FF}]]"
LATIN_LETTER = r"[\p{L}&&\p{IsLatin}]"
