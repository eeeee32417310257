"""Stop lists used by the keyword and TF-IDF jobs.

The words and their order are kept exactly as the analyses define them, because
results depend on membership: matching is exact (case-sensitive) for the raw and
clean keyword jobs and case-insensitive for the TF-IDF jobs.
"""

# English stop list of the raw keyword and TF-IDF jobs (64 words, includes a bare "t").
EN_LONG = (
    "the", "and", "is", "in", "on", "with", "a", "of", "for", "to",
    "an", "at", "it", "t", "his", "her", "that", "there", "by",
    "from", "its", "through", "as", "what", "this", "was", "were",
    "be", "are", "or", "but", "if", "about", "than", "so", "we",
    "you", "he", "she", "they", "i", "my", "me", "their", "our",
    "your", "all", "which", "when", "where", "how", "why", "has", "had",
    "not", "been", "can", "do", "does", "did", "some", "any", "such", "while",
)

# English stop list of the clean keyword jobs (32 words; adds "no" and "yes").
EN_SHORT = (
    "the", "is", "in", "it", "of", "and", "to", "a", "that", "i", "you",
    "he", "she", "we", "they", "on", "for", "this", "with", "as", "at",
    "or", "but", "by", "an", "be", "was", "were", "so", "if", "no", "yes",
)

# Arabic stop list of the raw keyword and TF-IDF jobs (60 entries, "إذا" twice).
AR_BASE = (
    "و", "في", "على", "من", "إلى", "ب", "عن", "أن", "هذا",
    "هذه", "ذلك", "تلك", "هو", "هي", "هم", "هن", "ما", "ماذا",
    "لماذا", "أين", "كيف", "متى", "كل", "كان", "يكون", "كانت",
    "ل", "لأن", "إذا", "قد", "لقد", "هل", "أو", "ثم", "أي",
    "بعض", "عند", "منذ", "لكن", "مع", "فيها", "فيه", "بين",
    "إلا", "حتى", "إذا", "بعد", "قبل", "أكثر", "كما", "مثل", "أيضا",
    "الذي", "به", "التي", "ذات", "أثناء", "ذو", "أولئك", "بها",
)

# Arabic stop list of the clean keyword jobs: AR_BASE and "فوق".
AR_PLUS = AR_BASE + ("فوق",)

_LISTS = {"EN_LONG": EN_LONG, "EN_SHORT": EN_SHORT, "AR_BASE": AR_BASE, "AR_PLUS": AR_PLUS}


def stop_list(name: str) -> tuple[str, ...]:
    """Distinct words of a named stop list, NULL-free, in first-seen order."""
    return tuple(dict.fromkeys(w for w in _LISTS[name] if w is not None))


def sql_in_list(name: str) -> str:
    """The list as a SQL ``IN`` body, for the DuckDB reference queries."""
    return ", ".join("'" + w.replace("'", "''") + "'" for w in stop_list(name))
