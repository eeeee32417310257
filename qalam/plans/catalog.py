"""Every named analysis by name, for the command line and the tests."""

from __future__ import annotations

from qalam.plans import (
    exports,
    keywords,
    lengths,
    quality,
    search,
    similarity,
    sketches,
    streams,
    tfidf,
    tokens,
    topics,
    translation,
    wording,
)

_MODULES = (quality, keywords, lengths, tfidf, exports, tokens, sketches, similarity, translation, search, topics,
            wording, streams)


def analyses() -> dict:
    """name -> function(spark, base_dir) for every public analysis of the plan modules."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "ANALYSES", ()):
            found[name] = getattr(module, name)
    return found
