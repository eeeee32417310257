"""Preparation of text corpora for training language models.

Operators on a ``documents`` table (``doc_id``, ``text`` and any other columns):
tokenising with public vocabularies, quality rules and a quality classifier, line and
near-duplicate removal, fingerprints, token files, sharding and packing. Every operator
is a function from DataFrames to DataFrames; ``qalam.llm.queries`` applies each of them
to a folder of tables.
"""
