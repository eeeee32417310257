"""Structured Streaming jobs over arriving caption rows and landing export files.

Every job writes each micro-batch's output to its own folder (``batch=<id>``) with
overwrite semantics, so a batch that Spark re-runs after a failure replaces its
earlier output instead of adding to it; together with the query checkpoint this
gives exactly-once results across stops and restarts. Readers combine the batch
folders into the current result.
"""
