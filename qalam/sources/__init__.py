"""Readers and writers: Parquet tables, CSV dialects, raw text lines and the lossless CSV sink."""
