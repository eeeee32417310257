"""Exact token counts for every context length at once.

Documents are reduced to a histogram of their encoded lengths, which has at most as many
rows as there are different lengths. Sums over the longer lengths then tell, for any
context length, how many documents fit and how many tokens remain once longer ones are cut.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.llm.batches import map_batches
from qalam.llm.byte_bpe import byte_bpe


def token_lengths(docs: DataFrame, tokenizer_path: str, group: str) -> DataFrame:
    """(group, n_tokens) of every row; a null text has no tokens."""

    def convert(batch: pa.RecordBatch) -> dict:
        encode = byte_bpe(tokenizer_path).encode
        return {group: batch.column(0), "n_tokens": pa.array([len(encode(text)) // 4 for text in batch.column(1).to_pylist()],
                                                             pa.int64())}

    rows = docs.select(F.col(group).cast("string").alias(group), "text")
    return map_batches(rows, convert, f"`{group}` string, n_tokens bigint")


def length_histogram(docs: DataFrame, tokenizer_path: str, group: str = "source") -> DataFrame:
    """One row per group and encoded length: (group, n_tokens, documents, longer_documents, tokens, truncated_tokens).

    ``longer_documents`` are the group's documents above this length and ``tokens`` the total
    of those up to it; ``truncated_tokens`` is the group's total if every document were cut
    at this length. Null groups form a group of their own. An empty table gives no rows.
    """
    counted = token_lengths(docs, tokenizer_path, group).groupBy(group, "n_tokens").agg(F.count("*").alias("documents"))
    upward = Window.partitionBy(group).orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.partitionBy(group).orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (counted
            .withColumn("longer_documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("tokens", F.sum(F.col("n_tokens") * F.col("documents")).over(upward))
            .withColumn("truncated_tokens", F.col("tokens") + F.col("n_tokens") * F.col("longer_documents")))


def truncated_totals(histogram: DataFrame, limits: list[int], group: str = "source") -> DataFrame:
    """(group, limit, truncated_tokens): the tokens left if every document is cut at ``limit``."""
    def total(limit: int) -> Column:
        fits = F.col("n_tokens") <= limit
        at_limit = F.when(fits, F.col("tokens") + F.lit(limit) * F.col("longer_documents"))
        known = F.max_by(at_limit, F.when(fits, F.col("n_tokens")))  # the longest length that fits
        return F.struct(F.lit(limit).cast("long").alias("limit"),
                        F.coalesce(known, limit * F.sum("documents")).alias("truncated_tokens"))

    return histogram.groupBy(group).agg(F.array(*map(total, limits)).alias("_totals")).select(group, F.inline("_totals"))


def length_quantile(histogram: DataFrame, share: float, group: str = "source") -> DataFrame:
    """(group, n_tokens): the least length that at least ``share`` of the group's documents don't exceed."""
    everything = F.sum("documents").over(Window.partitionBy(group))
    return (histogram.withColumn("_all", everything)
            .where(F.col("_all") - F.col("longer_documents") >= F.lit(share) * F.col("_all"))
            .groupBy(group).agg(F.min("n_tokens").alias("n_tokens")))
