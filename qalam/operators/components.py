"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.session import pin


def _stars(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Every node's neighbours, each with the lowest node of the neighbourhood (node included)."""
    lowest = edges.groupBy(*keys, "node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return edges.join(lowest, [*keys, "node"])


def _settled(links: DataFrame, keys: list[str]) -> bool:
    """Whether every node has one link only, to a node that has none itself."""
    ends = (links.select(*keys, F.col("node").alias("end"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(*keys, F.col("other").alias("end"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return ends.groupBy(*keys, "end").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").isEmpty()


def connected_components(edges: DataFrame, keys=(), src: str = "src", dst: str = "dst") -> DataFrame:
    """(keys..., node, component): each linked node with the lowest node of its component.

    ``keys`` name columns that separate independent graphs. Every node hands its larger
    neighbours to the lowest node it knows (large star), then its smaller ones and itself
    (small star), until each is linked only to the lowest node of its component. Both steps
    keep components intact and never add edges; chains shrink by a constant factor a round,
    so the number of rounds grows with the logarithm of the longest chain. Links may be given
    in either direction or repeatedly. Links to a null node and links of a node to itself are
    ignored.
    """
    keys = list(keys)
    high, low = F.greatest(src, dst), F.least(src, dst)
    links = pin(edges.where(F.col(src) != F.col(dst))
                .select(*keys, high.alias("node"), low.alias("other")).distinct())
    while not _settled(links, keys):
        both = links.unionByName(links.select(*keys, F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_stars(both, keys).where(F.col("other") > F.col("node"))
                 .select(*keys, F.col("other").alias("node"), F.col("low").alias("other")))
        stars = _stars(large, keys)
        small = (stars.select(*keys, F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(stars.select(*keys, "node", F.col("low").alias("other"))))
        links = pin(small.where("node <> other").distinct())
    roots = links.select(*keys, F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(roots)
