"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a smaller one in its component; the root is the smallest.

    `links` has two long columns. Rounds of re-linking (each node's neighbours to its smallest
    neighbour, first the larger ones, then the smaller ones) shorten every path until each node
    points at its root. All sums and minima combine before their shuffle, so a node with very many
    links does no harm. Each round is checkpointed in the shared folder.
    """
    shared_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    seen = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = down.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
