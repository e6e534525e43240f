"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``node`` is linked with, directly or through others.

    Nodes that are their component's smallest are left out, and so are links with a null end. In every
    round each node's larger neighbours, then its smaller ones, are tied to its smallest neighbour, until
    all links lead straight to a component's smallest node. The rounds grow with the logarithm of the
    longest chain, the links don't multiply, and a node with very many links is reduced before it is joined.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now, before = checkpoint(ends.where("node > low").distinct()), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return now.select("node", F.col("low").alias("component"))
        before = state
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).where("node > low")
        now = checkpoint(smaller.unionByName(least.withColumnRenamed("least", "low")).distinct())
