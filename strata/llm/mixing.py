"""Mixing sources to target weights, exact to the word.

Every document gets a hash-random key. The keys' order is the order in which a source's documents
are taken; a source that must give more than it has starts again. Word counts are summed per source
and key range, prefix sums over the ranges find the range in which a source's budget ends, and
prefix sums over that range's keys find the document in which it ends, which is taken in part.

Only one row per source (its size, target and cut) passes through the driver. A null source is a
source of its own and comes last; null and empty texts have size 0 and nothing is taken from them.
Repeated rows each count; rows with equal keys share what is left of a budget in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint

# Key ranges per source: the top bits of a 64-bit key.
RANGE_BITS = 12
_PLAN = "source string, source_size long, target double, epochs long, rest long"
_MIX = ("size", "source_size", "target", "taken")


def token_count(text: Column) -> Column:
    """Number of runs of anything but space, tab and line breaks; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` times all words, dealt by weight, at most ``most`` times a source's size."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), share * sum(sizes)
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * per_weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * per_weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, taken (words, repeats counted).

    Sources in code point order get ``weights`` in turn. A column named ``mix`` is replaced. The
    same rows always give the same mix.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    small = checkpoint(docs.select("source", key.alias("key"), token_count(F.col("text")).alias("size")))
    ranges = small.groupBy("source", F.shiftright("key", 64 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("words"))
    totals = sorted(ranges.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    epochs = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    rows = [(r[0], s, t, e, round(t) - e * s) for r, s, t, e in zip(totals, sizes, targets, epochs)]
    plan = F.broadcast(spark.createDataFrame(rows, _PLAN))

    upto = Window.partitionBy("source").orderBy("range")
    cut_range = (
        ranges.withColumn("upto", F.sum("words").over(upto)).alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select(F.col("r.source").alias("of"), "range", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"))
    )
    same_range = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("key", 64 - RANGE_BITS) == F.col("range"))
    cuts = (
        small.join(F.broadcast(cut_range), same_range).groupBy("source", "key", "rest").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("key")))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select("source", "key", "words", (F.col("rest") - F.col("upto") + F.col("words")).alias("part"))
    )
    at = {r["source"]: (r["key"], r["words"], r["part"]) for r in cuts.collect()}
    full = [(*r[:4], *at.get(r[0], (-(2**63), 1, 0))) for r in rows]
    plan = spark.createDataFrame(full, "source string, source_size long, target double, epochs long, cut long, words long, part long")

    columns = [c for c in docs.columns if c != "mix"]
    whole = docs.select(F.struct(*columns).alias("doc"), key.alias("key"), token_count(F.col("text")).alias("size"))
    last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.floor(F.col("part") * F.col("size") / F.col("words"))).otherwise(0)
    return whole.join(F.broadcast(plan), F.col("doc.source").eqNullSafe(F.col("source"))).withColumn(
        "taken", (F.col("epochs") * F.col("size") + last).cast("long")
    ).select("doc.*", F.struct(*_MIX).alias("mix"))
