"""Exact dedup with a heavy-hitter split: frequent texts are settled without a shuffle.

1. Every row gets its text's SHA-256 digest and a number; only these are written and used from here on.
2. Each partition keeps a Misra-Gries summary of its digests: ``counters`` counters, which fall together
   when more are needed. Added up, a digest's counters miss at most 1 / (counters + 1) of all rows. So the
   digests whose sum exceeds that share are fewer than ``counters`` + 1, and every digest with twice the
   share is among them.
3. These digests are counted exactly, and the row that stays of each is found. That table has at most
   ``counters`` rows; it is broadcast, and the copies are marked where they are read.
4. All other digests are shuffled as usual. None of them has more than 2 / (counters + 1) of the rows.

Null texts count as empty ones. Rows that repeat a document id and its text are copies like others: one
of them stays. A row without an id stays only if its whole group has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

COUNTERS = 1024


def misra_gries(digests: Iterator[pa.Array], counters: int) -> pa.Table:
    """Digests with their remaining counts; at most ``counters`` of them, however many were read."""
    summary = pa.table({"digest": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
    for column in digests:
        found = column.value_counts()
        fresh = pa.table({"digest": found.field("values").cast(pa.binary()), "n": found.field("counts")})
        summed = pa.concat_tables([summary, fresh]).group_by("digest").aggregate([("n", "sum")])
        n = summed["n_sum"].to_numpy()
        if len(n) > counters:
            n = n - np.partition(n, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": summed["digest"], "n": n}).filter(pa.array(n > 0))
    return summary


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them all with more than 2 / (counters + 1) of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from misra_gries((b.column(0) for b in batches), counters).to_batches()

    summed = rows.select("digest").mapInArrow(summarise, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") > rows.count() / (counters + 1)).select("digest")


def _verdict(first: bool, over: Callable[[Column], Column] = lambda x: x) -> list[Column]:
    """Size of a group, the document id that stays, and the number of the row that stays."""
    best, best_by = (F.min, F.min_by) if first else (F.max, F.max_by)
    return [
        over(F.count("*")).alias("size"), over(best("row.doc_id")).alias("keep_id"),
        F.coalesce(over(best_by("place", "row.doc_id")), over(F.max("place"))).alias("keep_place"),
    ]


def mark_copies(docs: DataFrame, columns: Sequence[str] = ("doc_id",), first: bool = False, counters: int = COUNTERS) -> DataFrame:
    """``columns`` of every row of ``docs`` and a struct ``copies``: digest, size, keep_id and kept.

    Of each group of equal texts, the row with the largest document id is ``kept``, or the one with the
    smallest if ``first``. ``columns`` must hold doc_id; they are written once, so leave out what isn't
    needed. With all columns and ``where("copies.kept")``, this removes the copies from a table.
    """
    columns = [c for c in columns if c != "copies"]
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = stored(docs.select(F.struct(*columns).alias("row"), digest.alias("digest"), F.monotonically_increasing_id().alias("place")), "digests")
    frequent = F.broadcast(frequent_digests(rows, counters))
    winners = F.broadcast(stored(rows.join(frequent, "digest").groupBy("digest").agg(*_verdict(first)), "frequent-digests"))
    heavy = rows.join(winners, "digest")
    group = Window.partitionBy("digest")
    light = rows.join(winners.select("digest"), "digest", "left_anti").select("*", *_verdict(first, lambda x: x.over(group)))
    return heavy.unionByName(light).select("row.*", F.struct(
        F.lower(F.hex("digest")).alias("digest"), "size", "keep_id", (F.col("place") == F.col("keep_place")).alias("kept"),
    ).alias("copies"))
