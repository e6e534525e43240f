"""As-of join: what was known about a key at a given time.

An as-of join in two times, when something happened and when it became known, needs nothing more:
a fact counts from the later of the two, and one that counts only for a while is taken back by a
second fact with the opposite sign.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNNING = {"sum": F.sum, "max": F.max}


def as_of_join(
    asked: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    known: Mapping[str, str],
    strictly_before: bool = False,
    chunk: timedelta = timedelta(days=90),
) -> DataFrame:
    """``asked`` with what the ``facts`` of the same key up to each row's time add up to.

    ``known`` names columns of ``facts`` and how to combine them: ``"sum"``, or ``"max"``, which on a struct
    that starts with the time gives the latest fact. Facts of the very same time count unless
    ``strictly_before``. A column is null where no fact counts; a null key or time matches nothing.

    Both sides meet in one shuffle, in order of time, so no row is compared with all rows of its key.
    A key's rows are split into stretches of ``chunk``, each of which starts from the sum of the earlier
    ones. A busy key is spread over many tasks that way, and the result doesn't depend on ``chunk``.
    """
    width = chunk // timedelta(microseconds=1)
    can_match = F.col(key).isNotNull() & F.col(time).isNotNull()
    sides = [
        (facts.where(can_match).select(key, time, *known), 1),
        (asked.where(can_match).select(key, time, F.struct("*").alias("_asked")), 0 if strictly_before else 2),
    ]
    rows = [df.select("*", F.floor(F.unix_micros(time) / width).alias("_chunk"), F.lit(order).alias("_order")) for df, order in sides]
    both = rows[0].unionByName(rows[1], allowMissingColumns=True)

    def combined(over: Window | None = None) -> list[Column]:
        sums = {name: RUNNING[how](name) for name, how in known.items()}
        return [(c.over(over) if over is not None else c).alias(name) for name, c in sums.items()]

    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "_chunk").agg(*combined()).select(key, "_chunk", *combined(earlier))
    # Carried rows have no time, which sorts them first.
    so_far = Window.partitionBy(key, "_chunk").orderBy(time, "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.unionByName(carried, allowMissingColumns=True).select("_asked", *combined(so_far))
    matched = found.where(F.col("_asked").isNotNull()).select("_asked.*", *known)
    return matched.unionByName(asked.where(~can_match), allowMissingColumns=True)
