"""The row before or after each row of a key, also where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: Sequence[str], order: str, part: Column, value: Column, name: str, following: bool = False) -> DataFrame:
    """``df`` with column ``name``: ``value`` in the row before it (or ``following`` it) of the same key, null if none.

    ``part`` rises with ``order`` and cuts a key's rows into stretches that are sorted by different tasks.
    Only the first and last row of each stretch meet in one more window, so the input is read once.
    """
    beside = F.lead if following else F.lag
    within = Window.partitionBy(*key, "_part").orderBy(order)
    outermost = F.lag(F.lit(True)).over(within).isNull() | F.lead(F.lit(True)).over(within).isNull()
    near = df.withColumn("_part", part).withColumn("_value", F.struct(value.alias("v")))
    near = near.withColumn("_near", beside("_value").over(within)).withColumn("_part", F.when(~outermost, F.col("_part")))
    return near.withColumn(name, F.coalesce("_near", beside("_value").over(within))["v"]).drop("_part", "_value", "_near")
