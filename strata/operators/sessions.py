"""Sessions: rows of a key that follow each other without a long gap.

A row starts a new session when the row before it is more than ``gap_seconds`` earlier. A key's rows
are cut into stretches of time that different tasks sort, and each stretch is reduced to its sessions
there. Only its first and last session can go on in a neighbouring stretch, so only these meet in one
task per key. The result doesn't depend on the stretches' length, and the input is read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MICROS = 1_000_000


def _with_session(rows: DataFrame, start: str, end: str, over: WindowSpec, gap: int) -> DataFrame:
    """``rows`` (spans of time in order) with ``_session``, the start of the session each belongs to."""
    before = F.lag(end).over(over)
    opened = rows.withColumn("_opens", F.when(before.isNull() | (F.col(start) - before > gap), F.col(start)))
    return opened.withColumn("_session", F.max("_opens").over(over.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def sessionize(
    rows: DataFrame,
    key: Sequence[str] | str,
    ts: str,
    gap_seconds: int = 1800,
    counts: Mapping[str, Column] | None = None,
    distinct: Mapping[str, Column] | None = None,
    chunk_seconds: int = 86_400,
) -> DataFrame:
    """One row per session: ``key`` columns, ``session_start``, ``session_end``, counts and distinct counts.

    ``counts`` names conditions whose rows are counted, ``distinct`` values whose different ones are (null
    is none). Rows without a time belong to no session.
    """
    keys, gap = [key] if isinstance(key, str) else list(key), gap_seconds * MICROS
    counts, distinct = counts or {}, distinct or {}
    at = F.unix_micros(ts)
    timed = rows.where(F.col(ts).isNotNull()).select(
        *keys, at.alias("_at"), F.floor(at / (chunk_seconds * MICROS)).alias("_part"), *[c.alias(name) for name, c in {**counts, **distinct}.items()]
    )
    within = Window.partitionBy(*keys, "_part")
    pieces = _with_session(timed, "_at", "_at", within.orderBy("_at"), gap).groupBy(*keys, "_part", F.col("_session").alias("_start")).agg(
        F.max("_at").alias("_end"), *[F.count_if(name).alias(name) for name in counts], *[F.collect_set(name).alias(name) for name in distinct]
    )
    inner = (F.col("_start") > F.min("_start").over(within)) & (F.col("_start") < F.max("_start").over(within))
    joined = _with_session(pieces.withColumn("_part", F.when(inner, F.col("_part"))), "_start", "_end", within.orderBy("_start"), gap)
    sessions = joined.groupBy(*keys, "_part", "_session").agg(
        F.max("_end").alias("_end"), *[F.sum(name).alias(name) for name in counts],
        *[F.size(F.array_distinct(F.flatten(F.collect_list(name)))).cast("long").alias(name) for name in distinct],
    )
    return sessions.select(
        *keys, F.timestamp_micros("_session").alias("session_start"), F.timestamp_micros("_end").alias("session_end"), *counts, *distinct
    )
