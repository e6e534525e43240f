"""Intermediate tables in the cluster's shared folder: they cut the lineage and outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new path and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
