"""Reading the estate's tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps filters and column selections pushed into the scan, so callers select only
    the columns they need and Catalyst prunes the rest.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
