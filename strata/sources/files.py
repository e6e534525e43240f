"""File folders in and out: scanning one format out of a mixed folder, landing a dataset.

Both are distributed reads and writes; nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Text formats write instants with microseconds so a round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

FORMATS = ("csv", "json", "parquet")


def _check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    return fmt


def reader_options(fmt: str) -> dict:
    """Options for reading a format: CSV has a header and quoted line breaks, JSON one record per line."""
    if fmt == "csv":
        return {
            "header": "true",
            "encoding": "UTF-8",
            "multiLine": "true",
            # Only an empty field without quotes is null; "" is an empty text.
            "nullValue": "\u0000",
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": TIMESTAMP_FORMAT,
            "mode": "PERMISSIVE",
        }
    if fmt == "json":
        return {"encoding": "UTF-8", "timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}
    return {}


def writer_options(fmt: str) -> dict:
    if fmt == "csv":
        return {
            "header": "true",
            "escape": '"',
            "timestampFormat": TIMESTAMP_FORMAT,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
    if fmt == "json":
        return {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
    return {}


def scan_files(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """Rows of every ``*.<fmt>`` file in a folder; files with other extensions are skipped.

    The extension filter is applied while listing the folder (``pathGlobFilter``), so other
    files are never opened. With ``schema`` the result has exactly those columns and types
    and values that do not fit become null; without it, names come from the files and
    Parquet keeps its types.
    """
    fmt = _check_format(fmt)
    reader = spark.read.format(fmt).options(**reader_options(fmt)).option("pathGlobFilter", f"*.{fmt}")
    if schema is None or fmt == "parquet":
        df = reader.load(path)
        if schema is None:
            return df
        present = set(df.columns)
        return df.select(
            [
                (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    if fmt == "csv":  # a CSV schema applies by position, so give it in the header's order
        types = {f.name: f.dataType for f in schema.fields}
        header = reader.load(path).columns
        found = reader.schema(StructType([StructField(c, types.get(c, StringType())) for c in header])).load(path)
        return found.select([(F.col(n) if n in header else F.lit(None).cast(t)).alias(n) for n, t in types.items()])
    return reader.schema(schema).load(path)


def land_dataset(df: DataFrame, dest: str, target_format: str, max_records_per_file: int = 1_000_000) -> None:
    """Copy rows into the raw zone as ``target_format`` files, replacing what was there.

    Rows, repeats included, are preserved rather than bytes; text formats keep timestamps to
    the microsecond. Files are capped in size so a large dataset lands as many files that a
    later read can split across executors.
    """
    fmt = _check_format(target_format)
    (
        df.write.format(fmt)
        .options(**writer_options(fmt))
        .option("maxRecordsPerFile", max_records_per_file)
        .mode("overwrite")
        .save(dest)
    )


def read_landed(spark: SparkSession, dest: str, target_format: str, schema: StructType) -> DataFrame:
    """Read a landed dataset back with the schema it was landed from."""
    return scan_files(spark, dest, target_format, schema)
