"""Building blocks for incremental jobs on Structured Streaming.

The pattern every keyed stream here follows:

1. Read the source folder with ``readStream`` and an explicit schema; the checkpoint records
   which files were read, so a restart never reads a file twice.
2. In ``foreachBatch``, land the micro-batch's rows in a *landed* table partitioned by
   ``(_bucket, _batch)`` (``_bucket`` a hash of the job's key) with dynamic partition
   overwrite, so replaying a batch rewrites the same partitions instead of adding copies.
3. Recompute the result for the buckets the batch touched, from all landed rows of those
   buckets, with the same DataFrame function the batch job uses, and overwrite just those
   bucket partitions of the result table. One marker row per refreshed bucket keeps a bucket
   whose keys all disappeared (deleted contacts) from keeping stale rows.

Because the result of a bucket is always recomputed from everything landed for it, late rows,
out-of-order sequences and rows repeated across batches give exactly the batch answer. Work
per batch is proportional to the buckets touched; the bucket count is a parameter sized to
the data (thousands at very large scale). State lives in files under the shared folder, not
in executor memory, so it survives executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

BUCKET = "_bucket"
BATCH = "_batch"
MARKER = "_marker"


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream with an explicit schema (no inference on a live folder)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def bucket_of(keys: Sequence[Column | str], buckets: int) -> Column:
    """Bucket number of a key: the same key values give the same bucket in any table."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def land_batch(batch: DataFrame, batch_id: int, landed_path: str, keys: Sequence[Column | str], buckets: int) -> DataFrame:
    """Write a micro-batch into the landed table; returns the touched bucket numbers (lazy)."""
    rows = batch.withColumn(BUCKET, bucket_of(keys, buckets)).withColumn(BATCH, F.lit(batch_id).cast("long"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET, BATCH)
        .parquet(landed_path)
    )
    return rows.select(BUCKET).distinct()


def refresh_buckets(
    spark: SparkSession,
    landed_path: str,
    result_path: str,
    touched: Sequence[int],
    compute: Callable[[DataFrame, Sequence[int]], DataFrame],
    schema: StructType,
    result_keys: Sequence[str],
    buckets: int,
) -> None:
    """Recompute ``compute`` over all landed rows of the touched buckets and replace those
    bucket partitions of the result table (other buckets are not read or written)."""
    if not touched:
        return
    landed = spark.read.schema(_landed_schema(schema)).parquet(landed_path).filter(F.col(BUCKET).isin(*touched))
    fresh = compute(landed.drop(BATCH, BUCKET), touched)
    fresh = fresh.withColumn(BUCKET, bucket_of(result_keys, buckets)).withColumn(MARKER, F.lit(False))
    columns = [c for c in fresh.columns if c != BUCKET]
    markers = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").select(
        *[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in columns if c != MARKER],
        F.lit(True).alias(MARKER),
        F.col(BUCKET),
    )
    (
        fresh.select(*columns, BUCKET).unionByName(markers)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(result_path)
    )


def _landed_schema(schema: StructType) -> StructType:
    out = StructType(list(schema.fields))
    out.add(BUCKET, IntegerType()).add(BATCH, LongType())
    return out


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The current result table without bucket markers."""
    df = spark.read.parquet(result_path)
    return df.filter(~F.col(MARKER)).drop(MARKER, BUCKET)


def keyed_refresh(
    landed_path: str,
    result_path: str,
    keys: Sequence[Column | str],
    result_keys: Sequence[str],
    buckets: int,
    compute: Callable[[DataFrame, Sequence[int]], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: land the batch, then refresh the buckets it touched.

    ``keys`` (expressions over the source rows) and ``result_keys`` (columns of the result)
    must name the same values, so a result row lives in the bucket of the rows it came from.
    ``compute(landed_rows, touched_buckets)`` builds the result of those buckets. The touched
    buckets are at most ``buckets`` numbers, so that list is read on the driver.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            touched = [r[0] for r in land_batch(batch, batch_id, landed_path, keys, buckets).collect()]
            refresh_buckets(
                batch.sparkSession, landed_path, result_path, sorted(touched), compute, batch.schema, result_keys, buckets
            )
        finally:
            batch.unpersist()

    return run


def read_snapshot(spark: SparkSession, path: str, before: int | None = None, touched: Sequence[int] | None = None) -> DataFrame:
    """The last version of each bucket of a :func:`merged_snapshot`, or the last one ``before`` a batch."""
    versions = spark.read.parquet(path)
    if before is not None:
        versions = versions.where((F.col(BATCH) < before) & F.col(BUCKET).isin(*touched))
    # One row per bucket; both columns are folder names, so no data are read for them.
    last = versions.groupBy(BUCKET).agg(F.max(BATCH)).collect()
    if not last:
        return versions.drop(BATCH, BUCKET)
    newest = F.element_at(F.create_map(*[F.lit(n) for row in last for n in row]), F.col(BUCKET))
    return versions.where(F.col(BATCH) == newest).drop(BATCH, BUCKET)


def write_snapshot(rows: DataFrame, path: str, version: int, keys: Sequence[str], buckets: int) -> None:
    """Write ``rows`` as a version of their buckets; the same version written again replaces itself."""
    rows.withColumn(BUCKET, bucket_of(keys, buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/{BATCH}={version}")


def merged_snapshot(path: str, keys: Sequence[str], buckets: int, merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for results that follow from the last one and the new rows alone.

    ``merge`` reduces the rows of the last snapshot together with the batch's to the next snapshot; both
    have the same columns. A batch reads and writes only the buckets it touches. A replayed batch starts
    from the snapshot before it, so it changes nothing.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            touched = [r[0] for r in batch.select(bucket_of(keys, buckets)).distinct().collect()]
            if touched:
                version = batch_id + 1
                before = read_snapshot(batch.sparkSession, path, version, touched)
                write_snapshot(merge(before.unionByName(batch)), path, version, keys, buckets)
        finally:
            batch.unpersist()

    return run


def run_available(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop (a restartable run)."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
