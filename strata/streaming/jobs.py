"""Incremental versions of the batch jobs, as restartable Structured Streaming queries.

Each job reads a folder of raw files as a stream with an explicit schema, keeps its
checkpoint, landed rows and result table under ``root`` (a folder on shared storage), runs
what is available and stops. Calling it again after more files land continues from the
checkpoint; a restart never reads a file twice and a replayed batch changes nothing. The
keyed jobs recompute touched key buckets with the batch jobs' own functions (see
:mod:`strata.streaming.incremental`), so their results equal the batch results over
everything read so far, however late or repeated the rows.

Bucket counts: a batch of a live feed touches recent keys (days, hours, new commits), so the
time-keyed streams default to many buckets and re-read only a few days of history per batch;
contact-keyed streams touch keys all over the key space in every batch, so fewer, larger
buckets serve them as well. Size either to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.normalize import lower_trim, upper_trim, utc_date, utc_hour
from strata.operators.modeling import apply_changes
from strata.operators.sessions import sessionize
from strata.plans.campaign import daily_from_silver, silver_events
from strata.plans.contacts import CHANGE_VALUES, contact_history_df
from strata.plans.customers import activity_features, customer_activity
from strata.plans.releases import fold_status_df
from strata.sources import schemas
from strata.streaming.incremental import (
    BATCH,
    keyed_refresh,
    merged_snapshot,
    read_result,
    read_snapshot,
    read_stream,
    run_available,
    write_snapshot,
)


def _paths(root: str) -> tuple[str, str, str]:
    root = root.rstrip("/")
    return f"{root}/_checkpoint", f"{root}/_landed", f"{root}/result"


def streaming_daily_metrics(spark: SparkSession, source: str, root: str, buckets: int = 256, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily campaign metrics kept current from campaign event files; buckets by event date."""
    checkpoint, landed, result = _paths(root)
    stream = read_stream(spark, source, schemas.CAMPAIGN_EVENTS, max_files_per_trigger=max_files_per_trigger)
    stream = stream.select("event_id", "contact_id", "event_type", "event_ts")
    run_available(
        stream, checkpoint,
        keyed_refresh(landed, result, [utc_date("event_ts")], ["date"], buckets, lambda rows, _b: daily_from_silver(silver_events(rows))),
    )
    return read_result(spark, result)


def release_status_stream(spark: SparkSession, source: str, root: str, buckets: int = 256, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current release state per demo and commit, kept from status event files."""
    checkpoint, landed, result = _paths(root)
    stream = read_stream(spark, source, schemas.STATUS_EVENTS, max_files_per_trigger=max_files_per_trigger)
    keys = ["demo_name", "commit_id"]
    run_available(stream, checkpoint, keyed_refresh(landed, result, keys, keys, buckets, lambda rows, _b: fold_status_df(rows)))
    return read_result(spark, result)


def contact_history_stream(spark: SparkSession, source: str, root: str, buckets: int = 16, max_files_per_trigger: int | None = None) -> DataFrame:
    """Type-2 contact history kept from change feed files; a late change splits or closes
    versions exactly as the batch history over all changes would."""
    checkpoint, landed, result = _paths(root)
    stream = read_stream(spark, source, schemas.CONTACT_UPDATES, max_files_per_trigger=max_files_per_trigger)
    run_available(
        stream, checkpoint,
        keyed_refresh(landed, result, ["contact_id"], ["contact_id"], buckets, lambda rows, _b: contact_history_df(rows)),
    )
    return read_result(spark, result)


def contact_changes_stream(
    spark: SparkSession, contacts: DataFrame, source: str, root: str, buckets: int = 16, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current contacts table kept from change feed files on top of ``contacts``.

    The first snapshot is ``contacts`` alone. Each batch is merged into the last one, where deleted
    contacts stay as markers: the highest sequence always wins, and a deleted contact stays deleted
    whatever arrives late.
    """
    checkpoint, _, result = _paths(root)
    keys, columns = ["contact_id"], ["contact_id", "seq", "op", *CHANGE_VALUES]
    if not _exists(spark, f"{result}/{BATCH}=0/_SUCCESS"):
        first = contacts.select("contact_id", "email", "country")
        write_snapshot(spark.createDataFrame([], schemas.CONTACT_UPDATES).select(columns).unionByName(first, allowMissingColumns=True), result, 0, keys, buckets)
    stream = read_stream(spark, source, schemas.CONTACT_UPDATES, max_files_per_trigger=max_files_per_trigger)
    changes = stream.withColumn("op", upper_trim("op")).select(columns)
    merge = lambda rows: apply_changes(None, rows, keys, "seq", "op", CHANGE_VALUES, keep_tombstones=True)
    run_available(changes, checkpoint, merged_snapshot(result, keys, buckets, merge))
    current = read_snapshot(spark, result).where("op IS NULL OR op != 'DELETE'")
    return current.select("contact_id", "email", "country", "segment", "seq", "changed_at")


def customer_features_stream(
    spark: SparkSession, purchases: str, events: str, root: str, buckets: int = 16, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Features per contact, kept from purchase files and campaign event files.

    What a contact did is landed in short form, so that events that come again, however late, still
    count once. The features of a batch's contacts are then counted afresh.
    """
    checkpoint, landed, result = _paths(root)
    bought, happened = (
        read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
        for path, schema in ((purchases, schemas.PURCHASES), (events, schemas.CAMPAIGN_EVENTS))
    )
    refresh = keyed_refresh(landed, result, ["contact_id"], ["contact_id"], buckets, lambda rows, _touched: activity_features(rows))
    run_available(customer_activity(bought, happened), checkpoint, lambda batch, batch_id: refresh(batch.distinct(), batch_id))
    return read_result(spark, result)


def install_counts_hourly_stream(spark: SparkSession, source: str, root: str, buckets: int = 256, max_files_per_trigger: int | None = None) -> DataFrame:
    """Installs and distinct organisations per demo and UTC hour, kept from usage hit files.

    Only INSTALL hits are landed; an hour's counts are recomputed from all its landed hits,
    so late hits are counted and the distinct organisation count stays exact.
    """
    checkpoint, landed, result = _paths(root)
    stream = read_stream(spark, source, schemas.USAGE_EVENTS, max_files_per_trigger=max_files_per_trigger)
    installs = stream.filter(F.col("event") == "INSTALL").select(
        utc_hour("event_ts").alias("window_start"), "demo_name", "org_id"
    )

    def compute(rows: DataFrame, _touched) -> DataFrame:
        return rows.groupBy("window_start", "demo_name").agg(
            F.count(F.lit(1)).alias("installs"), F.count_distinct("org_id").alias("orgs")
        )

    keys = ["window_start", "demo_name"]
    run_available(installs, checkpoint, keyed_refresh(landed, result, keys, keys, buckets, compute))
    return read_result(spark, result)


def click_sessions_stream(
    spark: SparkSession, source: str, root: str, gap_minutes: int = 30, buckets: int = 16, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Click sessions per contact, kept from event files.

    Clicks are landed by contact bucket, and a touched bucket's sessions are recomputed from all its
    clicks. However late a click arrives, it counts and may join two sessions; repeated event ids
    count once, and the last sessions are there as soon as their clicks are.
    """
    checkpoint, landed, result = _paths(root)
    stream = read_stream(spark, source, schemas.CAMPAIGN_EVENTS, max_files_per_trigger=max_files_per_trigger)
    clicks = stream.filter((lower_trim("event_type") == "click") & F.col("contact_id").isNotNull()).select("event_id", "contact_id", "event_ts")

    def compute(rows: DataFrame, _touched) -> DataFrame:
        sessions = sessionize(rows.distinct(), "contact_id", "event_ts", gap_minutes * 60, counts={"clicks": F.lit(True)})
        return sessions.select("contact_id", "session_start", "session_end", "clicks")

    run_available(clicks, checkpoint, keyed_refresh(landed, result, ["contact_id"], ["contact_id"], buckets, compute))
    return read_result(spark, result)


def incremental_ingest(spark: SparkSession, source: str, root: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed campaign event files to a bronze folder, each file read once.

    A file sink with a checkpoint: the checkpoint lists files already read, and the sink's
    commit log makes each micro-batch's output appear exactly once, across restarts.
    """
    checkpoint, _landed, result = _paths(root)
    stream = read_stream(spark, source, schemas.CAMPAIGN_EVENTS, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    (
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", result)
        .trigger(availableNow=True).start().awaitTermination()
    )
    return spark.read.schema(schemas.CAMPAIGN_EVENTS).parquet(result)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
