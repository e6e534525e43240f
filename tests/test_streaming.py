"""Incremental jobs end equal to the batch jobs, whatever the batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from helpers import assert_same, duck
from pyspark.sql import functions as F

from strata.plans import campaign, contacts, customers, releases, usage
from strata.sources import files
from strata.streaming import jobs
from strata.streaming.incremental import merged_snapshot, read_snapshot, write_snapshot


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def in_rounds(spark, table, run, rounds=3):
    """Land ``table`` in random thirds; run (and restart) the job after each; run once more."""
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "incoming")
    parts = table.randomSplit([1.0] * rounds, seed=11)
    for part in parts:
        part.repartition(2).write.mode("append").parquet(source)
        run(source, os.path.join(root, "job"))
    return run(source, os.path.join(root, "job"))


@pytest.fixture(scope="module")
def folder(odd):
    return odd


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_daily_metrics_stream(spark, folder):
    got = in_rounds(spark, table(spark, folder, "campaign_events"),
                    lambda s, r: jobs.streaming_daily_metrics(spark, s, r, buckets=4, max_files_per_trigger=1))
    want = campaign.daily_campaign_metrics(spark, folder)
    assert rows(got, want.columns) == rows(want)


def test_status_stream(spark, folder):
    got = in_rounds(spark, table(spark, folder, "status_events"),
                    lambda s, r: jobs.release_status_stream(spark, s, r, buckets=4, max_files_per_trigger=1))
    want = releases.fold_status(spark, folder)
    assert rows(got, want.columns) == rows(want)


def test_contact_streams(spark, folder):
    base = table(spark, folder, "contacts")
    updates = table(spark, folder, "contact_updates")
    got = in_rounds(spark, updates, lambda s, r: jobs.contact_changes_stream(spark, base, s, r, buckets=4, max_files_per_trigger=1))
    want = contacts.apply_contact_changes(spark, folder)
    assert rows(got, want.columns) == rows(want)
    got = in_rounds(spark, updates, lambda s, r: jobs.contact_history_stream(spark, s, r, buckets=4, max_files_per_trigger=1))
    want = contacts.contact_scd2_history(spark, folder)
    assert rows(got, want.columns) == rows(want)


def test_customer_features_stream(spark, folder):
    root = tempfile.mkdtemp(prefix="features-")
    parts = {name: table(spark, folder, name).randomSplit([1.0, 1.0], seed=5) for name in ("purchases", "campaign_events")}
    run = lambda: jobs.customer_features_stream(spark, f"{root}/purchases", f"{root}/campaign_events", f"{root}/job", buckets=4, max_files_per_trigger=1)
    for r in range(2):
        for name, own in parts.items():
            own[r].coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        run()
    # some events are delivered once more
    parts["campaign_events"][0].limit(50).coalesce(1).write.mode("append").parquet(f"{root}/campaign_events")
    assert_same(run(), duck(folder, customers.CUSTOMER_FEATURES_SQL))


def test_a_replayed_batch_leaves_the_snapshot_as_it_is(spark):
    root = tempfile.mkdtemp(prefix="snapshot-")
    frame = lambda own: spark.createDataFrame(own, "k long, n long")
    total = merged_snapshot(root, ["k"], 4, lambda both: both.groupBy("k").agg(F.sum("n").alias("n")))
    write_snapshot(frame([(1, 1), (2, 1)]), root, 0, ["k"], 4)
    for batch_id, own in ((0, [(1, 5), (3, 1)]), (1, [(1, 2)]), (1, [(1, 2)])):
        total(frame(own), batch_id)
        total(frame([]), batch_id)
    assert rows(read_snapshot(spark, root)) == [(1, 8), (2, 1), (3, 1)]


def test_hourly_installs_stream(spark, folder):
    hits = table(spark, folder, "usage_events")
    got = in_rounds(spark, hits, lambda s, r: jobs.install_counts_hourly_stream(spark, s, r, buckets=4, max_files_per_trigger=1))
    installs = hits.filter(F.col("event") == "INSTALL")
    want = installs.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), "demo_name").agg(
        F.count(F.lit(1)).alias("installs"), F.count_distinct("org_id").alias("orgs"))
    assert rows(got, want.columns) == rows(want)


def test_incremental_ingest_reads_each_file_once(spark, folder):
    events = table(spark, folder, "campaign_events")
    got = in_rounds(spark, events, lambda s, r: jobs.incremental_ingest(spark, s, r, max_files_per_trigger=1))
    assert rows(got) == rows(events)


def test_click_sessions_stream_counts_late_clicks(spark, folder):
    events = table(spark, folder, "campaign_events")
    got = in_rounds(spark, events, lambda s, r: jobs.click_sessions_stream(spark, s, r, buckets=4, max_files_per_trigger=1))
    want = campaign.sessionize_clicks(spark, folder).select("contact_id", "session_start", "session_end", "clicks")
    assert rows(got, want.columns) == rows(want)


def test_usage_stream_schema_matches_table(spark, folder):
    from strata.sources.schemas import USAGE_EVENTS
    assert [f.name for f in USAGE_EVENTS] == usage.usage_of(spark, folder).columns
