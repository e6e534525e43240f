"""File scans, landing, create-if-absent loads, documented rebuilds, merges and SQL stages."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql.types import LongType, StructField, StructType
from strata.sources import catalog, files, loads
from strata.sources.schemas import CAMPAIGN_EVENTS, PURCHASES


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def fresh(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def purchases(spark, odd):
    return spark.read.parquet(os.path.join(odd, "purchases.parquet"))


@pytest.fixture(scope="module")
def events(spark, odd):
    return spark.read.parquet(os.path.join(odd, "campaign_events.parquet"))


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_scan_reads_one_format_and_skips_other_files(spark, purchases, fmt):
    folder = os.path.join(tempfile.mkdtemp(prefix="scan-"), "data")
    files.land_dataset(purchases, folder, fmt)
    for other in {"csv", "json", "parquet"} - {fmt}:
        purchases.limit(3).write.mode("append").format(other).options(**files.writer_options(other)).save(folder)
    spark.createDataFrame([("not data",)], "value string").write.mode("append").text(folder)
    got = files.scan_files(spark, folder, fmt, PURCHASES)
    assert got.columns == PURCHASES.names
    assert rows(got) == rows(purchases)


def test_scan_with_schema_turns_misfits_into_nulls(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="scan-bad-"), "data")
    # made-up rows for the test: a column holding text where a number is declared
    spark.createDataFrame([("1", "x"), ("2", "3")], "a string, b string").write.option("header", "true").csv(folder)
    declared = StructType([StructField("a", LongType()), StructField("b", LongType())])
    got = files.scan_files(spark, folder, "csv", declared)
    assert rows(got) == [(1, None), (2, 3)]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_land_round_trip_keeps_repeats_and_microseconds(spark, events, fmt):
    dest = os.path.join(tempfile.mkdtemp(prefix="land-"), "data")
    files.land_dataset(events.limit(5), dest, "parquet")
    files.land_dataset(events, dest, fmt)
    files.land_dataset(events, dest, fmt)
    assert rows(files.read_landed(spark, dest, fmt, CAMPAIGN_EVENTS)) == rows(events)


def test_load_table_only_when_absent(spark, purchases):
    schema = fresh("loads")
    with pytest.raises(ValueError):
        catalog.load_table(spark, purchases, schema, "bad-name")
    assert not spark.catalog.databaseExists(schema)
    first = catalog.load_table(spark, purchases, schema, "purchases")
    assert rows(first) == rows(purchases)
    again = catalog.load_table(spark, purchases.limit(1), schema, "purchases")
    assert rows(again) == rows(purchases)


def test_replace_table_documents_and_replaces(spark, purchases):
    name = f"{fresh('docs')}.purchases"
    catalog.replace_table(spark, purchases.limit(2), name, "old")
    described = catalog.replace_table(
        spark, purchases, name, "Purchases as landed.", {"amount": "Amount as text."}, {"quality": "bronze"}
    )
    assert rows(spark.table(name)) == rows(purchases)
    comments = {r.col_name: r.comment for r in described.collect()}
    assert comments["amount"] == "Amount as text." and comments["purchase_id"] is None
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["quality"] == "bronze"
    assert spark.catalog.getTable(name).description == "Purchases as landed."


def test_raw_to_bronze_is_create_if_absent(spark, events):
    folder = os.path.join(tempfile.mkdtemp(prefix="raw-"), "data")
    files.land_dataset(events, folder, "json")
    spark.createDataFrame([("junk",)], "value string").write.mode("append").text(folder)
    schema = fresh("bronze")
    args = (spark, folder, "json", schema, "events", CAMPAIGN_EVENTS, "Events as landed.", {"event_id": "Event id."})
    first = loads.raw_to_bronze(*args)
    assert rows(first) == rows(events)
    files.land_dataset(events.limit(1), folder, "json")
    assert rows(loads.raw_to_bronze(*args)) == rows(events)
    assert spark.catalog.getTable(f"{schema}.events").description == "Events as landed."
    comments = {c.name: c.description for c in spark.catalog.listColumns(f"{schema}.events")}
    assert comments["event_id"] == "Event id."


def test_merges_insert_new_keys_only_and_replays_are_no_ops(spark, events):
    schema = fresh("merge")
    catalog.ensure_schema(spark, schema)
    name = f"{schema}.events"
    silver = loads.silver_campaign_rows(events)
    half = silver.filter("event_id % 2 = 0")
    assert loads.merge_new_keys(spark, half, name, "event_id") > 0
    loads.merge_ordered_batches(spark, silver.withColumn("_batch", silver.ingested_at), name, "event_id", "_batch")
    assert loads.merge_new_keys(spark, half, name, "event_id") == 0
    want = silver.dropDuplicates(["event_id"])
    assert rows(spark.table(name), want.columns) == rows(want)
