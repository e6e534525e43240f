"""Change capture operators: results do not depend on how a key's changes are split."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from strata.operators.modeling import assign_keys, grants_table, scd2_history
from strata.plans.contacts import normalised_changes, secure_contacts

TRACKED = ["email", "country", "segment"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def history(changes, chunk_size):
    return scd2_history(changes, ["contact_id"], "seq", "op", TRACKED, "changed_at", chunk_size=chunk_size)


@pytest.mark.parametrize("chunk_size", [1, 7, 2**30, 2**36])
def test_history_is_the_same_for_any_chunk_width(spark, medium, chunk_size):
    changes = normalised_changes(spark.read.parquet(os.path.join(medium, "contact_updates.parquet")))
    assert rows(history(changes, chunk_size)) == rows(history(changes, None))


def test_history_of_one_busy_key(spark):
    # made-up feed for the test: one contact with repeats, a delete, a delete with nothing
    # open, identical upserts and a null value compared null-safely
    t = [dt.datetime(2024, 1, d) for d in range(1, 11)]
    feed = [
        (1, 10, "DELETE", None, None, None, t[0]),
        (1, 20, "UPSERT", "a@x", "FR", None, t[1]),
        (1, 30, "UPSERT", "a@x", "FR", None, t[2]),
        (1, 40, "UPSERT", "a@x", "DE", "gold", t[3]),
        (1, 50, "DELETE", None, None, None, t[4]),
        (1, 60, "DELETE", None, None, None, t[5]),
        (1, 70, "UPSERT", "b@x", None, None, t[6]),
        (1, 80, "UPSERT", "b@x", None, None, t[7]),
        (1, 90, "UPSERT", "c@x", None, None, t[8]),
    ]
    changes = spark.createDataFrame(
        feed, "contact_id long, seq long, op string, email string, country string, segment string, changed_at timestamp"
    )
    want = [
        (1, "a@x", "FR", None, t[1], t[3], False),
        (1, "a@x", "DE", "gold", t[3], t[4], False),
        (1, "b@x", None, None, t[6], t[8], False),
        (1, "c@x", None, None, t[8], None, True),
    ]
    for chunk_size in (None, 1, 15, 35):
        assert rows(history(changes, chunk_size)) == sorted(want, key=repr)


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_new_keys_continue_in_order_and_issued_ones_stay(spark, partitions):
    existing = spark.createDataFrame([("m", 5), ("z", 2)], "natural_key string, surrogate_id long")
    incoming = spark.createDataFrame([(k,) for k in ["b", "é", "a", "z", "a", None, "B", "m", "aa"]], "natural_key string")
    got = {tuple(r) for r in assign_keys(existing, incoming, partitions=partitions).select("natural_key", "surrogate_id", "is_new").collect()}
    assert got == {("m", 5, False), ("z", 2, False), ("B", 6, True), ("a", 7, True), ("aa", 8, True), ("b", 9, True), ("é", 10, True)}
    assert assign_keys(existing.limit(0), incoming).agg({"surrogate_id": "max"}).first()[0] == 7


def test_a_reader_sees_granted_countries_and_no_address(spark):
    # made-up contacts for the test
    rows = [(1, "A", "B", " X@y.org ", "fr "), (2, "C", None, None, "US"), (3, "D", "E", "d@e.org", None), (4, "F", "G", "", "FR")]
    table = spark.createDataFrame(rows, "contact_id long, first_name string, last_name string, email string, country string")
    grants = grants_table(spark, {"analyst": ["FR", "FR"], "other": ["US"]}, "country")
    seen = secure_contacts(table, grants, "analyst")
    assert "email" not in seen.columns
    assert {r["contact_id"]: r["email_hash"] for r in seen.collect()} == {1: hashlib.sha256(b"x@y.org").hexdigest(), 4: None}
    assert secure_contacts(table, grants, "nobody").count() == 0
