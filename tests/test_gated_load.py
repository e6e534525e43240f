"""Loads behind quality rules: each day whole or not at all, and safe to repeat."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from helpers import assert_same, duck

from strata.plans import contacts

PURCHASES = "purchase_id long, contact_id long, amount string, currency string, purchased_at timestamp, channel string"


def table(spark, name):
    return sorted(map(tuple, spark.table(name).collect()), key=repr)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_log_matches_sql_and_the_tables_hold_what_it_says(spark, request, tables):
    folder, schema = request.getfixturevalue(tables), f"gated_{uuid.uuid4().hex[:8]}"
    want = duck(folder, contacts.GATED_PURCHASE_LOAD_SQL)
    assert_same(contacts.gated_purchase_load(spark, folder, schema), want)
    assert set(want["status"]) == {"loaded", "aborted"}
    aborted = {str(d)[:10] for d in want[want["status"] == "aborted"]["day"]}
    names = [f"{schema}.purchases", f"{schema}.purchases_quarantine", f"{schema}.purchases_log"]
    before = [table(spark, name) for name in names]
    assert [len(before[0]), len(before[1])] == [want["loaded_rows"].sum(), want["quarantined_rows"].sum()]
    assert not aborted & {str(r["day"]) for name in names[:2] for r in spark.table(name).select("day").distinct().collect()}
    assert all("amount_parses" in r["failed_rules"] for r in spark.table(names[1]).collect())
    assert_same(contacts.gated_purchase_load(spark, folder, schema), want)
    assert [table(spark, name) for name in names] == before


def test_a_corrected_day_loads_later_and_a_loaded_day_stays(spark):
    # made-up purchases for the test
    at = lambda day: dt.datetime(2024, 1, day, 12)
    row = lambda i, contact, amount, day: (i, contact, amount, "USD", at(day), "web")
    known = spark.createDataFrame([(1,), (2,)], "contact_id long")
    schema = f"gated_{uuid.uuid4().hex[:8]}"

    def load(*rows):
        log = contacts.gated_purchases(spark, spark.createDataFrame(rows, PURCHASES), known, schema).collect()
        return {r["day"].day: (r["status"], r["loaded_rows"], r["quarantined_rows"]) for r in log}

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        assert load(row(1, 1, "5", 1), row(2, None, "N/A", 1), row(3, 9, "5", 2), row(4, 1, "5", 2)) == {1: ("loaded", 1, 1), 2: ("aborted", 0, 0)}
        assert load(row(5, 1, "7", 1), row(3, 2, "5", 2), row(4, 1, "5", 2), row(6, 2, "8", 3)) == {1: ("loaded", 1, 1), 2: ("loaded", 2, 0), 3: ("loaded", 1, 0)}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert sorted(r["purchase_id"] for r in spark.table(f"{schema}.purchases").collect()) == [1, 3, 4, 6]
