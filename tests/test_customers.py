"""As-of joins and the customer jobs that stand on them."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pandas as pd
import pytest
from helpers import assert_same, duck
from pyspark.sql import functions as F

from strata.operators.asof import as_of_join
from strata.plans import customers

SQL = {
    "features": (customers.purchase_features_point_in_time, customers.PURCHASE_FEATURES_POINT_IN_TIME_SQL),
    "attribution": (customers.campaign_revenue_attribution, customers.CAMPAIGN_REVENUE_ATTRIBUTION_SQL),
}


@pytest.mark.parametrize("tables", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = SQL[name]
    assert_same(job(spark, folder), duck(folder, sql))


def moment(minutes):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("strictly_before", [False, True])
@pytest.mark.parametrize("chunk", [dt.timedelta(minutes=7), dt.timedelta(days=1000)])
def test_as_of_join_of_a_busy_key_equals_comparing_all_rows(spark, strictly_before, chunk):
    rng = random.Random(5)
    keys = ["busy"] * 6 + ["calm", "rare", None]
    facts = [(rng.choice(keys), moment(rng.randrange(120)), i, rng.randrange(-3, 9)) for i in range(300)]
    asked = [(rng.choice([*keys, "new"]), moment(rng.randrange(130)), i) for i in range(150)] + [("busy", None, 150)]
    want = set()
    for key, at, i in asked:
        seen = [f for f in facts if key is not None and at is not None and f[0] == key and (f[1] < at if strictly_before else f[1] <= at)]
        want.add((i, sum(f[3] for f in seen) if seen else None, max(((f[1], f[2]) for f in seen), default=(None, None))[1]))
    known = spark.createDataFrame(facts, "k string, at timestamp, id long, n long").select("k", "at", "n", F.struct("at", "id").alias("latest"))
    got = as_of_join(spark.createDataFrame(asked, "k string, at timestamp, row long"), known, "k", "at", {"n": "sum", "latest": "max"}, strictly_before, chunk)
    assert {tuple(r) for r in got.select("row", "n", "latest.id").collect()} == want and got.count() == len(asked)


def test_features_leave_out_what_arrived_later(spark):
    # made-up rows for the test: one contact whose click and change of segment arrive late
    day = lambda n: dt.datetime(2024, 3, 1) + dt.timedelta(days=n)
    purchases = spark.createDataFrame([(1, 7, day(10)), (2, 7, day(20)), (3, 7, day(20)), (4, 7, day(35)), (5, None, day(5))],
                                      "purchase_id long, contact_id long, purchased_at timestamp")
    events = spark.createDataFrame(
        [(1, 7, " Click", day(5), day(15)), (1, 7, " Click", day(5), day(15)), (2, 7, "delivered", day(5), day(5)), (3, 7, "click", day(1), day(40)),
         (4, 7, "delivered", day(10), day(10)), (5, 7, "open", day(2), day(2))],
        "event_id long, contact_id long, event_type string, event_ts timestamp, ingested_at timestamp",
    )
    updates = spark.createDataFrame(
        [(7, 1, "UPSERT", "Gold ", day(1)), (7, 3, "UPSERT", "silver", day(30)), (7, 2, "delete", None, day(12))],
        "contact_id long, seq long, op string, segment string, ingested_at timestamp",
    )
    got = {r["purchase_id"]: tuple(r)[3:] for r in customers.purchase_features_df(purchases, events, updates).collect()}
    assert got == {
        1: (0, None, 1, 0, "gold"), 2: (1, 10 * 86400, 2, 1, None), 3: (1, 10 * 86400, 2, 1, None), 4: (3, 15 * 86400, 2, 1, "silver"),
    }


def ranked_right(rows, score):
    """The chance that a random churned contact has a higher score than a random other one; ties count half."""
    ordered = pd.Series([score(r) for r in rows]).rank()
    churned = [rank for r, rank in zip(rows, ordered) if r["churned"]]
    return (sum(churned) - len(churned) * (len(churned) + 1) / 2) / (len(churned) * (len(rows) - len(churned)))


@pytest.mark.parametrize("scale", ["medium", "large"])
def test_churn_risk_beats_counting_purchases(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = customers.churn_risk_scores(spark, folder).collect()
    bought = duck(folder, """
        SELECT contact_id, count(*) FILTER (WHERE purchased_at >= TIMESTAMPTZ '2025-07-01 00:00Z' - INTERVAL 365 DAY) AS n,
               FALSE AS churned FROM purchases SEMI JOIN contacts USING (contact_id) WHERE purchased_at < TIMESTAMPTZ '2025-07-01 00:00Z' GROUP BY 1""")
    count = dict(zip(bought["contact_id"], bought["n"]))
    assert {r["contact_id"] for r in rows} == set(count) and all(0 <= r["churn_risk"] <= 1 for r in rows)
    assert len(rows) < 300 or ranked_right(rows, lambda r: r["churn_risk"]) >= ranked_right(rows, lambda r: -count[r["contact_id"]])
    assert abs(sum(r["churn_risk"] - r["churned"] for r in rows) / len(rows)) <= 0.15


def test_churn_risk_ignores_what_came_later(spark, medium):
    as_of = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    contacts, purchases, events = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("contacts", "purchases", "campaign_events"))
    earlier = customers.churn_risk_df(contacts, purchases.where(F.col("purchased_at") < F.lit(as_of)), events.where(F.col("event_ts") < F.lit(as_of)), as_of)
    risk = lambda rows: {r["contact_id"]: pytest.approx(r["churn_risk"], abs=1e-9) for r in rows.collect()}
    assert risk(earlier) == {r["contact_id"]: r["churn_risk"] for r in customers.churn_risk_df(contacts, purchases, events, as_of).collect()}
    assert customers.churn_risk_df(contacts, purchases.limit(0), events, as_of).count() == 0


def test_churn_features_of_several_days_take_one_pass(spark):
    day = lambda n: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    contacts = spark.createDataFrame([(1,), (2,), (3,)], "contact_id long")
    purchases = spark.createDataFrame([(1, day(-10)), (1, day(20)), (2, day(5)), (2, day(300)), (4, day(-1)), (None, day(-1))], "contact_id long, purchased_at timestamp")
    event = [(7, 1, " Click", day(-3)), (7, 1, " Click", day(-3)), (8, 1, "delivered", day(-400)), (9, 2, "click", day(8)), (10, None, "click", day(1))]
    events = spark.createDataFrame(event, "event_id long, contact_id long, event_type string, event_ts timestamp")
    got = customers.churn_features(contacts, purchases, events, [day(0), day(10)])
    count = lambda x: round(math.expm1(x))
    rows = {(r["contact_id"], count(r["bought"]), count(r["bought_30"]), count(r["last_days"]), r["churned"], count(r["click"]), count(r["delivered"])) for r in got.collect()}
    assert rows == {(1, 1, 1, 10, False, 1, 0), (1, 1, 1, 20, False, 1, 0), (2, 1, 1, 5, True, 1, 0)}
    # Joins and sorts of each day's rows would all hold their memory in one task.
    assert not re.search("Join|Sort", got._jdf.queryExecution().executedPlan().toString())
