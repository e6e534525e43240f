"""Usage analytics over demo usage hits (``usage_events``): install funnel, roll-ups,
sessions, monthly trends, forecasts and heavy hitters.

Events are compared exactly (case matters). ``listing`` is the pseudo-demo of catalog listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.normalize import month_number, utc_month
from strata.operators.metrics import (
    count_where,
    hierarchical_rollup,
    linear_forecast,
    monthly_window,
    previous_period_change,
    ratio,
)
from strata.operators.sessions import sessionize
from strata.sources.tables import read_table

LISTING = "listing"


def usage_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_events")


def demo_install_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per demo, organisations that viewed, installed and created a cluster, and the share
    of viewers who installed at or after a view.

    Hits are first reduced to one row per (demo, organisation) -- which spreads a hot demo
    over its organisations -- and only then counted per demo.
    """
    hits = usage_of(spark, folder).filter(F.col("org_id").isNotNull() & (F.col("demo_name") != LISTING))
    per_org = hits.groupBy("demo_name", "org_id").agg(
        F.min(F.when(F.col("event") == "VIEW", F.col("event_ts"))).alias("first_view"),
        F.max(F.when(F.col("event") == "INSTALL", F.col("event_ts"))).alias("last_install"),
        count_where(F.col("event") == "CREATE_CLUSTER").alias("clusters"),
    )
    out = per_org.groupBy("demo_name").agg(
        count_where(F.col("first_view").isNotNull()).alias("viewers"),
        count_where(F.col("last_install").isNotNull()).alias("installers"),
        count_where(F.col("clusters") > 0).alias("cluster_orgs"),
        count_where(F.col("last_install") >= F.col("first_view")).alias("_converted"),
    )
    return out.select("demo_name", "viewers", "installers", "cluster_orgs", ratio("_converted", "viewers").alias("install_rate"))


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hit counts and distinct pseudonymous users by category, demo and event, with subtotals."""
    return hierarchical_rollup(usage_of(spark, folder), ["category", "demo_name", "event"], "user_hash")


def usage_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of hits per pseudonymous user, with hit, install and distinct demo counts."""
    hits = usage_of(spark, folder).filter(F.col("user_hash").isNotNull())
    return sessionize(
        hits,
        "user_hash",
        "event_ts",
        gap_minutes * 60,
        counts={"hits": F.lit(True), "installs": F.col("event") == "INSTALL"},
        distinct={"demos": F.when(F.col("demo_name") != LISTING, F.col("demo_name"))},
    )


def usage_monthly_trend(spark: SparkSession, folder: str, months: int = 12, as_of: str = "2026-01-01") -> DataFrame:
    """Monthly installs and distinct installing organisations over the last ``months`` months,
    with the change in installs from the previous calendar month."""
    installs = usage_of(spark, folder).filter((F.col("event") == "INSTALL") & monthly_window("event_ts", months + 1, as_of))
    monthly = installs.groupBy(utc_month("event_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("installs"), F.count_distinct("org_id").alias("orgs")
    )
    _, change = previous_period_change(monthly, "month", "installs")
    first = F.add_months(F.trunc(F.to_date(F.lit(as_of)), "month"), -months)
    return monthly.select("month", "installs", "orgs", change.alias("installs_change")).filter(F.col("month") >= first)


def _month_from_number(t):
    """Inverse of ``year * 12 + month``."""
    return F.make_date(F.floor((t - 1) / 12).cast("int"), (F.pmod(t - 1, F.lit(12)) + 1).cast("int"), F.lit(1))


def usage_install_forecast(spark: SparkSession, folder: str, periods: int = 6) -> DataFrame:
    """Extend each demo's monthly install counts by ``periods`` months along a fitted line."""
    installs = usage_of(spark, folder).filter((F.col("event") == "INSTALL") & (F.col("demo_name") != LISTING))
    monthly = installs.groupBy("demo_name", utc_month("event_ts").alias("month")).agg(F.count(F.lit(1)).alias("installs"))
    return linear_forecast(monthly, ["demo_name"], month_number("month"), "installs", periods, _month_from_number, "month")


def install_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the organisations that first installed in a month, how many were active in each month since.

    Hits are reduced to one row per organisation and month first. Each cohort has a row for every month up
    to the last one with any activity, also where none of its organisations was active.
    """
    hits = usage_of(spark, folder).filter(F.col("org_id").isNotNull() & F.col("event").isin("INSTALL", "CREATE_CLUSTER", "VIEW"))
    installed = F.when(F.col("event") == "INSTALL", utc_month("event_ts"))
    orgs = hits.groupBy("org_id").agg(F.min(installed).alias("cohort_month"), F.collect_set(utc_month("event_ts")).alias("months"))
    active = orgs.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per cohort and month.
    counts = F.map_from_entries(F.collect_list(F.struct("month", "active")))
    cohorts = active.groupBy("cohort_month").agg(counts.alias("by_month")).filter(F.col("cohort_month").isNotNull())
    last_month = F.lit(hits.agg(F.max(utc_month("event_ts"))).first()[0]).cast("date")
    months = F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))
    rows = cohorts.select("cohort_month", "by_month", F.posexplode(months).alias("month_offset", "month"))
    active_orgs = F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)).cast("long")
    return rows.select(
        "cohort_month", "month_offset", F.col("by_month")[F.col("cohort_month")].alias("cohort_orgs"), active_orgs.alias("active_orgs"),
    ).withColumn("retention", ratio("active_orgs", "cohort_orgs"))


def approx_top_demos(spark: SparkSession, folder: str, support: float = 0.02) -> DataFrame:
    """Demos holding at least ``support`` of all install hits, with their install counts.

    Counting per demo is combined map-side, so each task ships one row per demo it saw; the
    reported counts are exact, which is within any error bound a sketch would allow.
    """
    installs = usage_of(spark, folder).filter(F.col("event") == "INSTALL")
    counts = installs.groupBy("demo_name").agg(F.count(F.lit(1)).alias("installs_estimate"))
    # One row per demo reaches this window, so the single window partition stays small.
    total = F.sum("installs_estimate").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("installs_estimate") >= F.lit(support) * F.col("_total"))
        .select("demo_name", "installs_estimate")
    )


# Expected answers in DuckDB SQL over the same tables, used by the tests.

DEMO_INSTALL_FUNNEL_SQL = """
WITH h AS (SELECT * FROM usage_events WHERE org_id IS NOT NULL AND demo_name <> 'listing'),
o AS (SELECT demo_name, org_id,
             min(event_ts) FILTER (WHERE event = 'VIEW') AS fv, max(event_ts) FILTER (WHERE event = 'INSTALL') AS li,
             count(*) FILTER (WHERE event = 'CREATE_CLUSTER') AS cc
      FROM h GROUP BY 1, 2)
SELECT demo_name, CAST(count(fv) AS BIGINT) AS viewers, CAST(count(li) AS BIGINT) AS installers,
       CAST(count(*) FILTER (WHERE cc > 0) AS BIGINT) AS cluster_orgs,
       count(*) FILTER (WHERE li >= fv) / NULLIF(count(fv), 0) AS install_rate
FROM o GROUP BY 1"""

USAGE_ROLLUP_SQL = """
SELECT category, demo_name, event,
       CAST(grouping(category) + grouping(demo_name) + grouping(event) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_hash) AS BIGINT) AS users
FROM usage_events GROUP BY ROLLUP (category, demo_name, event)"""

USAGE_SESSIONS_SQL = """
WITH c AS (SELECT * FROM usage_events WHERE user_hash IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY user_hash ORDER BY event_ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_hash ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_hash, min(event_ts) AS session_start, max(event_ts) AS session_end, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE event = 'INSTALL') AS BIGINT) AS installs,
       CAST(count(DISTINCT demo_name) FILTER (WHERE demo_name <> 'listing') AS BIGINT) AS demos
FROM g GROUP BY user_hash, sid"""

USAGE_MONTHLY_TREND_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS installs,
                  CAST(count(DISTINCT org_id) AS BIGINT) AS orgs
           FROM usage_events WHERE event = 'INSTALL' GROUP BY 1)
SELECT m.month, m.installs, m.orgs, m.installs - p.installs AS installs_change
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
WHERE m.month >= DATE '2026-01-01' - INTERVAL 12 MONTH AND m.month < DATE '2026-01-01'"""

USAGE_INSTALL_FORECAST_SQL = """
WITH m AS (SELECT demo_name, year(timezone('UTC', event_ts)) * 12 + month(timezone('UTC', event_ts)) AS t, count(*) AS y
           FROM usage_events WHERE event = 'INSTALL' AND demo_name <> 'listing' GROUP BY 1, 2),
f AS (SELECT demo_name, regr_slope(y, t) AS b, regr_intercept(y, t) AS a, count(DISTINCT t) AS n, max(t) AS last
      FROM m GROUP BY 1)
SELECT demo_name, make_date(CAST((last + k - 1) // 12 AS BIGINT), CAST((last + k - 1) % 12 + 1 AS BIGINT), 1) AS month,
       CASE WHEN n >= 2 THEN a + b * (last + k) END AS forecast
FROM f, range(1, 7) r(k)"""

APPROX_TOP_DEMOS_SQL = """
WITH c AS (SELECT demo_name, count(*) AS n FROM usage_events WHERE event = 'INSTALL' GROUP BY 1)
SELECT demo_name, CAST(n AS BIGINT) AS installs_estimate FROM c WHERE n >= 0.02 * (SELECT sum(n) FROM c)"""

INSTALL_RETENTION_COHORTS_SQL = """
WITH h AS (
    SELECT DISTINCT org_id, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, event = 'INSTALL' AS installs
    FROM usage_events WHERE org_id IS NOT NULL AND event IN ('INSTALL', 'CREATE_CLUSTER', 'VIEW')
),
c AS (SELECT org_id, min(month) AS cohort FROM h WHERE installs GROUP BY 1),
m AS (SELECT cohort, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM h), INTERVAL 1 MONTH)) AS DATE) AS month, n
      FROM (SELECT cohort, count(*) AS n FROM c GROUP BY 1))
SELECT m.cohort AS cohort_month, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS month_offset, CAST(m.n AS BIGINT) AS cohort_orgs,
       CAST(count(DISTINCT a.org_id) AS BIGINT) AS active_orgs, count(DISTINCT a.org_id) / m.n AS retention
FROM m LEFT JOIN (SELECT * FROM c JOIN h USING (org_id)) a ON a.cohort = m.cohort AND a.month = m.month
GROUP BY m.cohort, m.month, m.n"""
