"""Campaign analytics over the email event log (``campaign_events``).

Every job here takes ``(spark, folder)`` where ``folder`` holds the estate's tables, plus
keyword parameters with the documented defaults, and returns a lazy DataFrame.

Event types are normalised (trimmed, lower-cased); rows of unknown or null type are ignored.
Re-delivered files repeat whole rows, so row counts are taken after one row per ``event_id``
is kept, while distinct counts, minima and maxima skip that shuffle: repeats cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.normalize import lower_trim, utc_date
from strata.operators.metrics import (
    count_where,
    daily_metrics,
    distinct_where,
    linear_forecast,
    monthly_window,
    period_trend,
    ratio,
    rolling_metrics,
)
from strata.operators.sessions import sessionize
from strata.sources.tables import read_table

# The event types of the campaign log, in funnel order.
EVENT_TYPES = ("sent", "delivered", "open", "click", "optout", "spam")

DAILY_COLUMNS = ["date", "unique_clicks", "total_sent", "total_delivered", "total_optouts", "total_spam", "total_opens"]
ROLLING_COLUMNS = [
    "date", "unique_clicks",
    "clicks_t7d", "delivered_t7d", "clicks_t28d", "delivered_t28d", "clicks_t91d", "delivered_t91d",
    "ctr", "delivery_rate", "optout_rate", "spam_rate", "ctr_t7d", "ctr_t28d", "ctr_t91d",
]
GOLD_COLUMNS = [
    "date", "unique_clicks", "total_sent", "total_delivered", "total_optouts", "total_spam",
    "clicks_t7d", "delivered_t7d", "clicks_t28d", "delivered_t28d", "clicks_t91d", "delivered_t91d",
    "ctr", "delivery_rate", "optout_rate", "spam_rate", "ctr_t7d", "ctr_t28d", "ctr_t91d",
]


def typed_events(events: DataFrame, types=EVENT_TYPES) -> DataFrame:
    """Events with a normalised ``event_type`` among ``types``; repeats still present."""
    return events.withColumn("event_type", lower_trim("event_type")).filter(F.col("event_type").isin(*types))


def silver_events(events: DataFrame, types=EVENT_TYPES) -> DataFrame:
    """The cleaned event table: known types only, one row per ``event_id``."""
    return typed_events(events, types).dropDuplicates(["event_id"])


def _is(t: str):
    return F.col("event_type") == t


def daily_campaign_counters() -> dict:
    return {
        "unique_clicks": distinct_where(_is("click"), F.col("contact_id")),
        "total_sent": count_where(_is("sent")),
        "total_delivered": count_where(_is("delivered")),
        "total_optouts": count_where(_is("optout")),
        "total_spam": count_where(_is("spam")),
        "total_opens": count_where(_is("open")),
    }


def daily_from_silver(silver: DataFrame) -> DataFrame:
    return daily_metrics(silver, "event_ts", daily_campaign_counters()).select(*DAILY_COLUMNS)


def rolling_from_daily(daily: DataFrame) -> DataFrame:
    """Gold rates over a daily table (one row per date)."""
    return rolling_metrics(
        daily,
        "date",
        sums={"clicks": "unique_clicks", "delivered": "total_delivered"},
        rates={
            "ctr": ("unique_clicks", "total_delivered"),
            "delivery_rate": ("total_delivered", "total_sent"),
            "optout_rate": ("total_optouts", "total_delivered"),
            "spam_rate": ("total_spam", "total_delivered"),
        },
        trailing_rates={"ctr": ("clicks", "delivered")},
    )


def events_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_events")


def daily_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Sent, delivered, unique clickers, opt-outs, spam and opens per UTC calendar day."""
    # copies of an event are equal, and a distinct over plain columns needs no sort
    needed = typed_events(events_of(spark, folder)).select("event_id", "event_type", "event_ts", "contact_id")
    return daily_from_silver(needed.distinct())


def rolling_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7/28/91-day click and delivery sums with daily and trailing rates."""
    daily = daily_campaign_metrics(spark, folder)
    return rolling_from_daily(daily).select(*ROLLING_COLUMNS)


def campaign_gold(daily: DataFrame) -> DataFrame:
    """The gold table of the flagship job: daily counters plus trailing rates."""
    return rolling_from_daily(daily).select(*GOLD_COLUMNS)


def rolling_metrics_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing click and delivery sums and click rates, separately for each campaign."""
    silver = silver_events(events_of(spark, folder), ("delivered", "click"))
    daily = daily_metrics(
        silver,
        "event_ts",
        {"unique_clicks": distinct_where(_is("click"), F.col("contact_id")), "total_delivered": count_where(_is("delivered"))},
        by=["campaign_id"],
    )
    out = rolling_metrics(
        daily, "date", sums={"clicks": "unique_clicks", "delivered": "total_delivered"},
        by=["campaign_id"], trailing_rates={"ctr": ("clicks", "delivered")},
    )
    return out.select(
        "campaign_id", "date", "unique_clicks", "total_delivered",
        "clicks_t7d", "delivered_t7d", "clicks_t28d", "delivered_t28d", "clicks_t91d", "delivered_t91d",
        "ctr_t7d", "ctr_t28d", "ctr_t91d",
    )


def campaign_ctr_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered events, distinct clickers and click-through rate per campaign and device."""
    silver = silver_events(events_of(spark, folder), ("delivered", "click"))
    device = F.coalesce(lower_trim("device"), F.lit("unknown"))
    out = silver.groupBy("campaign_id", device.alias("device")).agg(
        count_where(_is("delivered")).alias("delivered"),
        distinct_where(_is("click"), F.col("contact_id")).alias("clickers"),
    )
    return out.select("campaign_id", "device", "delivered", "clickers", ratio("clickers", "delivered").alias("ctr"))


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contacts reaching each event type per campaign, and clickers over delivered.

    One distinct pass over (campaign, type, contact) replaces six distinct aggregates, so
    rows are not multiplied six times by an expand step; it also spreads the hot campaign.
    """
    reached = typed_events(events_of(spark, folder)).select("campaign_id", "event_type", "contact_id").distinct()
    has_contact = F.col("contact_id").isNotNull()
    counts = {f"{t}_contacts": count_where(_is(t) & has_contact) for t in EVENT_TYPES}
    out = reached.groupBy("campaign_id").agg(*[c.alias(n) for n, c in counts.items()])
    return out.select(
        "campaign_id", *counts, ratio("click_contacts", "delivered_contacts").alias("click_rate")
    )


def optout_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts to stop mailing: everyone who opted out or reported spam.

    Minima and maxima ignore repeated rows, so no de-duplication shuffle is needed; the list
    is joined to contacts for the normalised e-mail (left join: unknown contacts stay).
    """
    hits = typed_events(events_of(spark, folder), ("optout", "spam")).filter(F.col("contact_id").isNotNull())
    listed = hits.groupBy("contact_id").agg(
        F.min("event_ts").alias("first_at"),
        F.max("event_ts").alias("last_at"),
        F.when(count_where(_is("optout")) > 0, F.lit("optout")).otherwise(F.lit("spam")).alias("reason"),
    )
    contacts = read_table(spark, folder, "contacts").select("contact_id", lower_trim("email").alias("email"))
    return listed.join(contacts, "contact_id", "left").select("contact_id", "email", "reason", "first_at", "last_at")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: events, those ingested more than a day late, and the longest delay."""
    events = events_of(spark, folder).dropDuplicates(["event_id"])
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    out = events.groupBy(utc_date("event_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(delay_us > 86_400_000_000).alias("late_rows"),
        F.max(delay_us).alias("_max_us"),
    )
    return out.select(
        "date", "rows", "late_rows", ratio("late_rows", "rows").alias("late_share"),
        F.floor(F.col("_max_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


def monthly_engagement_trend(spark: SparkSession, folder: str, months: int = 6, as_of: str = "2026-01-01") -> DataFrame:
    """Monthly sent, delivered and distinct clickers over the last complete months before ``as_of``."""
    events = typed_events(events_of(spark, folder), ("sent", "delivered", "click"))
    # Row counts need one row per event_id; the month window is applied first so the scan is pruned.
    events = events.filter(monthly_window("event_ts", months + 1, as_of)).dropDuplicates(["event_id"])
    trend = period_trend(
        events,
        "event_ts",
        {
            "total_sent": count_where(_is("sent")),
            "total_delivered": count_where(_is("delivered")),
            "unique_clickers": distinct_where(_is("click"), F.col("contact_id")),
        },
        months,
        as_of,
        "unique_clickers",
    )
    return trend.select(
        "month", "total_sent", "total_delivered", "unique_clickers",
        F.col("unique_clickers_change").alias("clickers_change"),
        ratio("unique_clickers_change", "_prev").alias("clickers_change_pct"),
    )


def forecast_campaign_metrics(spark: SparkSession, folder: str, periods: int = 30) -> DataFrame:
    """Extend each campaign's daily delivered series by ``periods`` days along a fitted line."""
    daily = daily_metrics(
        silver_events(events_of(spark, folder), ("delivered",)),
        "event_ts",
        {"total_delivered": F.count(F.lit(1))},
        by=["campaign_id"],
    )
    return linear_forecast(
        daily, ["campaign_id"], F.unix_date("date"), "total_delivered", periods,
        lambda t: F.date_from_unix_date(t.cast("int")), "date",
    )


def sessionize_clicks(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each contact's clicks grouped into sessions split by more than ``gap_minutes`` idle."""
    clicks = typed_events(events_of(spark, folder), ("click",)).filter(F.col("contact_id").isNotNull())
    clicks = clicks.dropDuplicates(["event_id"])
    return sessionize(
        clicks,
        "contact_id",
        "event_ts",
        gap_minutes * 60,
        counts={"clicks": F.lit(True)},
        distinct={"campaigns": F.col("campaign_id")},
    )


def approx_distinct_clickers(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct clickers per campaign (HyperLogLog++), with the exact click count.

    The sketch is merged map-side, so the shuffle carries one fixed-size register array per
    campaign and task instead of the contact ids; ``relative_sd`` 0.01 keeps the estimate
    well within a few percent.
    """
    clicks = typed_events(events_of(spark, folder), ("click",)).filter(F.col("contact_id").isNotNull())
    clicks = clicks.dropDuplicates(["event_id"])
    return clicks.groupBy("campaign_id").agg(
        F.approx_count_distinct("contact_id", relative_sd).cast("long").alias("clickers_estimate"),
        F.count(F.lit(1)).alias("clicks"),
    )


# Expected answers in DuckDB SQL over the same tables, used by the tests.

_SILVER_SQL = """
silver AS (
    SELECT DISTINCT ON (event_id) * REPLACE (lower(trim(event_type)) AS event_type)
    FROM campaign_events
    WHERE lower(trim(event_type)) IN ('sent', 'delivered', 'open', 'click', 'optout', 'spam')
)"""

_DAILY_SQL = """
daily AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS date,
           CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS BIGINT) AS unique_clicks,
           CAST(count(*) FILTER (WHERE event_type = 'sent') AS BIGINT) AS total_sent,
           CAST(count(*) FILTER (WHERE event_type = 'delivered') AS BIGINT) AS total_delivered,
           CAST(count(*) FILTER (WHERE event_type = 'optout') AS BIGINT) AS total_optouts,
           CAST(count(*) FILTER (WHERE event_type = 'spam') AS BIGINT) AS total_spam,
           CAST(count(*) FILTER (WHERE event_type = 'open') AS BIGINT) AS total_opens
    FROM silver GROUP BY 1
)"""

DAILY_CAMPAIGN_METRICS_SQL = f"WITH {_SILVER_SQL}, {_DAILY_SQL} SELECT * FROM daily"

_ROLLING_SQL = """
rolling AS (
    SELECT *,
      CAST(sum(unique_clicks) OVER w7 AS BIGINT) AS clicks_t7d, CAST(sum(total_delivered) OVER w7 AS BIGINT) AS delivered_t7d,
      CAST(sum(unique_clicks) OVER w28 AS BIGINT) AS clicks_t28d, CAST(sum(total_delivered) OVER w28 AS BIGINT) AS delivered_t28d,
      CAST(sum(unique_clicks) OVER w91 AS BIGINT) AS clicks_t91d, CAST(sum(total_delivered) OVER w91 AS BIGINT) AS delivered_t91d
    FROM daily
    WINDOW w7 AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
           w28 AS (ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW),
           w91 AS (ORDER BY date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW)
)"""

_RATES_SQL = """
    unique_clicks / NULLIF(total_delivered, 0) AS ctr,
    total_delivered / NULLIF(total_sent, 0) AS delivery_rate,
    total_optouts / NULLIF(total_delivered, 0) AS optout_rate,
    total_spam / NULLIF(total_delivered, 0) AS spam_rate,
    clicks_t7d / NULLIF(delivered_t7d, 0) AS ctr_t7d,
    clicks_t28d / NULLIF(delivered_t28d, 0) AS ctr_t28d,
    clicks_t91d / NULLIF(delivered_t91d, 0) AS ctr_t91d"""

ROLLING_CAMPAIGN_METRICS_SQL = f"""WITH {_SILVER_SQL}, {_DAILY_SQL}, {_ROLLING_SQL}
SELECT date, unique_clicks, clicks_t7d, delivered_t7d, clicks_t28d, delivered_t28d, clicks_t91d, delivered_t91d,
{_RATES_SQL}
FROM rolling"""

CAMPAIGN_GOLD_SQL = f"""WITH {_SILVER_SQL}, {_DAILY_SQL}, {_ROLLING_SQL}
SELECT date, unique_clicks, total_sent, total_delivered, total_optouts, total_spam,
       clicks_t7d, delivered_t7d, clicks_t28d, delivered_t28d, clicks_t91d, delivered_t91d,
{_RATES_SQL}
FROM rolling"""

ROLLING_METRICS_BY_CAMPAIGN_SQL = f"""WITH {_SILVER_SQL},
daily AS (
    SELECT campaign_id, CAST(timezone('UTC', event_ts) AS DATE) AS date,
           CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS BIGINT) AS unique_clicks,
           CAST(count(*) FILTER (WHERE event_type = 'delivered') AS BIGINT) AS total_delivered
    FROM silver WHERE event_type IN ('click', 'delivered') GROUP BY 1, 2
),
r AS (
    SELECT *,
      CAST(sum(unique_clicks) OVER w7 AS BIGINT) AS clicks_t7d, CAST(sum(total_delivered) OVER w7 AS BIGINT) AS delivered_t7d,
      CAST(sum(unique_clicks) OVER w28 AS BIGINT) AS clicks_t28d, CAST(sum(total_delivered) OVER w28 AS BIGINT) AS delivered_t28d,
      CAST(sum(unique_clicks) OVER w91 AS BIGINT) AS clicks_t91d, CAST(sum(total_delivered) OVER w91 AS BIGINT) AS delivered_t91d
    FROM daily
    WINDOW w7 AS (PARTITION BY campaign_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
           w28 AS (PARTITION BY campaign_id ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW),
           w91 AS (PARTITION BY campaign_id ORDER BY date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW)
)
SELECT campaign_id, date, unique_clicks, total_delivered, clicks_t7d, delivered_t7d, clicks_t28d, delivered_t28d,
       clicks_t91d, delivered_t91d,
       clicks_t7d / NULLIF(delivered_t7d, 0) AS ctr_t7d, clicks_t28d / NULLIF(delivered_t28d, 0) AS ctr_t28d,
       clicks_t91d / NULLIF(delivered_t91d, 0) AS ctr_t91d
FROM r"""

CAMPAIGN_CTR_BY_DEVICE_SQL = f"""WITH {_SILVER_SQL}
SELECT campaign_id, coalesce(lower(trim(device)), 'unknown') AS device,
       CAST(count(*) FILTER (WHERE event_type = 'delivered') AS BIGINT) AS delivered,
       CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS BIGINT) AS clickers,
       count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END)
         / NULLIF(count(*) FILTER (WHERE event_type = 'delivered'), 0) AS ctr
FROM silver WHERE event_type IN ('delivered', 'click') GROUP BY 1, 2"""

CAMPAIGN_FUNNEL_SQL = f"""WITH {_SILVER_SQL}
SELECT campaign_id,
  CAST(count(DISTINCT contact_id) FILTER (WHERE event_type = 'sent') AS BIGINT) AS sent_contacts,
  CAST(count(DISTINCT contact_id) FILTER (WHERE event_type = 'delivered') AS BIGINT) AS delivered_contacts,
  CAST(count(DISTINCT contact_id) FILTER (WHERE event_type = 'open') AS BIGINT) AS open_contacts,
  CAST(count(DISTINCT contact_id) FILTER (WHERE event_type = 'click') AS BIGINT) AS click_contacts,
  CAST(count(DISTINCT contact_id) FILTER (WHERE event_type = 'optout') AS BIGINT) AS optout_contacts,
  CAST(count(DISTINCT contact_id) FILTER (WHERE event_type = 'spam') AS BIGINT) AS spam_contacts,
  count(DISTINCT contact_id) FILTER (WHERE event_type = 'click')
    / NULLIF(count(DISTINCT contact_id) FILTER (WHERE event_type = 'delivered'), 0) AS click_rate
FROM silver GROUP BY 1"""

OPTOUT_SUPPRESSION_LIST_SQL = f"""WITH {_SILVER_SQL},
s AS (
    SELECT contact_id, min(event_ts) AS first_at, max(event_ts) AS last_at,
           CASE WHEN bool_or(event_type = 'optout') THEN 'optout' ELSE 'spam' END AS reason
    FROM silver WHERE event_type IN ('optout', 'spam') AND contact_id IS NOT NULL GROUP BY 1
)
SELECT s.contact_id, lower(trim(c.email)) AS email, reason, first_at, last_at
FROM s LEFT JOIN contacts c ON c.contact_id = s.contact_id"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM campaign_events),
d AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS date,
             epoch_us(ingested_at) - epoch_us(event_ts) AS delay_us FROM e)
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay_us > 86400000000) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE delay_us > 86400000000) / count(*) AS late_share,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1"""

MONTHLY_ENGAGEMENT_TREND_SQL = f"""WITH {_SILVER_SQL},
m AS (
    SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month,
           CAST(count(*) FILTER (WHERE event_type = 'sent') AS BIGINT) AS total_sent,
           CAST(count(*) FILTER (WHERE event_type = 'delivered') AS BIGINT) AS total_delivered,
           CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS BIGINT) AS unique_clickers
    FROM silver GROUP BY 1
),
j AS (
    SELECT m.*, p.unique_clickers AS prev FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
)
SELECT month, total_sent, total_delivered, unique_clickers,
       CAST(unique_clickers - prev AS BIGINT) AS clickers_change,
       (unique_clickers - prev) / NULLIF(prev, 0) AS clickers_change_pct
FROM j WHERE month >= DATE '2026-01-01' - INTERVAL 6 MONTH AND month < DATE '2026-01-01'"""

FORECAST_CAMPAIGN_METRICS_SQL = f"""WITH {_SILVER_SQL},
d AS (SELECT campaign_id, CAST(timezone('UTC', event_ts) AS DATE) AS date, count(*) AS y
      FROM silver WHERE event_type = 'delivered' GROUP BY 1, 2),
f AS (SELECT campaign_id, regr_slope(y, epoch(date) / 86400) AS b, regr_intercept(y, epoch(date) / 86400) AS a,
             count(DISTINCT date) AS n, max(date) AS last FROM d GROUP BY 1)
SELECT campaign_id, CAST(last + INTERVAL (k) DAY AS DATE) AS date,
       CASE WHEN n >= 2 THEN a + b * (epoch(last) / 86400 + k) END AS forecast
FROM f, range(1, 31) r(k)"""

SESSIONIZE_CLICKS_SQL = f"""WITH {_SILVER_SQL},
c AS (SELECT contact_id, campaign_id, event_ts FROM silver WHERE event_type = 'click' AND contact_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY contact_id ORDER BY event_ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY contact_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT contact_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM g GROUP BY contact_id, sid"""
