"""What customers did before and after a moment: features for models, credit for campaigns, and churn.

Each job takes ``(spark, folder)`` plus documented keyword parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.normalize import lower_trim, parse_amount, upper_trim
from strata.operators.asof import as_of_join
from strata.plans.campaign import typed_events
from strata.plans.contacts import purchase_currency
from strata.session import checkpoint
from strata.sources.tables import read_table


# ---------------------------------------------------------------------------------------------
# Features as they were known at each purchase


def purchase_features_df(purchases: DataFrame, events: DataFrame, updates: DataFrame, window: timedelta = timedelta(days=30)) -> DataFrame:
    """One row per purchase of a known contact, with the features that were known just before it.

    An event counts once it has happened and arrived, and until ``window`` after it happened: it adds
    one at the first of these moments and takes it back at the last.
    """
    bought = purchases.where(F.col("contact_id").isNotNull()).select("purchase_id", "contact_id", "purchased_at")
    purchase_facts = bought.select(
        "contact_id", F.col("purchased_at").alias("at"), F.lit(1).cast("long").alias("purchases_before"), F.col("purchased_at").alias("last_at"),
    )

    # Copies of an event are equal, so a distinct over the needed columns removes them.
    needed = typed_events(events, ("delivered", "click")).where(F.col("contact_id").isNotNull())
    counted = needed.select("event_id", "contact_id", "event_type", "event_ts", "ingested_at").distinct()
    begins, ends = F.greatest("event_ts", "ingested_at"), F.col("event_ts") + F.lit(window)
    steps = F.explode(F.array(F.struct(begins.alias("at"), F.lit(1).alias("step")), F.struct(ends.alias("at"), F.lit(-1).alias("step"))))
    event_facts = counted.where(begins < ends).select("contact_id", "event_type", steps.alias("s")).select(
        "contact_id", "s.at",
        F.when(F.col("event_type") == "delivered", F.col("s.step")).cast("long").alias("delivered"),
        F.when(F.col("event_type") == "click", F.col("s.step")).cast("long").alias("clicks"),
    )

    state = F.struct("seq", upper_trim("op").alias("op"), lower_trim("segment").alias("segment"))
    segment_facts = updates.select("contact_id", F.col("ingested_at").alias("at"), state.alias("state"))

    facts = purchase_facts.unionByName(event_facts, allowMissingColumns=True).unionByName(segment_facts, allowMissingColumns=True)
    known = {"purchases_before": "sum", "last_at": "max", "delivered": "sum", "clicks": "sum", "state": "max"}
    found = as_of_join(bought.withColumn("at", F.col("purchased_at")), facts, "contact_id", "at", known, strictly_before=True)
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return found.select(
        "purchase_id", "contact_id", "purchased_at", count("purchases_before").alias("purchases_before"),
        F.floor((F.unix_micros("purchased_at") - F.unix_micros("last_at")) / 1_000_000).alias("seconds_since_last"),
        count("delivered").alias("delivered_30d"), count("clicks").alias("clicks_30d"),
        F.when(F.col("state.op") != "DELETE", F.col("state.segment")).alias("segment"),
    )


def purchase_features_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every purchase's customer as known just before it: later data never changes them."""
    return purchase_features_df(*(read_table(spark, folder, name) for name in ("purchases", "campaign_events", "contact_updates")))


# ---------------------------------------------------------------------------------------------
# Current features


def customer_activity(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases, deliveries and clicks of known contacts in one form; other events only name their contact."""
    kind = lower_trim("event_type")
    counted = F.coalesce(kind.isin("delivered", "click"), F.lit(False))
    bought = purchases.select("contact_id", F.lit("purchase").alias("kind"), F.col("purchase_id").alias("id"), F.col("purchased_at").alias("at"))
    reached = events.select("contact_id", F.when(counted, kind).alias("kind"), F.when(counted, F.col("event_id")).alias("id"), F.when(counted, F.col("event_ts")).alias("at"))
    return bought.unionByName(reached).where(F.col("contact_id").isNotNull())


def activity_features(activity: DataFrame) -> DataFrame:
    """Purchases, deliveries and clicks per contact, and the last purchase and click; repeated rows count once."""
    of = lambda kind: F.col("kind") == kind
    return activity.distinct().groupBy("contact_id").agg(
        F.count_if(of("purchase")).alias("purchases"), F.max(F.when(of("purchase"), F.col("at"))).alias("last_purchase_at"),
        F.count_if(of("delivered")).alias("delivered"), F.count_if(of("click")).alias("clicks"), F.max(F.when(of("click"), F.col("at"))).alias("last_click_at"),
    )


# ---------------------------------------------------------------------------------------------
# Credit for campaigns


def campaign_revenue_df(purchases: DataFrame, events: DataFrame, window: timedelta = timedelta(days=30)) -> DataFrame:
    """Purchases, buyers and revenue per currency and campaign that the buyer last clicked within ``window``."""
    parsed = purchases.select(
        "contact_id", F.col("purchased_at").alias("at"), purchase_currency().alias("currency"), parse_amount("amount").alias("amount")
    ).where(F.col("amount").isNotNull())
    # Copies of a click can't change which one is the latest, so they may stay.
    click = F.struct(F.col("event_ts").alias("at"), "event_id", "campaign_id")
    clicks = typed_events(events, ("click",)).select("contact_id", F.col("event_ts").alias("at"), click.alias("click"))
    credited = as_of_join(parsed, clicks, "contact_id", "at", {"click": "max"})
    campaign = F.when(F.col("click.at") >= F.col("at") - F.lit(window), F.col("click.campaign_id"))
    return credited.groupBy(campaign.alias("campaign_id"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("contact_id").alias("buyers"), F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )


def campaign_revenue_attribution(spark: SparkSession, folder: str, window: timedelta = timedelta(days=30)) -> DataFrame:
    """Revenue by the campaign each buyer last clicked before buying; a null campaign holds the rest."""
    return campaign_revenue_df(read_table(spark, folder, "purchases"), read_table(spark, folder, "campaign_events"), window)


# ---------------------------------------------------------------------------------------------
# Churn

CHURN_DAYS = 180
# How many days before the day of the forecast the model looks back from; each such day ends a full period by then.
TRAINING_DAYS = (180, 270, 360, 450)
ACTIVITY_WINDOWS = (30, 90, 180, 365)


def churn_features(contacts: DataFrame, purchases: DataFrame, events: DataFrame, days: Sequence[datetime]) -> DataFrame:
    """Per day and contact that bought before it: what it did until then, and whether it bought within CHURN_DAYS after.

    Purchases are counted over ACTIVITY_WINDOWS and in total. Clicks and deliveries of the last year and
    the days since the first and last purchase follow. All days share one pass over the tables and one
    grouping by contact.
    """
    year = timedelta(days=365)
    # Copies of an event are equal, so a distinct over the needed columns removes them.
    needed = typed_events(events, ("delivered", "click")).where((F.col("event_ts") >= F.lit(min(days) - year)) & (F.col("event_ts") < F.lit(max(days))))
    reached = needed.select("event_id", "contact_id", F.col("event_type").alias("kind"), F.col("event_ts").alias("at")).distinct().drop("event_id")
    facts = purchases.select("contact_id", F.lit("bought").alias("kind"), F.col("purchased_at").alias("at")).unionByName(reached).unionByName(
        contacts.select("contact_id", F.lit("known").alias("kind"), F.lit(None).cast("timestamp").alias("at"))
    )
    at, kind = F.col("at"), F.col("kind")
    since = lambda day, moment: F.log1p((F.unix_micros(F.lit(day)) - F.unix_micros(moment)) / 1_000_000 / 86400)

    def features(day: datetime) -> Column:
        before = at < F.lit(day)
        count = lambda name, window: F.log1p(F.count_if((kind == name) & before & (at >= F.lit(day - window))))
        bought = F.when((kind == "bought") & before, at)
        return F.struct(
            F.lit(day).alias("day"),
            *[count("bought", timedelta(days=n)).alias(f"bought_{n}") for n in ACTIVITY_WINDOWS],
            F.log1p(F.count(bought)).alias("bought"),
            since(day, F.max(bought)).alias("last_days"),
            since(day, F.min(bought)).alias("first_days"),
            (F.count_if((kind == "bought") & ~before & (at < F.lit(day + timedelta(days=CHURN_DAYS)))) == 0).alias("churned"),
            *[count(name, year).alias(name) for name in ("delivered", "click")],
        )

    per_contact = facts.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.count_if(kind == "known").alias("known"), F.array(*[features(day) for day in days]).alias("days")
    )
    return per_contact.where("known > 0").select("contact_id", F.inline("days")).where("bought > 0")


def churn_risk_df(contacts: DataFrame, purchases: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Risk of each customer of ``contacts``, from a logistic regression over earlier customers.

    The model learns from days that lie a full period before ``as_of``, so nothing dated later can reach
    it. Where all earlier customers went the same way, or there are none, everyone gets their smoothed share.
    """
    days = [as_of - timedelta(days=n) for n in (0, *TRAINING_DAYS)]
    seen = checkpoint(churn_features(contacts, purchases, events, days))
    now, past = seen.where(F.col("day") == F.lit(as_of)), seen.where(F.col("day") < F.lit(as_of)).withColumn("label", F.col("churned").cast("double"))
    n, churned = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < churned < n:
        return now.select("contact_id", F.lit((churned + 1) / (n + 2)).alias("churn_risk"), "churned")
    inputs = [c for c in seen.columns if c not in ("contact_id", "day", "churned")]
    vectors = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(past))
    return model.transform(vectors.transform(now)).select("contact_id", vector_to_array("probability")[1].alias("churn_risk"), "churned")


def churn_risk_scores(spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The risk that each customer buys nothing in the 180 days from ``as_of``, and whether that came true."""
    return churn_risk_df(*(read_table(spark, folder, name) for name in ("contacts", "purchases", "campaign_events")), as_of)


# Expected answers in DuckDB SQL over the same tables, used by the tests.

PURCHASE_FEATURES_POINT_IN_TIME_SQL = """
WITH p AS (SELECT purchase_id, contact_id, purchased_at FROM purchases WHERE contact_id IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) event_id, contact_id, lower(trim(event_type)) AS type, event_ts, ingested_at FROM campaign_events),
b AS (
    SELECT p.purchase_id, count(q.purchase_id) AS n, max(q.purchased_at) AS last_at
    FROM p LEFT JOIN p q ON q.contact_id = p.contact_id AND q.purchased_at < p.purchased_at GROUP BY 1
),
c AS (
    SELECT p.purchase_id, count(*) FILTER (WHERE type = 'delivered') AS delivered, count(*) FILTER (WHERE type = 'click') AS clicks
    FROM p JOIN e ON e.contact_id = p.contact_id AND e.ingested_at < p.purchased_at AND e.event_ts < p.purchased_at
         AND e.event_ts >= p.purchased_at - INTERVAL 30 DAY GROUP BY 1
),
s AS (
    SELECT p.purchase_id, arg_max(struct_pack(op := upper(trim(u.op)), segment := lower(trim(u.segment))), u.seq) AS state
    FROM p JOIN contact_updates u ON u.contact_id = p.contact_id AND u.ingested_at < p.purchased_at GROUP BY 1
)
SELECT p.*, CAST(b.n AS BIGINT) AS purchases_before,
       CAST(floor((epoch_us(p.purchased_at) - epoch_us(b.last_at)) / 1000000) AS BIGINT) AS seconds_since_last,
       CAST(coalesce(c.delivered, 0) AS BIGINT) AS delivered_30d, CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks_30d,
       CASE WHEN s.state.op <> 'DELETE' THEN s.state.segment END AS segment
FROM p JOIN b USING (purchase_id) LEFT JOIN c USING (purchase_id) LEFT JOIN s USING (purchase_id)"""

CUSTOMER_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) contact_id, lower(trim(event_type)) AS type, event_ts FROM campaign_events),
a AS (
    SELECT contact_id, 'purchase' AS type, purchased_at AS moment FROM purchases UNION ALL SELECT contact_id, type, event_ts FROM e
)
SELECT contact_id, CAST(count(*) FILTER (WHERE type = 'purchase') AS BIGINT) AS purchases, max(moment) FILTER (WHERE type = 'purchase') AS last_purchase_at,
       CAST(count(*) FILTER (WHERE type = 'delivered') AS BIGINT) AS delivered, CAST(count(*) FILTER (WHERE type = 'click') AS BIGINT) AS clicks,
       max(moment) FILTER (WHERE type = 'click') AS last_click_at
FROM a WHERE contact_id IS NOT NULL GROUP BY 1"""

CAMPAIGN_REVENUE_ATTRIBUTION_SQL = """
WITH p AS (
    SELECT purchase_id, contact_id, purchased_at, coalesce(NULLIF(upper(trim(currency)), ''), 'UNKNOWN') AS currency,
           CASE WHEN regexp_matches(replace(trim(amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
                THEN CAST(replace(trim(amount), ',', '') AS DECIMAL(20, 2)) END AS amount
    FROM purchases
),
c AS (
    SELECT p.purchase_id, arg_max(e.campaign_id, (e.event_ts, e.event_id)) AS campaign_id
    FROM p JOIN campaign_events e ON e.contact_id = p.contact_id AND lower(trim(e.event_type)) = 'click'
         AND e.event_ts <= p.purchased_at AND e.event_ts >= p.purchased_at - INTERVAL 30 DAY
    GROUP BY 1
)
SELECT campaign_id, currency, CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT contact_id) AS BIGINT) AS buyers,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue
FROM p LEFT JOIN c USING (purchase_id) WHERE amount IS NOT NULL GROUP BY 1, 2"""
