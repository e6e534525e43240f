"""Customer tables built from several sources: the sales star schema and one customer per person.

Each job takes ``(spark, folder)`` plus documented keyword parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.normalize import lower_trim, parse_amount, trimmed
from strata.operators.asof import as_of_join
from strata.operators.components import connected_components
from strata.operators.modeling import ForeignKey, PrimaryKey, audit_keys, number_rows, scd2_history
from strata.plans.contacts import SEQ_CHUNK, normalised_changes, purchase_currency
from strata.plans.layers import run_stages
from strata.session import checkpoint
from strata.sources.catalog import ensure_schema, replace_table
from strata.sources.tables import read_table

# ---------------------------------------------------------------------------------------------
# Sales star schema

UNKNOWN_CUSTOMER = 0
BEFORE_ALL_TIME = "0001-01-01 00:00:00"
BEFORE_ALL_CHANGES = -(2**63)

CUSTOMER_COMMENTS = {
    "customer_key": "Number of this version of a customer; 0 is the unknown customer.",
    "contact_id": "Contact the version belongs to.",
    "email": "E-mail address in this version.",
    "country": "Country in this version.",
    "segment": "Segment in this version.",
    "valid_from": "When the version began.",
    "valid_to": "When the next version or a deletion ended it; null while it is open.",
    "is_current": "Whether the version is open.",
}
PURCHASE_COMMENTS = {
    "purchase_id": "Purchase identifier.",
    "customer_key": "Version of the customer at the time of the purchase.",
    "country": "Country of the customer at that time.",
    "segment": "Segment of the customer at that time.",
    "purchased_at": "When the purchase was made (UTC).",
    "channel": "Sales channel as received.",
    "currency": "Currency in upper case; UNKNOWN if none was given.",
    "amount": "Amount, negative for refunds; null if it could not be read.",
}


def customer_dimension(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """All versions of all customers, numbered from 1 by contact and sequence, and the unknown customer.

    A row of ``contacts`` is its contact's first version, from before all time. The same tables always
    give the same keys.
    """
    first = contacts.select(
        "contact_id", F.lit(BEFORE_ALL_CHANGES).cast("long").alias("seq"), F.lit("UPSERT").alias("op"), "email", "country",
        F.lit(None).cast("string").alias("segment"), F.lit(BEFORE_ALL_TIME).cast("timestamp").alias("changed_at"),
    )
    changes = first.unionByName(normalised_changes(updates).select(first.columns))
    versions = scd2_history(changes, ["contact_id"], "seq", "op", ["email", "country", "segment"], "changed_at", chunk_size=SEQ_CHUNK, keep=["seq"])
    ordered = versions.withColumn("_order", F.struct("contact_id", "seq")).withColumn("_all", F.lit(0))
    numbered = number_rows(ordered, "_all", "_order", "number").withColumn("customer_key", (F.col("number") + 1).cast("long"))
    unknown = contacts.sparkSession.range(1).select(F.lit(UNKNOWN_CUSTOMER).cast("long").alias("customer_key"), F.lit(True).alias("is_current"))
    return numbered.select(*CUSTOMER_COMMENTS).unionByName(unknown, allowMissingColumns=True)


def purchase_facts(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases with the key, country and segment of their customer's version at that time.

    Purchases without a contact, of an unknown one or of one deleted by then belong to the unknown customer.
    """
    version = F.struct("customer_key", "valid_to", "country", "segment")
    begun = customers.where(F.col("customer_key") != UNKNOWN_CUSTOMER).select("contact_id", F.col("valid_from").alias("purchased_at"), version.alias("version"))
    found = as_of_join(purchases, begun, "contact_id", "purchased_at", {"version": "max"})
    valid = F.col("version.valid_to").isNull() | (F.col("purchased_at") < F.col("version.valid_to"))
    at_purchase = lambda name: F.when(valid, F.col("version")[name])
    return found.select(
        "purchase_id", F.coalesce(at_purchase("customer_key"), F.lit(UNKNOWN_CUSTOMER).cast("long")).alias("customer_key"),
        at_purchase("country").alias("country"), at_purchase("segment").alias("segment"),
        "purchased_at", "channel", purchase_currency().alias("currency"), parse_amount("amount").alias("amount"),
    )


def sales_star_schema(spark: SparkSession, folder: str, schema: str = "strata_sales") -> DataFrame:
    """Write ``<schema>.dim_customer`` and ``<schema>.fact_purchase`` with their key audit; returns the facts.

    Fails if a customer key is missing or repeated, or a purchase points at no customer.
    """
    ensure_schema(spark, schema)
    dimension, facts, audit = (f"{schema}.{name}" for name in ("dim_customer", "fact_purchase", "key_audit"))

    def check(s: SparkSession) -> None:
        tables = {"dim_customer": s.table(dimension), "fact_purchase": s.table(facts)}
        keys = [PrimaryKey("dim_customer", "customer_key")], [ForeignKey("fact_purchase", "customer_key", "dim_customer", "customer_key")]
        replace_table(s, audit_keys(tables, *keys), audit, "Key audit of the sales tables.")
        broken = s.table(audit).where("null_keys > 0 OR duplicate_keys > 0 OR orphans > 0").collect()
        if broken:
            raise ValueError(f"broken keys in {schema}: {broken}")

    read = lambda name: read_table(spark, folder, name)
    run_stages(spark, [
        [lambda s: replace_table(s, customer_dimension(read("contacts"), read("contact_updates")), dimension, "Customers and their history.", CUSTOMER_COMMENTS)],
        [lambda s: replace_table(s, purchase_facts(read("purchases"), s.table(dimension)), facts, "Purchases by customer version.", PURCHASE_COMMENTS)],
        [check],
    ])
    return spark.table(facts)


# ---------------------------------------------------------------------------------------------
# One customer per person


def customer_360_df(contacts: DataFrame, updates: DataFrame, purchases: DataFrame, events: DataFrame) -> DataFrame:
    """One row per person: all contacts that ever shared a mailbox, directly or through others.

    Each table is reduced to a row per contact before it meets the others.
    """
    email = F.lower(trimmed("email")).alias("email")
    mailboxes = checkpoint(contacts.select("contact_id", email).unionByName(updates.select("contact_id", email)).where("contact_id IS NOT NULL AND email != ''").distinct())
    least = mailboxes.groupBy("email").agg(F.min("contact_id").alias("other"))
    persons = connected_components(mailboxes.join(least, "email"), "contact_id", "other")

    usd = F.when(purchase_currency() == "USD", parse_amount("amount"))
    no_amount, unlisted = F.lit(None).cast("decimal(20,2)"), F.lit(False)
    facts = [
        contacts.select("contact_id", F.lit(0).alias("n"), no_amount.alias("usd"), unlisted.alias("listed")),
        updates.select("contact_id", F.lit(0), no_amount, unlisted),
        purchases.select("contact_id", F.lit(1), usd, unlisted),
        events.select("contact_id", F.lit(0), no_amount, F.coalesce(lower_trim("event_type").isin("optout", "spam"), unlisted)),
    ]
    rows = reduce(DataFrame.union, facts).where("contact_id IS NOT NULL")
    per_contact = rows.groupBy("contact_id").agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"), F.bool_or("listed").alias("listed"))

    person = F.coalesce("component", "contact_id").alias("person_id")
    own = persons.withColumnRenamed("node", "contact_id")
    people = per_contact.join(own, "contact_id", "left").groupBy(person).agg(
        F.sort_array(F.collect_list("contact_id")).alias("contact_ids"), F.sum("n").alias("purchases"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(20,2)").alias("spend_usd"), F.bool_or("listed").alias("suppressed"),
    )
    emails = mailboxes.join(own, "contact_id", "left").groupBy(person).agg(F.sort_array(F.collect_set("email")).alias("emails"))
    return people.join(emails, "person_id", "left").select(
        "person_id", "contact_ids", F.coalesce("emails", F.array().cast("array<string>")).alias("emails"), "purchases", "spend_usd", "suppressed"
    )


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts merged into persons, with all their purchases, spend and opt-outs."""
    return customer_360_df(*(read_table(spark, folder, name) for name in ("contacts", "contact_updates", "purchases", "campaign_events")))


# Expected answers in DuckDB SQL over the same tables, used by the tests.

SALES_STAR_SCHEMA_SQL = """
WITH ch AS (
    SELECT DISTINCT ON (contact_id, seq) contact_id, seq, upper(trim(op)) AS op, email, country, segment, changed_at FROM contact_updates
    UNION ALL SELECT contact_id, NULL, 'UPSERT', email, country, NULL, TIMESTAMPTZ '0001-01-01 00:00Z' FROM contacts
),
m AS (
    SELECT *, lag(op) OVER w AS before, lag(email) OVER w IS NOT DISTINCT FROM email AND lag(country) OVER w IS NOT DISTINCT FROM country
              AND lag(segment) OVER w IS NOT DISTINCT FROM segment AS same
    FROM ch WINDOW w AS (PARTITION BY contact_id ORDER BY seq NULLS FIRST)
),
e AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY contact_id ORDER BY seq NULLS FIRST) AS valid_to FROM m
    WHERE CASE WHEN op = 'DELETE' THEN before <> 'DELETE' ELSE before IS NULL OR before = 'DELETE' OR NOT same END
),
v AS (SELECT *, row_number() OVER (ORDER BY contact_id, seq NULLS FIRST) AS customer_key FROM e WHERE op <> 'DELETE'),
k AS (
    SELECT p.purchase_id, max(customer_key) AS customer_key FROM purchases p JOIN v ON v.contact_id = p.contact_id
         AND v.changed_at <= p.purchased_at AND (v.valid_to IS NULL OR p.purchased_at < v.valid_to) GROUP BY 1
)
SELECT p.purchase_id, CAST(coalesce(k.customer_key, 0) AS BIGINT) AS customer_key, v.country, v.segment, p.purchased_at, p.channel,
       coalesce(NULLIF(upper(trim(p.currency)), ''), 'UNKNOWN') AS currency,
       CASE WHEN regexp_matches(replace(trim(p.amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
            THEN CAST(replace(trim(p.amount), ',', '') AS DECIMAL(20, 2)) END AS amount
FROM purchases p LEFT JOIN k USING (purchase_id) LEFT JOIN v ON v.customer_key = k.customer_key"""
