"""Contact and customer jobs: silver contacts, duplicates, key audits, change capture,
quality checks, revenue and the gold customer table.

Each job takes ``(spark, folder)`` plus documented keyword parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.normalize import lower_trim, parse_amount, parse_day, upper_trim, utc_date, utc_month, yes_no
from strata.operators.metrics import count_where, ratio
from strata.operators.modeling import (
    ForeignKey,
    PrimaryKey,
    Rule,
    apply_changes,
    assign_keys,
    audit_keys,
    clean_table,
    scd2_history,
    secure_view,
    rule_failure_counts,
    split_expectations,
    tag_expectations,
)
from strata.sources.catalog import ensure_schema, replace_table
from strata.sources.loads import gated_load
from strata.sources.tables import read_table

CONTACT_COLUMNS = ["contact_id", "first_name", "last_name", "email", "country", "signup_date", "opt_in"]
GOLD_CUSTOMER_COLUMNS = [
    "id", "first_name", "last_name", "email", "signup_date", "last_activity_date", "customer_segment", "lifetime_value",
]
CHANGE_VALUES = ["email", "country", "segment", "changed_at"]
# Width of the sequence ranges a contact's history is walked in; a contact with a very long
# history is spread over one task per range.
SEQ_CHUNK = 2**36


def clean_contacts_df(contacts: DataFrame) -> DataFrame:
    """Silver contacts: trimmed text (empty -> null), lower-case e-mail, upper-case country,
    parsed signup date and opt-in flag; rows without an e-mail are dropped."""
    out = clean_table(
        contacts.select(*CONTACT_COLUMNS),
        derived={
            "email": F.lower("email"),
            "country": F.upper("country"),
            "signup_date": parse_day("signup_date"),
            "opt_in": yes_no("opt_in"),
        },
        required=["email"],
    )
    return out.select(*CONTACT_COLUMNS)


def clean_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The silver contact table."""
    return clean_contacts_df(read_table(spark, folder, "contacts"))


def duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Mailboxes (normalised e-mail) shared by two or more contacts, with their ids.

    One aggregation per mailbox: the shuffle carries each contact's id once, the same volume a
    count alone would, and only shared mailboxes are kept after it.
    """
    contacts = read_table(spark, folder, "contacts").select("contact_id", lower_trim("email").alias("email"))
    contacts = contacts.filter(F.col("email").isNotNull() & (F.col("email") != ""))
    grouped = contacts.groupBy("email").agg(
        F.count(F.lit(1)).alias("contacts"), F.sort_array(F.collect_list("contact_id")).alias("contact_ids")
    )
    return grouped.filter(F.col("contacts") >= 2).select("email", "contacts", "contact_ids")


def purchase_currency() -> Column:
    """A purchase's currency in upper case; UNKNOWN if it has none."""
    return F.coalesce(F.when(upper_trim("currency") != "", upper_trim("currency")), F.lit("UNKNOWN"))


def purchase_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per currency from raw amount text, with purchases, refunds and unparsed rows."""
    purchases = read_table(spark, folder, "purchases")
    amount = parse_amount("amount")
    rows = purchases.select(utc_month("purchased_at").alias("month"), purchase_currency().alias("currency"), amount.alias("amount"))
    return rows.groupBy("month", "currency").agg(
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        F.count("amount").alias("purchases"),
        count_where(F.col("amount") < 0).alias("refunds"),
        count_where(F.col("amount").isNull()).alias("unparsed"),
    )


def refund_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales channel (trimmed, lower-cased) and month: parsed purchases, refunds among them,
    the refund rate, the refunded amount (positive) and the refunded share of gross sales."""
    purchases = read_table(spark, folder, "purchases")
    amount = parse_amount("amount")
    rows = purchases.select(
        F.lower(F.trim("channel")).alias("channel"), utc_month("purchased_at").alias("month"), amount.alias("amount")
    ).filter(F.col("amount").isNotNull())
    refund = F.col("amount") < 0
    out = rows.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("purchases"),
        count_where(refund).alias("refunds"),
        F.coalesce(F.sum(F.when(refund, -F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("refunded_amount"),
        F.coalesce(F.sum(F.when(~refund, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("gross_sales"),
    )
    return out.select(
        "channel", "month", "purchases", "refunds", ratio("refunds", "purchases").alias("refund_rate"),
        "refunded_amount", "gross_sales", ratio("refunded_amount", "gross_sales").alias("refunded_share"),
    )


def gold_customers_df(silver_contacts: DataFrame, purchases: DataFrame, events: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """One row per silver contact with last activity, USD lifetime value and a segment.

    Activity (purchases, opens and clicks on or before ``as_of``) is reduced to first and last
    day per contact before it meets the contact table, so the join carries one row per
    contact from each side.
    """
    as_of_date = F.to_date(F.lit(as_of))
    bought = purchases.select("contact_id", utc_date("purchased_at").alias("day"))
    engaged = events.filter(lower_trim("event_type").isin("open", "click")).select("contact_id", utc_date("event_ts").alias("day"))
    activity = (
        bought.unionByName(engaged)
        .filter(F.col("contact_id").isNotNull() & (F.col("day") <= as_of_date))
        .groupBy("contact_id")
        .agg(F.min("day").alias("first_activity"), F.max("day").alias("last_activity_date"))
    )
    usd = purchases.filter(upper_trim("currency") == "USD").select("contact_id", parse_amount("amount").alias("amount"))
    value = usd.filter(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.sum("amount").alias("_ltv"))
    joined = silver_contacts.join(activity, "contact_id", "left").join(value, "contact_id", "left")
    idle = F.datediff(as_of_date, F.col("last_activity_date"))
    segment = (
        F.when(F.col("last_activity_date").isNull() | (idle > 365), F.lit("Churned"))
        .when(idle > 180, F.lit("At-Risk"))
        .when(F.datediff(as_of_date, F.col("first_activity")) <= 90, F.lit("New"))
        .otherwise(F.lit("Loyal"))
    )
    return joined.select(
        F.col("contact_id").alias("id"),
        "first_name",
        "last_name",
        "email",
        "signup_date",
        "last_activity_date",
        segment.alias("customer_segment"),
        F.coalesce(F.col("_ltv").cast("double"), F.lit(0.0)).alias("lifetime_value"),
    )


def gold_customers(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    """The gold customer table as of ``as_of``."""
    return gold_customers_df(
        clean_contacts(spark, folder),
        read_table(spark, folder, "purchases"),
        read_table(spark, folder, "campaign_events"),
        as_of,
    )


def segment_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").alias("lifetime_value"),
        (F.sum("lifetime_value") / F.count(F.lit(1))).alias("avg_lifetime_value"),
    )


def customer_segment_summary(spark: SparkSession, folder: str, as_of: str = "2026-01-01") -> DataFrame:
    """Customers and total and average lifetime value per segment of the gold table."""
    return segment_summary(gold_customers(spark, folder, as_of))


# The constraints the estate declares.
PRIMARY_KEYS = [
    PrimaryKey("contacts", "contact_id"),
    PrimaryKey("purchases", "purchase_id"),
    PrimaryKey("campaign_events", "event_id"),
    PrimaryKey("job_runs", "run_id"),
    PrimaryKey("notebooks", "notebook_id"),
]
FOREIGN_KEYS = [
    ForeignKey("purchases", "contact_id", "contacts", "contact_id"),
    ForeignKey("campaign_events", "contact_id", "contacts", "contact_id"),
    ForeignKey("task_runs", "run_id", "job_runs", "run_id"),
    ForeignKey("task_runs", "notebook_id", "notebooks", "notebook_id"),
]


def audit_estate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null keys, duplicate keys and orphan references for the declared keys."""
    names = {c.table for c in PRIMARY_KEYS} | {c.table for c in FOREIGN_KEYS} | {c.parent for c in FOREIGN_KEYS}
    tables = {name: read_table(spark, folder, name) for name in names}
    return audit_keys(tables, PRIMARY_KEYS, FOREIGN_KEYS)


def normalised_changes(updates: DataFrame) -> DataFrame:
    """The contact change feed with ``op`` trimmed and upper-cased and exact repeats removed
    (rows equal in (contact_id, seq) are copies)."""
    return updates.withColumn("op", upper_trim("op")).dropDuplicates(["contact_id", "seq"])


def apply_contact_changes_df(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    base = contacts.select("contact_id", "email", "country", F.lit(None).cast("string").alias("segment"),
                           F.lit(None).cast("timestamp").alias("changed_at"))
    current = apply_changes(base, normalised_changes(updates), ["contact_id"], "seq", "op", CHANGE_VALUES)
    return current.select("contact_id", "email", "country", "segment", "seq", "changed_at")


def apply_contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per contact after the change feed is applied on top of the contacts table."""
    return apply_contact_changes_df(read_table(spark, folder, "contacts"), read_table(spark, folder, "contact_updates"))


def contact_history_df(updates: DataFrame) -> DataFrame:
    hist = scd2_history(
        normalised_changes(updates), ["contact_id"], "seq", "op", ["email", "country", "segment"], "changed_at",
        chunk_size=SEQ_CHUNK,
    )
    return hist.select("contact_id", "email", "country", "segment", "valid_from", "valid_to", "is_current")


def contact_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each contact's e-mail, country and segment."""
    return contact_history_df(read_table(spark, folder, "contact_updates"))


def contact_rules() -> list[Rule]:
    email = F.trim(F.col("email"))
    return [
        Rule("has_email", email != "", "quarantine"),
        Rule("email_shape", email.rlike("^[^@]+@[^@]+$"), "quarantine"),
        Rule("signup_parses", parse_day("signup_date").isNotNull(), "warn"),
        Rule("known_opt_in", yes_no("opt_in").isNotNull(), "warn"),
    ]


def write_expectation_tables(spark: SparkSession, tagged: DataFrame, rules: list[Rule], schema: str, prefix: str) -> DataFrame:
    """Write ``<prefix>_valid``, ``<prefix>_quarantine`` (with failed rules) and
    ``<prefix>_rule_failures`` into ``schema``; return valid and quarantined rows read back."""
    valid, quarantined = split_expectations(tagged)
    names = {kind: f"{schema}.{prefix}_{kind}" for kind in ("valid", "quarantine", "rule_failures")}
    replace_table(spark, valid, names["valid"], "Rows that passed every quarantining rule.")
    replace_table(spark, quarantined, names["quarantine"], "Rows that failed a quarantining rule, with the rules they failed.")
    counts = rule_failure_counts(spark.table(names["valid"]).unionByName(spark.table(names["quarantine"])), rules)
    replace_table(spark, counts, names["rule_failures"], "Failures per rule.")
    return spark.table(names["valid"]).unionByName(spark.table(names["quarantine"]))


def contact_quality_checks(spark: SparkSession, folder: str, schema: str = "strata_quality") -> DataFrame:
    """Raw contacts tagged with failed quality rules and whether they are quarantined; the
    valid, quarantine and per-rule failure tables are written to ``schema``."""
    ensure_schema(spark, schema)
    tagged = tag_expectations(read_table(spark, folder, "contacts"), contact_rules())
    written = write_expectation_tables(spark, tagged, contact_rules(), schema, "contacts")
    return written.select("contact_id", "failed_rules", "quarantined")


def contact_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per contact quality rule (zero included), in rule order, with the rule's action."""
    rules = contact_rules()
    return rule_failure_counts(tag_expectations(read_table(spark, folder, "contacts"), rules), rules)


def event_rules() -> list[Rule]:
    t = lower_trim("event_type")
    late = F.unix_micros("ingested_at") - F.unix_micros("event_ts") <= 86_400_000_000
    return [
        Rule("valid_type", t.isin("sent", "delivered", "open", "click", "optout", "spam"), "quarantine"),
        Rule("has_contact", F.col("contact_id").isNotNull(), "quarantine"),
        Rule("click_has_url", (t != "click") | F.col("link_url").isNotNull(), "warn"),
        Rule("on_time", late, "warn"),
    ]


def check_event_expectations(spark: SparkSession, folder: str, schema: str = "strata_quality") -> DataFrame:
    """Every campaign event (repeats included) with its failed rules and quarantine flag; the
    valid, quarantine and per-rule failure tables are written to ``schema``."""
    ensure_schema(spark, schema)
    tagged = tag_expectations(read_table(spark, folder, "campaign_events"), event_rules())
    written = write_expectation_tables(spark, tagged, event_rules(), schema, "campaign_events")
    return written.select("event_id", "failed_rules", "quarantined")


def purchase_rules() -> list[Rule]:
    """``known_contact`` is a column that says whether the contact exists (or none is named)."""
    return [
        Rule("has_currency", F.trim("currency") != "", "warn"),
        Rule("amount_parses", parse_amount("amount").isNotNull(), "quarantine"),
        Rule("known_contact", F.col("known_contact"), "fail"),
    ]


def gated_purchases(spark: SparkSession, purchases: DataFrame, contacts: DataFrame, schema: str = "strata_gated") -> DataFrame:
    """Load purchases into ``<schema>.purchases``, one UTC day at a time; returns the log of all days.

    A day that names an unknown contact is not loaded at all. Purchases whose amount can't be read are
    quarantined, missing currencies are only counted.
    """
    known = contacts.select("contact_id").where(F.col("contact_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = purchases.join(known, "contact_id", "left").withColumn("known_contact", F.col("contact_id").isNull() | F.col("_known").isNotNull())
    tagged = tag_expectations(rows.withColumn("day", utc_date("purchased_at")), purchase_rules()).drop("_known", "known_contact")
    ensure_schema(spark, schema)
    log = gated_load(spark, tagged, purchase_rules(), "day", f"{schema}.purchases")
    return log.select(
        "day", "status", "input_rows", "loaded_rows", "quarantined_rows",
        F.col("has_currency").alias("no_currency"), F.col("known_contact").alias("unknown_contact"),
    )


def gated_purchase_load(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """The gated load of all purchases of a folder, by default into a new schema."""
    schema = schema or f"strata_gated_{uuid.uuid4().hex[:12]}"
    return gated_purchases(spark, read_table(spark, folder, "purchases"), read_table(spark, folder, "contacts"), schema)


def secure_contacts(contacts: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Contacts of the countries granted to ``principal``, e-mail replaced by a SHA-256 pseudonym."""
    email = lower_trim("email")
    masked = F.when(email.isNotNull() & (email != ""), F.sha2(email, 256))
    shown = secure_view(contacts, grants, principal, upper_trim("country"), "country", {"email_hash": masked})
    return shown.select("contact_id", "first_name", "last_name", "country", "email_hash")


def natural_keys(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Normalised e-mails (trimmed, lower-cased, non-empty) of contacts and the change feed."""
    emails = contacts.select(lower_trim("email").alias("natural_key")).unionByName(
        updates.select(lower_trim("email").alias("natural_key"))
    )
    return emails.filter(F.col("natural_key").isNotNull() & (F.col("natural_key") != ""))


def assign_contact_keys_df(existing: DataFrame, contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Surrogate ids for every normalised e-mail of contacts and the change feed.

    ``existing`` is the key table issued so far (natural_key, surrogate_id); its ids never
    change, and new keys continue after its highest id in ascending byte order of the key.
    """
    return assign_keys(existing, natural_keys(contacts, updates)).select("natural_key", "surrogate_id", "is_new")


# Expected answers in DuckDB SQL over the same tables, used by the tests.

CLEAN_CONTACTS_SQL = """
WITH t AS (
    SELECT contact_id,
           NULLIF(trim(first_name), '') AS first_name, NULLIF(trim(last_name), '') AS last_name,
           lower(NULLIF(trim(email), '')) AS email, upper(NULLIF(trim(country), '')) AS country,
           trim(signup_date) AS sd, lower(trim(opt_in)) AS oi
    FROM contacts
)
SELECT contact_id, first_name, last_name, email, country,
       CASE WHEN regexp_matches(sd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(sd, '%Y-%m-%d')::DATE
            WHEN regexp_matches(sd, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(sd, '%d/%m/%Y')::DATE END AS signup_date,
       CASE WHEN oi IN ('y', 'yes') THEN TRUE WHEN oi IN ('n', 'no') THEN FALSE END AS opt_in
FROM t WHERE email IS NOT NULL"""

DUPLICATE_CONTACTS_SQL = """
SELECT lower(trim(email)) AS email, CAST(count(*) AS BIGINT) AS contacts, list_sort(list(contact_id)) AS contact_ids
FROM contacts WHERE email IS NOT NULL AND trim(email) <> ''
GROUP BY 1 HAVING count(*) >= 2"""

PURCHASE_REVENUE_MONTHLY_SQL = """
WITH p AS (
    SELECT CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month,
           coalesce(NULLIF(upper(trim(currency)), ''), 'UNKNOWN') AS currency,
           CASE WHEN regexp_matches(replace(trim(amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
                THEN CAST(replace(trim(amount), ',', '') AS DECIMAL(20, 2)) END AS amount
    FROM purchases
)
SELECT month, currency, CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue, CAST(count(amount) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS unparsed
FROM p GROUP BY 1, 2"""

REFUND_RATE_BY_CHANNEL_SQL = """
WITH p AS (
    SELECT lower(trim(channel)) AS channel, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month,
           CASE WHEN regexp_matches(replace(trim(amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
                THEN CAST(replace(trim(amount), ',', '') AS DECIMAL(20, 2)) END AS amount
    FROM purchases
)
SELECT channel, month, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds,
       count(*) FILTER (WHERE amount < 0) / count(*) AS refund_rate,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(20, 2)) AS refunded_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount >= 0), 0) AS DECIMAL(20, 2)) AS gross_sales,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(amount) FILTER (WHERE amount >= 0), 0) AS DOUBLE), 0) AS refunded_share
FROM p WHERE amount IS NOT NULL GROUP BY 1, 2"""

GOLD_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_CONTACTS_SQL}),
act AS (
    SELECT contact_id, CAST(timezone('UTC', purchased_at) AS DATE) AS day FROM purchases
    UNION ALL
    SELECT contact_id, CAST(timezone('UTC', event_ts) AS DATE) FROM campaign_events
    WHERE lower(trim(event_type)) IN ('open', 'click')
),
a AS (SELECT contact_id, min(day) AS first_day, max(day) AS last_day FROM act
      WHERE contact_id IS NOT NULL AND day <= DATE '2026-01-01' GROUP BY 1),
v AS (SELECT contact_id, sum(CAST(replace(trim(amount), ',', '') AS DECIMAL(20, 2))) AS ltv FROM purchases
      WHERE upper(trim(currency)) = 'USD' AND regexp_matches(replace(trim(amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
      GROUP BY 1)
SELECT c.contact_id AS id, first_name, last_name, email, signup_date, a.last_day AS last_activity_date,
       CASE WHEN a.last_day IS NULL OR DATE '2026-01-01' - a.last_day > 365 THEN 'Churned'
            WHEN DATE '2026-01-01' - a.last_day > 180 THEN 'At-Risk'
            WHEN DATE '2026-01-01' - a.first_day <= 90 THEN 'New' ELSE 'Loyal' END AS customer_segment,
       coalesce(CAST(v.ltv AS DOUBLE), 0.0) AS lifetime_value
FROM c LEFT JOIN a ON a.contact_id = c.contact_id LEFT JOIN v ON v.contact_id = c.contact_id"""

CUSTOMER_SEGMENT_SUMMARY_SQL = f"""
WITH g AS ({GOLD_CUSTOMERS_SQL})
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customers, sum(lifetime_value) AS lifetime_value,
       sum(lifetime_value) / count(*) AS avg_lifetime_value
FROM g GROUP BY 1"""

_PK_SQL = """
SELECT '{t}.{c}' AS constraint_name, 'primary_key' AS kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
         AS duplicate_keys,
       CAST(0 AS BIGINT) AS orphans
FROM {t}"""

_FK_SQL = """
SELECT '{t}.{c}' AS constraint_name, 'foreign_key' AS kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_keys, CAST(0 AS BIGINT) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT)
         AS orphans
FROM {t}"""

AUDIT_KEYS_SQL = " UNION ALL ".join(
    [_PK_SQL.format(t=k.table, c=k.column) for k in PRIMARY_KEYS]
    + [_FK_SQL.format(t=k.table, c=k.column, p=k.parent, pc=k.parent_column) for k in FOREIGN_KEYS]
)

_CHANGES_SQL = """
ch AS (SELECT DISTINCT ON (contact_id, seq) * REPLACE (upper(trim(op)) AS op) FROM contact_updates)"""

APPLY_CONTACT_CHANGES_SQL = f"""
WITH {_CHANGES_SQL},
w AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY seq DESC) = 1),
ids AS (SELECT contact_id FROM contacts UNION SELECT contact_id FROM ch)
SELECT ids.contact_id,
       CASE WHEN w.contact_id IS NULL THEN c.email ELSE w.email END AS email,
       CASE WHEN w.contact_id IS NULL THEN c.country ELSE w.country END AS country,
       w.segment, w.seq, w.changed_at
FROM ids LEFT JOIN w ON w.contact_id = ids.contact_id LEFT JOIN contacts c ON c.contact_id = ids.contact_id
WHERE w.op IS NULL OR w.op <> 'DELETE'"""

CONTACT_SCD2_HISTORY_SQL = f"""
WITH {_CHANGES_SQL},
m AS (
    SELECT *, lag(op) OVER w AS pop,
           (lag(email) OVER w IS NOT DISTINCT FROM email AND lag(country) OVER w IS NOT DISTINCT FROM country
            AND lag(segment) OVER w IS NOT DISTINCT FROM segment) AS same
    FROM ch WINDOW w AS (PARTITION BY contact_id ORDER BY seq)
),
e AS (
    SELECT *, (op <> 'DELETE' AND (pop IS NULL OR pop = 'DELETE' OR NOT same)) AS opens,
              (op = 'DELETE' AND pop IS NOT NULL AND pop <> 'DELETE') AS closes
    FROM m
),
f AS (SELECT *, lead(changed_at) OVER (PARTITION BY contact_id ORDER BY seq) AS valid_to FROM e WHERE opens OR closes)
SELECT contact_id, email, country, segment, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM f WHERE opens"""

CONTACT_QUALITY_CHECKS_SQL = """
WITH r AS (
    SELECT contact_id,
      coalesce(trim(email) <> '', FALSE) AS has_email,
      coalesce(regexp_matches(trim(email), '^[^@]+@[^@]+$'), FALSE) AS email_shape,
      coalesce(CASE WHEN regexp_matches(trim(signup_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_strptime(trim(signup_date), '%Y-%m-%d') IS NOT NULL
                    WHEN regexp_matches(trim(signup_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                    THEN try_strptime(trim(signup_date), '%d/%m/%Y') IS NOT NULL ELSE FALSE END, FALSE) AS signup_parses,
      coalesce(lower(trim(opt_in)) IN ('y', 'yes', 'n', 'no'), FALSE) AS known_opt_in
    FROM contacts
)
SELECT contact_id,
       list_filter(['has_email', 'email_shape', 'signup_parses', 'known_opt_in'],
                   lambda x, i: NOT [has_email, email_shape, signup_parses, known_opt_in][i]) AS failed_rules,
       NOT (has_email AND email_shape) AS quarantined
FROM r"""

CONTACT_RULE_FAILURES_SQL = f"""
WITH t AS ({CONTACT_QUALITY_CHECKS_SQL}),
r AS (SELECT * FROM (VALUES (0, 'has_email', 'quarantine'), (1, 'email_shape', 'quarantine'),
                            (2, 'signup_parses', 'warn'), (3, 'known_opt_in', 'warn')) v(rule_order, rule, action))
SELECT r.rule_order, r.rule, r.action,
       CAST((SELECT count(*) FROM t WHERE list_contains(t.failed_rules, r.rule)) AS BIGINT) AS failures
FROM r"""

CHECK_EVENT_EXPECTATIONS_SQL = """
WITH r AS (
    SELECT event_id,
      coalesce(lower(trim(event_type)) IN ('sent', 'delivered', 'open', 'click', 'optout', 'spam'), FALSE) AS valid_type,
      contact_id IS NOT NULL AS has_contact,
      coalesce(lower(trim(event_type)) <> 'click' OR link_url IS NOT NULL, FALSE) AS click_has_url,
      coalesce(epoch_us(ingested_at) - epoch_us(event_ts) <= 86400000000, FALSE) AS on_time
    FROM campaign_events
)
SELECT event_id,
       list_filter(['valid_type', 'has_contact', 'click_has_url', 'on_time'],
                   lambda x, i: NOT [valid_type, has_contact, click_has_url, on_time][i]) AS failed_rules,
       NOT (valid_type AND has_contact) AS quarantined
FROM r"""


GATED_PURCHASE_LOAD_SQL = """
WITH p AS (
    SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS day,
           coalesce(regexp_matches(replace(trim(amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$'), FALSE) AS parses,
           coalesce(trim(currency) <> '', FALSE) AS has_currency,
           contact_id IS NULL OR contact_id IN (SELECT contact_id FROM contacts) AS known
    FROM purchases
)
SELECT day, CASE WHEN bool_and(known) THEN 'loaded' ELSE 'aborted' END AS status, CAST(count(*) AS BIGINT) AS input_rows,
       CAST(CASE WHEN bool_and(known) THEN count(*) FILTER (WHERE parses) ELSE 0 END AS BIGINT) AS loaded_rows,
       CAST(CASE WHEN bool_and(known) THEN count(*) FILTER (WHERE NOT parses) ELSE 0 END AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT has_currency) AS BIGINT) AS no_currency,
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS unknown_contact
FROM p GROUP BY 1"""
