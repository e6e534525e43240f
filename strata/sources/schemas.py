"""Explicit schemas of the estate's raw tables, for streams and text files (no inference)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"long": LongType(), "int": IntegerType(), "string": StringType(), "timestamp": TimestampType()}


def _schema(*fields: tuple[str, str | object]) -> StructType:
    return StructType([StructField(n, _TYPES[t] if isinstance(t, str) else t, True) for n, t in fields])


CAMPAIGN_EVENTS = _schema(
    ("event_id", "long"), ("campaign_id", "long"), ("contact_id", "long"), ("event_type", "string"),
    ("event_ts", "timestamp"), ("ingested_at", "timestamp"), ("device", "string"), ("link_url", "string"),
)
CONTACTS = _schema(
    ("contact_id", "long"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("country", "string"), ("signup_date", "string"), ("opt_in", "string"),
)
PURCHASES = _schema(
    ("purchase_id", "long"), ("contact_id", "long"), ("amount", "string"), ("currency", "string"),
    ("purchased_at", "timestamp"), ("channel", "string"),
)
CONTACT_UPDATES = _schema(
    ("contact_id", "long"), ("seq", "long"), ("op", "string"), ("email", "string"), ("country", "string"),
    ("segment", "string"), ("changed_at", "timestamp"), ("ingested_at", "timestamp"),
)
FIX_ATTEMPT = _schema(
    ("attempt", "int"), ("description", "string"), ("branch", "string"),
    ("files_changed", ArrayType(StringType(), True)), ("result", "string"),
)
STATUS_EVENTS = _schema(
    ("event_id", "long"), ("demo_name", "string"), ("commit_id", "string"), ("branch", "string"), ("status", "string"),
    ("event_ts", "timestamp"), ("job_id", "long"), ("run_id", "long"), ("error_summary", "string"),
    ("fix_attempt", FIX_ATTEMPT), ("received_at", "timestamp"),
)
USAGE_EVENTS = _schema(
    ("event_ts", "timestamp"), ("category", "string"), ("org_id", "string"), ("notebook", "string"),
    ("demo_name", "string"), ("event", "string"), ("path", "string"), ("user_hash", "string"), ("version", "int"),
)
