"""Column expressions for cleaning raw text and deriving calendar keys.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation
and are evaluated where the data is, never row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

# Terminal colour codes as they appear in captured error output: ESC [ digits/';' m.
COLOUR_CODE = "\u001b\\[[0-9;]*m"

# A number written as text once padding and thousands separators are gone.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters taken off both ends of landed text: space, tab and line breaks.
WHITE_SPACE = " \t\n\v\f\r"


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind around it."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def lower_trim(c: str | Column) -> Column:
    """Trim surrounding spaces and lower-case: the normal form of codes such as event types."""
    return F.lower(F.trim(col(c)))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string turned into null."""
    t = trimmed(c)
    return F.when(t != "", t)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d: str | Column) -> Column:
    """The instant a UTC calendar date starts, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * MICROS_PER_DAY)


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / hour) * hour)


def epoch_ms_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(col(ms) / MILLIS_PER_DAY).cast("int"))


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01; the ordering key of calendar range frames."""
    return F.unix_date(col(d))


def month_number(d: str | Column) -> Column:
    """year * 12 + month, a linear month index."""
    c = col(d)
    return F.year(c) * 12 + F.month(c)


def parse_amount(c: str | Column, scale: int = 2) -> Column:
    """Money written as text (' 1,234.50 ', '-12', 'N/A') to an exact decimal, else null."""
    t = F.regexp_replace(F.trim(col(c)), ",", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal(20,{scale})"))


def parse_day(c: str | Column) -> Column:
    """A date written as 'YYYY-MM-DD' or 'DD/MM/YYYY' (after trimming), else null."""
    t = trimmed(c)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    )


def yes_no(c: str | Column) -> Column:
    """y/yes -> true, n/no -> false (any case, trimmed), anything else null."""
    t = F.lower(trimmed(c))
    return F.when(t.isin("y", "yes"), F.lit(True)).when(t.isin("n", "no"), F.lit(False))


def strip_colour(c: str | Column) -> Column:
    return F.regexp_replace(col(c), COLOUR_CODE, "")


# The root-cause class is the first ASCII word ending in Error or Exception that sits directly
# before a colon; the message is what follows that colon.
_ERROR_HEAD = r"(?s)^.*?(?<![A-Za-z0-9_])([A-Za-z0-9_]*(?:Error|Exception)):(.*)$"


def error_class(text: str | Column) -> Column:
    """Root-cause class named in an error text; ``Error`` if it names none or there is no text."""
    t = col(text)
    found = F.regexp_extract(t, _ERROR_HEAD, 1)
    return F.when(found != "", found).otherwise(F.lit("Error"))


def error_message(text: str | Column) -> Column:
    t = col(text)
    found = F.regexp_extract(t, _ERROR_HEAD, 1)
    return F.when(found != "", strip_ws(F.regexp_extract(t, _ERROR_HEAD, 2))).otherwise(t)
