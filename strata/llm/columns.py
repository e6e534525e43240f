"""Column expressions shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_TERM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; texts without other letters take the quicker built-in."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def terms(text: Column) -> Column:
    """The terms of a text in order (none for null)."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_TERM), "")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a document's id and text: the same in every run, also for repeated or null ids."""
    return F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.coalesce(F.col(text_column), F.lit("")))
