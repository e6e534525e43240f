"""Column expressions for exported notebook pages.

An exported page carries its notebook in a script line ``window.nbPayload = '...'``: the JSON
notebook, percent-encoded, then base64-encoded. Everything here is a built-in Spark expression
(string functions, ``try_to_binary``, ``try_url_decode``, ``try_parse_json`` and the variant
accessors), so decoding runs inside whole-stage code generation on the executors, one page
per row, with no Python worker.

The JSON notebook is kept as a ``VARIANT``; each cell is read as a ``map<string, variant>``,
so fields the code does not know about survive a decode, modify and encode round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_MARKER = "window.nbPayload = '"

# Standard base64 alphabet with at most two '=' of padding at the end.
_BASE64_SHAPE = r"^[A-Za-z0-9+/]*={0,2}$"

# Reasons an export cannot be decoded.
NO_PAYLOAD = "no_payload"
BAD_BASE64 = "bad_base64"
BAD_JSON = "bad_json"

# The cell fields read into columns: JSON key -> (column name, Spark type).
CELL_FIELDS = {
    "position": ("position", "double"),
    "command": ("command", "string"),
    "state": ("state", "string"),
    "errorSummary": ("error_summary", "string"),
    "error": ("error", "string"),
    "hideCommandCode": ("hide_code", "boolean"),
    "hideCommandResult": ("hide_result", "boolean"),
}

CELL_TYPE = "array<map<string,variant>>"


def payload_bounds(html: Column) -> tuple[Column, Column]:
    """1-based start of the payload text and its length; null when the page has no marker."""
    found = F.instr(html, PAYLOAD_MARKER)
    start = found + F.lit(len(PAYLOAD_MARKER))
    after = F.substr(html, start)
    length = F.length(F.substring_index(after, "'", 1))
    return F.when(found > 0, start), F.when(found > 0, length)


def payload_of(html: Column) -> Column:
    """Text between the first payload marker and the next quote; null without a marker."""
    start, length = payload_bounds(html)
    return F.substr(html, start, length)


def decode_payload(payload: Column) -> tuple[Column, Column]:
    """(notebook VARIANT, bad reason) of a payload.

    Base64 must be well formed with padding (``try_to_binary`` alone accepts missing padding),
    the bytes must be UTF-8, then percent-decoding keeps '+' as '+' (it is escaped before the
    form-decoder runs) and the text must parse as JSON.
    """
    well_formed = (F.length(payload) % 4 == 0) & payload.rlike(_BASE64_SHAPE)
    raw = F.when(well_formed, F.try_to_binary(payload, F.lit("base64")))
    text = F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string"))
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    doc = F.try_parse_json(decoded)
    reason = (
        F.when(payload.isNull(), F.lit(NO_PAYLOAD))
        .when(text.isNull(), F.lit(BAD_BASE64))
        .when(doc.isNull(), F.lit(BAD_JSON))
    )
    return doc, reason


def cells_of(doc: Column) -> Column:
    """The notebook's ``commands`` as an array of cell maps (null if absent)."""
    return F.try_variant_get(doc, "$.commands", CELL_TYPE)


def cell_field(cell: Column, key: str, spark_type: str) -> Column:
    """One field of a cell map; a missing key or JSON null gives null."""
    return F.try_variant_get(cell[key], "$", spark_type)


def encode_payload(notebook_json: Column) -> Column:
    """Inverse of :func:`decode_payload`: percent-encode (spaces as %20), then base64 on one line."""
    escaped = F.replace(F.url_encode(notebook_json), F.lit("+"), F.lit("%20"))
    return F.regexp_replace(F.base64(F.encode(escaped, "UTF-8")), r"[\r\n]", "")
