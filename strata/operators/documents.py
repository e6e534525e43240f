"""Exported notebook documents as tables: one row per cell, and pages rewritten in place.

``explode_cells`` turns each exported page into one row per cell (``posexplode`` of the decoded
``commands`` array); pages that cannot be decoded stay as one row with a reason, so nothing is
silently lost. ``rewrite_pages`` goes the other way without leaving the page: the page's array
of cell maps is rewritten with higher-order functions and encoded back into the same page, in
one projection, so rewriting never shuffles or regroups cells.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.notebook import (
    CELL_FIELDS,
    CELL_TYPE,
    cell_field,
    cells_of,
    decode_payload,
    encode_payload,
    payload_bounds,
    payload_of,
)

EXPLODED_COLUMNS = [
    "notebook_id", "cell_index", "position", "command", "state", "error_summary", "error",
    "hide_code", "hide_result", "bad_reason",
]


def decode_pages(notebooks: DataFrame, keep: Sequence[str] = ("notebook_id", "demo_name", "path")) -> DataFrame:
    """Pages with their decoded notebook (``doc``) and ``bad_reason`` (null when decodable)."""
    doc, reason = decode_payload(payload_of(F.col("html")))
    return notebooks.select(*keep, doc.alias("doc"), reason.alias("bad_reason"))


def explode_cells(
    notebooks: DataFrame, keep: Sequence[str] = ("notebook_id", "demo_name", "path"), which: str = "all"
) -> DataFrame:
    """One row per cell with its fields, the raw cell map (``cell``) and ``bad_reason``.

    ``which`` is ``"all"`` (undecodable pages and notebooks without cells give one row with
    null cell columns), ``"decodable"`` (the same without undecodable pages) or ``"valid"``
    (cells of decodable notebooks only). The last two need no filter on the reason: a page
    that does not decode has no cell array, so it yields no row. A filter on the reason would
    be pushed below the decoding and parse every page a second time.
    """
    pages = decode_pages(notebooks, keep)
    cells = cells_of(F.col("doc"))
    if which == "all":
        exploded = F.posexplode_outer(cells)
    elif which == "decodable":
        no_cells = F.array(F.lit(None).cast(CELL_TYPE.removeprefix("array<").removesuffix(">")))
        exploded = F.posexplode(F.when(F.col("doc").isNotNull(), F.when(F.size(cells) > 0, cells).otherwise(no_cells)))
    elif which == "valid":
        exploded = F.posexplode(cells)
    else:
        raise ValueError(f"unknown cell selection {which!r}")
    rows = pages.select(*keep, "bad_reason", exploded.alias("cell_index", "cell"))
    index = F.when(F.col("cell").isNotNull(), F.col("cell_index")).cast("int")
    fields = [cell_field(F.col("cell"), key, kind).alias(name) for key, (name, kind) in CELL_FIELDS.items()]
    return rows.select(*keep, index.alias("cell_index"), *fields, "cell", "bad_reason")


def valid_cells(notebooks: DataFrame, keep: Sequence[str] = ("notebook_id", "demo_name", "path")) -> DataFrame:
    """Cells of decodable notebooks only (notebooks without cells give no rows)."""
    return explode_cells(notebooks, keep, "valid")


def as_variant(value: Column) -> Column:
    """A string, number or boolean column as a VARIANT value."""
    return value.cast("variant")


def with_cell_fields(cell: Column, updates: Mapping[str, Column]) -> Column:
    """The cell map with ``updates`` (JSON key -> VARIANT column) set; other keys kept."""
    keys = list(updates)
    kept = F.map_filter(cell, lambda k, _v: ~k.isin(*keys))
    added = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*updates.values()))
    return F.map_concat(kept, added)


def raise_environment(top: Column, floor: int, key: str = "client") -> Column:
    """The ``environmentMetadata`` of a notebook map with its version raised to ``floor``
    (never lowered); a notebook without a version gets the floor."""
    env = F.coalesce(F.try_variant_get(top["environmentMetadata"], "$", "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    current = F.try_variant_get(env[key], "$", "int")
    raised = F.when(current.isNull() | (current < floor), as_variant(F.lit(str(floor)))).otherwise(env[key])
    return with_cell_fields(env, {key: raised})


def _rebuilt_notebook(top: Column, commands: Column, environment_floor: int | None) -> Column:
    """The notebook map ``top`` with new ``commands`` (and the environment version raised)."""
    updates = {"commands": F.parse_json(F.to_json(commands))}
    if environment_floor is not None:
        updates["environmentMetadata"] = F.parse_json(F.to_json(raise_environment(top, environment_floor)))
    return with_cell_fields(top, updates)


def rewrite_pages(
    notebooks: DataFrame,
    rewrite: Callable[[Column], Column],
    environment_floor: int | None = None,
    keep: Sequence[str] = ("notebook_id",),
) -> DataFrame:
    """Pages (``keep`` columns, html) whose cell array is replaced by ``rewrite(cells)``.

    ``rewrite`` maps the page's array of cell maps to a new array with higher-order functions
    (``filter``, ``transform``); it may use the ``keep`` columns. Each page is decoded,
    rewritten and encoded in one projection: no cell is exploded, shuffled or regrouped.
    Undecodable pages are left out.
    """
    decoded = decode_pages(notebooks, tuple(dict.fromkeys([*keep, "html"])))
    # A one-element explode instead of a filter on the decoded value, so the decoding is not
    # repeated inside a pushed-down filter.
    pages = decoded.select(*keep, "html", F.explode(F.when(F.col("doc").isNotNull(), F.array("doc"))).alias("doc"))
    top = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
    cells = F.coalesce(cells_of(F.col("doc")), F.array().cast(CELL_TYPE))
    rebuilt = _rebuilt_notebook(top, rewrite(cells), environment_floor)
    start, length = payload_bounds(F.col("html"))
    html = F.concat(
        F.substr(F.col("html"), F.lit(1), start - 1), encode_payload(F.to_json(rebuilt)), F.substr(F.col("html"), start + length)
    )
    return pages.select(*keep, html.alias("html"))


def decoded_commands(pages: DataFrame) -> DataFrame:
    """(notebook_id, cell_index, command) of rebuilt pages, for checking a rebuild."""
    cells = explode_cells(pages, ("notebook_id",))
    return cells.filter(F.col("cell").isNotNull()).select("notebook_id", "cell_index", "command")
