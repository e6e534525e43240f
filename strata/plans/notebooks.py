"""Jobs over exported notebooks (``notebooks``): decoding, publishing, scrubbing, namespace and
link rewriting, link graphs, prose, search terms, table lineage and error cells.

All text work is done with built-in regular-expression and higher-order array functions on
the executors; pages are decoded where they are read and regrouped only by ``notebook_id``.
Each job takes ``(spark, folder)`` plus documented keyword parameters; the ``*_pages``
functions return rewritten pages ``(notebook_id, html)`` for the packaging and install jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.notebook import CELL_FIELDS, CELL_TYPE, cells_of
from strata.functions.normalize import error_class, error_message, strip_colour
from strata.operators.documents import (
    EXPLODED_COLUMNS,
    as_variant,
    decode_pages,
    explode_cells,
    cell_field,
    rewrite_pages,
    valid_cells,
    with_cell_fields,
)
from strata.session import checkpoint
from strata.sources.catalog import ensure_schema, replace_table
from strata.sources.tables import read_table

MARKDOWN = "%md"
SKIPPED = "Command skipped"


def notebooks_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "notebooks")


def _is_markdown(command: Column) -> Column:
    return command.startswith(MARKDOWN)


# ---------------------------------------------------------------------------------------------
# Decoding


def explode_notebooks(spark: SparkSession, folder: str, schema: str = "strata_notebooks") -> DataFrame:
    """One row per cell of every exported page; undecodable pages kept with a reason and
    also written, with their page, to the quarantine table ``<schema>.notebook_quarantine``."""
    notebooks = notebooks_of(spark, folder)
    write_pages(spark, bad_exports(notebooks), schema, "notebook_quarantine", "Exports that could not be decoded, with the reason.")
    return explode_cells(notebooks).select(*EXPLODED_COLUMNS)


def write_pages(spark: SparkSession, pages: DataFrame, schema: str, table: str, comment: str) -> DataFrame:
    """Write a table of pages (or quarantined exports) into ``schema``; returns it."""
    ensure_schema(spark, schema)
    name = f"{schema}.{table}"
    replace_table(spark, pages, name, comment)
    return spark.table(name)


def bad_exports(notebooks: DataFrame) -> DataFrame:
    """The quarantine table: pages that cannot be decoded, with the reason and the page."""
    pages = decode_pages(notebooks, ("notebook_id", "demo_name", "path", "exported_at", "html"))
    # A one-element explode instead of a filter, so the decoding is not repeated inside a filter.
    bad = F.explode(F.when(F.col("bad_reason").isNotNull(), F.array("bad_reason"))).alias("bad_reason")
    return pages.select("notebook_id", "demo_name", "path", "exported_at", bad, "html")


def notebook_error_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Failing cells with the error class and message; cells skipped after a failure left out."""
    cells = valid_cells(notebooks_of(spark, folder))
    failing = (F.col("state") == "error") | F.col("error_summary").isNotNull() | F.col("error").isNotNull()
    not_skipped = F.col("error_summary").isNull() | (F.col("error_summary") != SKIPPED)
    text = strip_colour(F.coalesce("error_summary", "error"))
    return cells.filter(failing & not_skipped).select(
        "notebook_id", "cell_index", "demo_name",
        error_class(text).alias("error_class"), error_message(text).alias("error_message"),
    )


# ---------------------------------------------------------------------------------------------
# Publishing rules


RESULT_NOTE = '{"type": "note", "data": "Results removed before publishing."}'


@dataclass(frozen=True)
class PublishingRules:
    """Cells holding the drop marker (any case) go; the hide marker (any case) hides the code; ``%run`` cells
    hide their result; results that mention the workspace become a note. ``extra_cells`` (commands) stand
    after the first kept cell. Kept cells are renumbered from 0."""

    drop_marker: str = "@drop-cell"
    hide_marker: str = "@hide-code"
    workspace_prefix: str = "https://ws-"
    extra_cells: Sequence[str] = ()

    def kept(self, cells: Column) -> Column:
        """The cells of a page's array that stay, with the extra ones."""
        kept = F.filter(cells, lambda c: ~F.lower(F.coalesce(_command(c), F.lit(""))).contains(self.drop_marker.lower()))
        if not self.extra_cells:
            return kept
        extras = F.array(*[F.create_map(F.lit("command"), as_variant(F.lit(text))) for text in self.extra_cells])
        return F.concat(F.slice(kept, 1, 1), extras, F.slice(kept, F.lit(2), F.greatest(F.size(kept), F.lit(1))))

    def flags(self, cell: Column) -> dict[str, Column]:
        """Whether a kept cell's code and result are hidden, and whether its results are replaced."""
        command = F.coalesce(_command(cell), F.lit(""))
        marked = F.lower(command).contains(self.hide_marker.lower())
        return {
            "hide_code": marked | F.coalesce(cell_field(cell, "hideCommandCode", "boolean"), F.lit(False)),
            "hide_result": F.when(command.rlike(r"^\s*%run"), F.lit(True)).otherwise(cell_field(cell, "hideCommandResult", "boolean")),
            "results_replaced": F.coalesce(F.to_json(cell["results"]).contains(self.workspace_prefix), F.lit(False)),
        }

    def publish(self, cells: Column) -> Column:
        """A page's array of cell maps after all rules."""
        def one(cell: Column, index: Column) -> Column:
            flags = self.flags(cell)
            out = with_cell_fields(cell, {
                "hideCommandCode": as_variant(flags["hide_code"]), "hideCommandResult": as_variant(flags["hide_result"]),
                "position": as_variant(index.cast("double")),
            })
            return F.when(flags["results_replaced"], with_cell_fields(out, {"results": F.parse_json(F.lit(RESULT_NOTE))})).otherwise(out)

        return F.transform(self.kept(cells), one)


def _command(cell: Column) -> Column:
    return cell_field(cell, "command", "string")


def _set_command(cell: Column, text: Column) -> Column:
    return with_cell_fields(cell, {"command": as_variant(text)})


def publish_cells(notebooks: DataFrame, **rules) -> DataFrame:
    """The cells of :func:`published_pages` as rows: command, hide flags and whether results were replaced."""
    rule = PublishingRules(**rules)
    pages = decode_pages(notebooks, ("notebook_id",))
    cells = F.when(F.col("doc").isNotNull(), rule.kept(F.coalesce(cells_of(F.col("doc")), F.array().cast(CELL_TYPE))))
    kept = pages.select("notebook_id", F.posexplode(cells).alias("cell_index", "cell"))
    flags = [flag.alias(name) for name, flag in rule.flags(F.col("cell")).items()]
    return kept.select("notebook_id", F.col("cell_index").cast("int").alias("cell_index"), _command(F.col("cell")).alias("command"), *flags)


def publish_notebooks(
    spark: SparkSession, folder: str, schema: str = "strata_notebooks", environment_floor: int = 2, **rules
) -> DataFrame:
    """Kept cells after the publishing rules, renumbered, with their hide and result flags.

    ``rules`` are the fields of :class:`PublishingRules`. The rebuilt pages are written to
    ``<schema>.published_notebooks``.
    """
    notebooks = notebooks_of(spark, folder)
    write_pages(spark, published_pages(notebooks, environment_floor, **rules), schema, "published_notebooks", "Pages after the publishing rules.")
    return publish_cells(notebooks, **rules)


def published_pages(notebooks: DataFrame, environment_floor: int = 2, **rules) -> DataFrame:
    """Rebuilt pages (notebook_id, html) after the publishing rules, environment raised."""
    return rewrite_pages(notebooks, PublishingRules(**rules).publish, environment_floor)


def published_page_cells(notebooks: DataFrame, environment_floor: int = 2, **rules) -> DataFrame:
    """What a reader of the published pages finds: the pages are rebuilt, then decoded again, one row per cell."""
    cell, client = F.col("cell"), F.try_variant_get("doc", "$.environmentMetadata.client", "string")
    pages = decode_pages(published_pages(notebooks, environment_floor, **rules), ("notebook_id",))
    cells = pages.select("notebook_id", client.alias("client"), F.posexplode(cells_of(F.col("doc"))).alias("cell_index", "cell"))
    fields = [cell_field(cell, key, kind).alias(name) for key, (name, kind) in CELL_FIELDS.items()]
    return cells.select(
        "notebook_id", F.col("cell_index").cast("int").alias("cell_index"), *fields, cell_field(cell, "guid", "string").alias("guid"),
        F.try_variant_get(cell["customTag"], "$.k", "string").alias("tag"),
        (cell["results"].isNotNull() & ~F.is_variant_null(cell["results"])).alias("has_results"), "client",
    )


def notebook_publish_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of all notebooks' published pages, guides included, with two cells added to each page."""
    columns = ["notebook_id", "html"]
    both = notebooks_of(spark, folder).select(columns).unionByName(read_table(spark, folder, "guide_notebooks").select(columns))
    return published_page_cells(both, extra_cells=("%md Extra one", "%md Extra two")).select(
        "notebook_id", "cell_index", "position", "command", "state", "error_summary", "error", "guid", "tag", "hide_code", "hide_result",
        "has_results", "client",
    )


# ---------------------------------------------------------------------------------------------
# Scrubbing

# What scrubbing removes, in the order it is applied.
PIXEL = r'(?i)<img\b(?=[^>]*\swidth="1")(?=[^>]*\sheight="1")[^>]*>'
SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
STAMP = r"BUILD-STAMP-[0-9A-Fa-f]{8}"


def scrub_cells(notebooks: DataFrame) -> DataFrame:
    """Cells of decodable notebooks with tracking pixels, scripts and build stamps removed.

    Rows of notebooks without cells are kept (with null cell columns) so they still count.
    """
    return scrub_rules(explode_cells(notebooks, ("notebook_id",), "decodable"))


def scrub_text(text: Column) -> Column:
    """Text without tracking pixels, scripts and build stamps (removed in that order)."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, PIXEL, ""), SCRIPT, ""), STAMP, "")


def scrub_array(cells: Column) -> Column:
    """A page's cell maps with their commands scrubbed."""
    return F.transform(cells, lambda c: _set_command(c, scrub_text(_command(c))))


def scrub_rules(cells: DataFrame) -> DataFrame:
    """Remove and count pixels, scripts and stamps in ``command``; other columns kept."""
    text = F.col("command")
    no_pixels = F.regexp_replace(text, PIXEL, "")
    no_scripts = F.regexp_replace(no_pixels, SCRIPT, "")
    return cells.select(
        *[c for c in cells.columns if c != "command"],
        F.coalesce(F.regexp_count(text, F.lit(PIXEL)), F.lit(0)).alias("pixels"),
        F.coalesce(F.regexp_count(no_pixels, F.lit(SCRIPT)), F.lit(0)).alias("scripts"),
        F.coalesce(F.regexp_count(no_scripts, F.lit(STAMP)), F.lit(0)).alias("stamps"),
        scrub_text(text).alias("command"),
    )


def scrub_notebooks(spark: SparkSession, folder: str, schema: str = "strata_notebooks") -> DataFrame:
    """Per decodable notebook: pixels, scripts and stamps removed, and cells changed.

    The cleaned pages are written to ``<schema>.scrubbed_notebooks``.
    """
    notebooks = notebooks_of(spark, folder)
    write_pages(spark, scrubbed_pages(notebooks), schema, "scrubbed_notebooks", "Pages without pixels, scripts and stamps.")
    cells = scrub_cells(notebooks)
    hits = F.col("pixels") + F.col("scripts") + F.col("stamps")
    return cells.groupBy("notebook_id").agg(
        F.sum("pixels").cast("long").alias("pixels"),
        F.sum("scripts").cast("long").alias("scripts"),
        F.sum("stamps").cast("long").alias("stamps"),
        F.count_if(hits > 0).alias("changed_cells"),
    )


def scrubbed_pages(notebooks: DataFrame) -> DataFrame:
    """Rebuilt pages (notebook_id, html) with the scrubbed commands."""
    return rewrite_pages(notebooks, scrub_array)


# ---------------------------------------------------------------------------------------------
# Namespace retargeting

# Catalog names notebooks are written against at build time and by default.
SOURCE_CATALOGS = ("build__ci", "main")
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def source_schema(demo_name: Column) -> Column:
    """The build-time schema of a demo: 'demo_' + first 18 characters, '-' turned into '_'."""
    return F.concat(F.lit("demo_"), F.replace(F.substring(demo_name, 1, 18), F.lit("-"), F.lit("_")))


def whole_name(names: Column) -> Column:
    return F.concat(F.lit(f"(?<!{WORD_CHARACTER})(?:"), names, F.lit(f")(?!{WORD_CHARACTER})"))


def retarget_cells(
    notebooks: DataFrame,
    target_catalog: str = "demo_cat",
    target_schema: str = "demo_sch",
    source_catalogs: Sequence[str] = SOURCE_CATALOGS,
) -> DataFrame:
    """Cells with whole-identifier catalog and schema names replaced by the install target."""
    return retarget_rules(valid_cells(notebooks, ("notebook_id", "demo_name")), target_catalog, target_schema, source_catalogs)


def retarget_rules(
    cells: DataFrame,
    target_catalog: str = "demo_cat",
    target_schema: str = "demo_sch",
    source_catalogs: Sequence[str] = SOURCE_CATALOGS,
) -> DataFrame:
    """Rewrite ``command`` of cells (with ``demo_name``); adds ``replacements``."""
    rewritten = retarget_text(F.col("command"), F.col("demo_name"), target_catalog, target_schema, source_catalogs)
    return cells.select(
        *[c for c in cells.columns if c != "command"],
        rewritten.alias("command"),
        F.coalesce(F.regexp_count(F.col("command"), _source_names(F.col("demo_name"), source_catalogs)), F.lit(0)).cast("int").alias("replacements"),
    )


def _source_names(demo_name: Column, source_catalogs: Sequence[str]) -> Column:
    """Pattern of the whole names that stand for a demo's place at build time."""
    quoted = [F.concat(F.lit(r"\Q"), name, F.lit(r"\E")) for name in [*map(F.lit, source_catalogs), source_schema(demo_name)]]
    return whole_name(F.concat_ws("|", *quoted))


def replace_matches(text: Column, pattern: Column, replacements: Column) -> Column:
    """Text with its matches of ``pattern`` replaced one by one; what is put in is never looked at again."""
    pieces = F.zip_with(F.split(text, pattern), replacements, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    return F.array_join(pieces, "")


def retarget_text(
    text: Column, demo_name: Column, target_catalog: str, target_schema: str, source_catalogs: Sequence[str] = SOURCE_CATALOGS
) -> Column:
    """Text with whole-identifier source catalog and schema names replaced by the target."""
    names = _source_names(demo_name, source_catalogs)
    target = lambda name: F.when(name == source_schema(demo_name), F.lit(target_schema)).otherwise(F.lit(target_catalog))
    return replace_matches(text, names, F.transform(F.regexp_extract_all(text, names, F.lit(0)), target))


def retargeted_pages(
    notebooks: DataFrame, target_catalog: str = "demo_cat", target_schema: str = "demo_sch",
    source_catalogs: Sequence[str] = SOURCE_CATALOGS,
) -> DataFrame:
    """Rebuilt pages (notebook_id, html) with every cell retargeted."""
    def rewrite(cells: Column) -> Column:
        return F.transform(
            cells,
            lambda c: _set_command(c, retarget_text(_command(c), F.col("demo_name"), target_catalog, target_schema, source_catalogs)),
        )

    return rewrite_pages(notebooks, rewrite, keep=("notebook_id", "demo_name")).select("notebook_id", "html")


def retarget_namespaces(
    spark: SparkSession, folder: str, target_catalog: str = "demo_cat", target_schema: str = "demo_sch", schema: str = "strata_notebooks"
) -> DataFrame:
    """Every cell with its rewritten command and the number of replacements.

    The rebuilt pages are written to ``<schema>.retargeted_notebooks``.
    """
    notebooks = notebooks_of(spark, folder)
    cells = retarget_cells(notebooks, target_catalog, target_schema)
    write_pages(spark, retargeted_pages(notebooks, target_catalog, target_schema), schema, "retargeted_notebooks",
                f"Pages retargeted to {target_catalog}.{target_schema}.")
    return cells.select("notebook_id", "cell_index", "command", "replacements")


# ---------------------------------------------------------------------------------------------
# Resource links

TAGGED_LINK = r'data-res-kind="([^"]*)"\s*data-res-id="([^"]*)"'


def tagged_links(notebooks: DataFrame) -> DataFrame:
    """One row per tagged link occurrence (kind, logical_id) in order within its cell."""
    return links_in(valid_cells(notebooks, ("notebook_id", "demo_name")))


def links_in(cells: DataFrame) -> DataFrame:
    """Tagged link occurrences of cells with notebook_id, demo_name, cell_index, command."""
    pairs = F.arrays_zip(
        F.regexp_extract_all(F.col("command"), F.lit(TAGGED_LINK), 1).alias("kind"),
        F.regexp_extract_all(F.col("command"), F.lit(TAGGED_LINK), 2).alias("logical_id"),
    )
    found = cells.select("notebook_id", "demo_name", "cell_index", F.posexplode(pairs).alias("occurrence", "link"))
    return found.select(
        "notebook_id", "demo_name", "cell_index", F.col("occurrence").cast("int").alias("occurrence"),
        F.col("link.kind").alias("kind"), F.col("link.logical_id").alias("logical_id"),
    )


def resolve_links(links: DataFrame, resources: DataFrame) -> DataFrame:
    """Links with the installed id of their (demo, kind, logical id); the smallest id wins."""
    installed = resources.groupBy("demo_name", "kind", "logical_id").agg(F.min("installed_id").alias("installed_id"))
    joined = links.join(installed, ["demo_name", "kind", "logical_id"], "left")
    installed_id = F.when(F.col("logical_id") != "", F.col("installed_id"))
    return joined.select(
        "notebook_id", "cell_index", "occurrence", "kind", "logical_id",
        installed_id.alias("installed_id"), installed_id.isNotNull().alias("resolved"),
    )


def rebind_links(spark: SparkSession, folder: str, schema: str = "strata_notebooks") -> DataFrame:
    """Every tagged resource link with the installed id it points at, or unresolved.

    The pages with resolved links rewritten are written to ``<schema>.rebound_notebooks``.
    """
    notebooks = notebooks_of(spark, folder)
    resources = read_table(spark, folder, "resources")
    write_pages(spark, rebound_pages(notebooks, resources), schema,
                "rebound_notebooks", "Pages whose tagged links carry installed ids.")
    return resolve_links(tagged_links(notebooks), resources)


_KEY_SEPARATOR = "\u0001"


def link_lookup(resources: DataFrame) -> DataFrame:
    """One row per demo: a map from kind and logical id to the smallest installed id."""
    best = resources.filter(F.col("logical_id") != "").groupBy("demo_name", "kind", "logical_id").agg(
        F.min("installed_id").alias("installed_id")
    )
    entry = F.struct(F.concat_ws(_KEY_SEPARATOR, "kind", "logical_id"), F.col("installed_id"))
    return best.groupBy("demo_name").agg(F.map_from_entries(F.collect_list(entry)).alias("_links"))


def with_link_lookup(notebooks: DataFrame, resources: DataFrame) -> DataFrame:
    """Pages with their demo's lookup map (``_links``)."""
    return notebooks.join(link_lookup(resources), "demo_name", "left")


def rebind_text(text: Column, links: Column) -> Column:
    """Text whose tagged links with a match in ``links`` carry the installed id.

    The text is cut at its links and each link is rewritten once, so an installed id that is also
    another link's logical id stays as it is.
    """
    found = F.arrays_zip(*[
        F.regexp_extract_all(text, F.lit(TAGGED_LINK), group).alias(name)
        for group, name in enumerate(("whole", "kind", "logical_id"))
    ])

    def rewritten(link: Column) -> Column:
        installed = F.try_element_at(links, F.concat_ws(_KEY_SEPARATOR, link["kind"], link["logical_id"]))
        before_id = F.substr(link["whole"], F.lit(1), F.length(link["whole"]) - F.length(link["logical_id"]) - 1)
        return F.coalesce(F.concat(before_id, installed, F.lit('"')), link["whole"])

    return replace_matches(text, F.lit(TAGGED_LINK), F.transform(found, rewritten))


def rebound_pages(notebooks: DataFrame, resources: DataFrame) -> DataFrame:
    """Rebuilt pages (notebook_id, html) whose resolved tagged links carry installed ids."""
    def rewrite(cells: Column) -> Column:
        return F.transform(cells, lambda c: _set_command(c, rebind_text(_command(c), F.col("_links"))))

    pages = with_link_lookup(notebooks, resources)
    return rewrite_pages(pages, rewrite, keep=("notebook_id", "_links")).select("notebook_id", "html")


def rebind_cells(notebooks: DataFrame, resources: DataFrame) -> DataFrame:
    """Cells whose resolved tagged links carry the installed id; unmatched links untouched."""
    return rebind_rules(valid_cells(notebooks, ("notebook_id", "demo_name")), resources)


def rebind_rules(cells: DataFrame, resources: DataFrame) -> DataFrame:
    """Rewrite ``command`` of cells (with ``demo_name``) so resolved links carry installed ids."""
    resolved = resolve_links(links_in(cells), resources).filter("resolved")
    entry = F.struct(F.concat_ws(_KEY_SEPARATOR, "kind", "logical_id"), F.col("installed_id"))
    per_cell = resolved.groupBy("notebook_id", "cell_index").agg(F.map_from_entries(F.collect_set(entry)).alias("_links"))
    cells = cells.join(per_cell, ["notebook_id", "cell_index"], "left")
    command = rebind_text(F.col("command"), F.col("_links"))
    return cells.select(*[c for c in cells.columns if c not in ("command", "_links")], command.alias("command"))


# ---------------------------------------------------------------------------------------------
# Links between notebooks

HREF = r'href="([^"]*)"'


def folder_of(path: Column) -> Column:
    """A path up to (not including) its last '/'; empty for a top-level name."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def resolve_path(folder: Column, relative: Column) -> Column:
    """Resolve ``relative`` against ``folder``: '/' starts at the root, '..' drops a segment,
    '.' and empty segments are skipped. Segments are joined with '/'."""
    base = F.when(relative.startswith("/"), F.array().cast("array<string>")).otherwise(
        F.filter(F.split(folder, "/"), lambda s: s != "")
    )

    def step(acc: Column, seg: Column) -> Column:
        return (
            F.when((seg == "") | (seg == "."), acc)
            .when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    return F.array_join(F.aggregate(F.split(relative, "/"), base, step), "/")


def link_rows(notebooks: DataFrame) -> DataFrame:
    """Every href in markdown cells with its kind and, for internal links, the target path."""
    cells = valid_cells(notebooks, ("notebook_id", "path"))
    md = cells.filter(_is_markdown(F.col("command")))
    found = md.select(
        "notebook_id", "path", "cell_index",
        F.posexplode(F.regexp_extract_all(F.col("command"), F.lit(HREF), 1)).alias("occurrence", "href"),
    )
    href = F.col("href")
    kind = (
        F.when(href.contains("$"), F.lit("internal"))
        .when(href.startswith("#"), F.lit("anchor"))
        .when(href.startswith("http"), F.lit("external"))
        .otherwise(F.lit("demoted"))
    )
    after_dollar = F.substr(href, F.instr(href, "$") + 1)
    target = F.when(kind == "internal", resolve_path(folder_of(F.col("path")), after_dollar))
    return found.select(
        "notebook_id", "cell_index", F.col("occurrence").cast("int").alias("occurrence"), "href",
        kind.alias("kind"), target.alias("target"),
    )


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown links, classified, internal ones resolved and flagged when dangling."""
    notebooks = notebooks_of(spark, folder)
    links = link_rows(notebooks)
    paths = notebooks.select(F.col("path").alias("_path")).distinct().withColumn("_exists", F.lit(True))
    # Links without a target match no path; a key of their own keeps them from meeting in one task.
    nowhere = F.concat(F.lit("\u0000"), F.xxhash64("notebook_id", "cell_index", "occurrence").cast("string"))
    joined = links.join(paths, F.coalesce("target", nowhere) == F.col("_path"), "left")
    dangling = F.when(F.col("kind") == "internal", F.col("_exists").isNull())
    return joined.select("notebook_id", "cell_index", "occurrence", "href", "kind", "target", dangling.alias("dangling"))


def notebook_edges(notebooks: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges: internal links to every notebook at the target path."""
    links = link_rows(notebooks).filter(F.col("kind") == "internal")
    ids = notebooks.select(F.col("path").alias("target"), F.col("notebook_id").alias("dst"))
    return links.join(ids, "target").select(F.col("notebook_id").alias("src"), "dst").distinct()


def reachability(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Shortest hop counts of all (src, reachable) pairs of a directed graph.

    Breadth-first: each round joins the newest frontier with the edges and keeps pairs not
    seen before; it stops when a round adds nothing. Each round's new pairs are checkpointed to
    the shared folder, which cuts the growing lineage and survives executor loss.
    """
    edges = checkpoint(edges.select("src", "dst").distinct())
    reach = checkpoint(edges.select("src", "dst", F.lit(1).alias("hops")))
    frontier = reach
    hops = 1
    while frontier.limit(1).count() > 0 and (max_rounds is None or hops < max_rounds):
        hops += 1
        step = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(edges.select(F.col("src").alias("mid"), "dst"), "mid")
            .select("src", "dst")
            .distinct()
        )
        frontier = checkpoint(step.join(reach, ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops)))
        reach = reach.unionByName(frontier)
    return reach


def notebook_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """All notebooks reachable from each notebook through internal links, with shortest hops."""
    reach = reachability(notebook_edges(notebooks_of(spark, folder)))
    return reach.select(
        F.col("src").alias("notebook_id"), F.col("dst").alias("reachable_id"), F.col("hops").cast("int").alias("hops")
    )


# ---------------------------------------------------------------------------------------------
# Text for search


def _markdown_body(command: Column) -> Column:
    """A markdown command without its '%md' prefix and one newline after it."""
    return F.regexp_replace(command, r"^%md\n?", "")


def _heading(line: Column) -> Column:
    hashes = F.regexp_extract(line, r"^(#{1,5}) ", 1)
    n = F.length(hashes).cast("string")
    rest = F.substr(line, F.length(hashes) + 2)
    return F.when(hashes != "", F.concat(F.lit("<h"), n, F.lit(">"), rest, F.lit("</h"), n, F.lit(">"))).otherwise(line)


def markdown_html(command: Column) -> Column:
    """A markdown command as HTML lines, headings marked."""
    return F.array_join(F.transform(F.split(_markdown_body(command), "\n"), _heading), "<br>")


def extract_prose(spark: SparkSession, folder: str) -> DataFrame:
    """Each decodable notebook's markdown text, headings marked, lines and cells joined by <br>."""
    cells = explode_cells(notebooks_of(spark, folder), ("notebook_id",), "decodable")
    is_md = F.coalesce(_is_markdown(F.col("command")), F.lit(False))
    text = cells.select("notebook_id", "cell_index", F.when(is_md, markdown_html(F.col("command"))).alias("text"))
    out = text.groupBy("notebook_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("cell_index", "text")))).alias("_md")
    )
    return out.select(
        "notebook_id",
        F.array_join(F.transform("_md", lambda c: c["text"]), "<br>").alias("prose"),
        F.size("_md").cast("int").alias("markdown_cells"),
    )


TERM = r"[\p{L}\p{N}]+"


def notebook_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of markdown text with the notebooks holding them and their total occurrences.

    Terms are counted per (term, notebook) first -- combined map-side -- so a very common
    term ships one row per notebook and task, not one per occurrence.
    """
    cells = valid_cells(notebooks_of(spark, folder), ("notebook_id",)).filter(_is_markdown(F.col("command")))
    text = F.regexp_replace(F.regexp_replace(F.col("command"), r"^%md", ""), r"<[^>]*>", "")
    terms = cells.select("notebook_id", F.explode(F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), 1)).alias("term"))
    per_notebook = terms.groupBy("term", "notebook_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_notebook.groupBy("term").agg(
        F.count(F.lit(1)).alias("notebooks"), F.sum("_n").cast("long").alias("occurrences")
    )


# ---------------------------------------------------------------------------------------------
# Table lineage

_PART = r"[\p{L}\p{N}_]+"
TABLE_REFERENCE = rf"(?<![\p{{L}}\p{{N}}_./])({_PART}\.{_PART}\.{_PART})(?![\p{{L}}\p{{N}}_.])"


def table_reference_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Three-part table names referenced by each notebook's code cells, with counts."""
    cells = valid_cells(notebooks_of(spark, folder), ("notebook_id",))
    code = cells.filter(~_is_markdown(F.col("command")))
    refs = code.select(
        "notebook_id", "cell_index", F.explode(F.regexp_extract_all(F.col("command"), F.lit(TABLE_REFERENCE), 1)).alias("ref")
    )
    parts = F.split(F.col("ref"), r"\.")
    named = refs.select("notebook_id", "cell_index", parts[0].alias("catalog"), parts[1].alias("schema"), parts[2].alias("table_name"))
    return named.groupBy("notebook_id", "catalog", "schema", "table_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("cell_index").alias("cells")
    )
