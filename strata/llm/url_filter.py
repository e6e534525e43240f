"""URL filters: host and path rules, and for all other URLs a tree of path templates per host.

* A rule (verdict, host, path) fits its host and all subdomains if the path starts with the rule's;
  the longest fitting rule wins and also labels the URL for the tree.
* Digits become ``#``. A path segment that fewer than ``least_share`` of the URLs below its parent
  have is variable and becomes ``*``; what remains is the URL's template.
* Sibling templates whose share of blocked URLs doesn't differ significantly from their siblings'
  are merged with them.
* A template is blocked if its smoothed share of blocked labels exceeds one half. Few labels are
  smoothed towards the same template on all hosts, and that towards all labels.

Null URLs and those without ``://`` have an empty host and path. Every row gets its own verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import lower_ascii
from strata.llm.storage import stored

Rule = tuple[str, str, str]


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))) for r in longest])


def path_templates(shapes: DataFrame, least_share: float) -> DataFrame:
    """Template of every (host, shape): ``shapes`` has host, shape, n and label counts."""
    parts = shapes.select("host", "shape", "n", F.split("shape", "/").alias("parts"))
    prefix = lambda k: F.array_join(F.slice("parts", 1, k), "/")
    steps = parts.select("host", "shape", "n", "parts", F.posexplode("parts").alias("at", "part")).select(
        "host", "shape", "n", "at", "part", prefix(F.col("at") + 1).alias("node"), F.when(F.col("at") > 0, prefix(F.col("at"))).alias("parent")
    )
    nodes = steps.groupBy("host", "at", "node").agg(F.sum("n").alias("below"))
    parents = nodes.select("host", (F.col("at") + 1).alias("at"), F.col("node").alias("parent"), F.col("below").alias("siblings"))
    known = steps.join(nodes, ["host", "at", "node"]).join(parents, ["host", "at", "parent"], "left")
    part = F.when(F.col("below") < least_share * F.col("siblings"), "*").otherwise(F.col("part"))
    return known.groupBy("host", "shape").agg(F.array_sort(F.collect_list(F.struct("at", part.alias("part")))).alias("p")).select(
        "host", "shape", F.array_join(F.col("p.part"), "/").alias("template")
    )


def template_purity(templates: DataFrame, prior: float, weight: float, differs: float) -> DataFrame:
    """Smoothed share of blocked labels per (host, template), after merging similar siblings."""
    parent = F.regexp_replace("template", "[^/]*$", "")
    own = templates.withColumn("parent", parent)
    family = own.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share = lambda part, whole: F.try_divide(part, whole)  # null where nothing is labelled
    rest_labelled, rest_blocked = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
    pooled = share(F.col("all_blocked"), F.col("all_labelled"))
    spread = F.sqrt(pooled * (1 - pooled) * (share(F.lit(1), F.col("labelled")) + share(F.lit(1), rest_labelled)))
    gap = F.abs(share(F.col("blocked"), F.col("labelled")) - share(rest_blocked, rest_labelled))
    distinct = (spread > 0) & (gap > differs * spread)
    compared = own.join(family, ["host", "parent"]).withColumn("branch", F.when(F.coalesce(distinct, F.lit(False)), F.col("template")))
    merged = compared.groupBy("host", "parent", "branch").agg(F.sum("labelled").alias("of"), F.sum("blocked").alias("bad"))
    everywhere = templates.groupBy("template").agg(F.sum("labelled").alias("wide_of"), F.sum("blocked").alias("wide_bad"))
    same = (F.col("c.host") == F.col("m.host")) & (F.col("c.parent") == F.col("m.parent")) & F.col("c.branch").eqNullSafe(F.col("m.branch"))
    wide = (F.col("wide_bad") + weight * prior) / (F.col("wide_of") + weight)
    return compared.alias("c").join(merged.alias("m"), same).select("c.host", "c.template", "of", "bad").join(everywhere, "template").select(
        "host", "template", ((F.col("bad") + weight * wide) / (F.col("of") + weight)).alias("blocked_share")
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", least_share: float = 0.02, weight: float = 4.0, differs: float = 1.96,
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict, template, blocked_share (null where a rule decides)."""
    host, path = split_url(F.col("url"))
    urls = pages.select(F.col(id_column), host.alias("host"), path.alias("path")).withColumn("hit", match_rule(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("shape", F.regexp_replace("path", "[0-9]+", "#"))
    shapes = stored(urls.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("hit").alias("labelled"), F.count_if(F.col("hit.verdict") == "block").alias("blocked")
    ), "url-shapes")
    named = path_templates(shapes, least_share)
    templates = shapes.join(named, ["host", "shape"]).groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    labels = shapes.agg(F.sum("labelled"), F.sum("blocked")).first()
    prior = ((labels[1] or 0) + 1) / ((labels[0] or 0) + 2)
    judged = named.join(template_purity(templates, prior, weight, differs), ["host", "template"])
    by_tree = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return urls.join(judged, ["host", "shape"]).select(
        id_column, "host", "path", "hit.rule", F.coalesce("hit.verdict", by_tree).alias("verdict"), "template",
        F.when(F.col("hit").isNull(), F.col("blocked_share")).alias("blocked_share"),
    )
