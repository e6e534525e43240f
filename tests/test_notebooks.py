"""Notebook jobs against a plain-Python reading of the same pages (small scale)."""

from __future__ import annotations

import collections
import json
import os
import re

import pandas as pd
import pytest
from helpers import decode, pages, valid

from strata.operators.documents import decoded_commands
from strata.plans import notebooks as nb

@pytest.fixture(scope="module")
def folder(medium):
    return medium


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_explode_reasons_and_cells(spark, folder):
    got = nb.explode_notebooks(spark, folder)
    keys = ["position", "command", "state", "errorSummary", "error", "hideCommandCode", "hideCommandResult"]
    want = []
    for nid, _demo, _path, reason, doc in pages(folder):
        cells = (doc or {}).get("commands") or []
        if reason or not cells:
            want.append((nid, None, *[None] * len(keys), reason))
        else:
            want += [(nid, i, *[c.get(k) for k in keys], None) for i, c in enumerate(cells)]

    def key(r):
        return (r[0], -1 if r[1] is None else r[1])

    assert sorted(rows(got), key=key) == sorted(want, key=key)


def test_error_cells(spark, folder):
    colour = re.compile(r"\x1b\[[0-9;]*m")
    head = re.compile(r"(?<![A-Za-z0-9_])([A-Za-z0-9_]*(?:Error|Exception)):(.*)", re.S)
    want = []
    for nid, demo, _path, cells in valid(folder):
        for i, c in enumerate(cells):
            s, e = c.get("errorSummary"), c.get("error")
            if (c.get("state") == "error" or s is not None or e is not None) and s != "Command skipped":
                text = colour.sub("", s if s is not None else e)
                m = head.search(text)
                want.append((nid, i, demo, m.group(1) if m else "Error", m.group(2).strip() if m else text))
    assert rows(nb.notebook_error_cells(spark, folder)) == sorted(want)


def test_scrub_counts(spark, folder):
    pixel = re.compile(r'<img\b(?=[^>]*\swidth="1")(?=[^>]*\sheight="1")[^>]*>', re.I)
    script = re.compile(r"<script\b[^>]*>.*?</script\s*>", re.I | re.S)
    stamp = re.compile(r"BUILD-STAMP-[0-9A-Fa-f]{8}")
    want = []
    for nid, _demo, _path, cells in valid(folder):
        totals = [0, 0, 0, 0]
        for c in cells:
            t = c.get("command") or ""
            t, a = pixel.subn("", t)
            t, b = script.subn("", t)
            t, d = stamp.subn("", t)
            totals = [totals[0] + a, totals[1] + b, totals[2] + d, totals[3] + (a + b + d > 0)]
        want.append((nid, *totals))
    assert rows(nb.scrub_notebooks(spark, folder)) == sorted(want)


def test_retarget(spark, folder):
    want = []
    for nid, demo, _path, cells in valid(folder):
        schema = "demo_" + demo[:18].replace("-", "_")
        both = re.compile(r"(?<![^\W])(?:build__ci|main|" + re.escape(schema) + r")(?![^\W])")
        for i, c in enumerate(cells):
            t = c.get("command") or ""
            n = len(both.findall(t))
            t = re.sub(r"(?<![^\W])" + re.escape(schema) + r"(?![^\W])", "demo_sch", t)
            t = re.sub(r"(?<![^\W])(?:build__ci|main)(?![^\W])", "demo_cat", t)
            want.append((nid, i, t, n))
    assert rows(nb.retarget_namespaces(spark, folder)) == sorted(want)


def test_rebind(spark, folder):
    res = pd.read_parquet(os.path.join(folder, "resources.parquet"))
    best = res.groupby(["demo_name", "kind", "logical_id"]).installed_id.min().to_dict()
    tag = re.compile(r'data-res-kind="([^"]*)"\s*data-res-id="([^"]*)"')
    want = []
    for nid, demo, _path, cells in valid(folder):
        for i, c in enumerate(cells):
            for k, m in enumerate(tag.finditer(c.get("command") or "")):
                inst = best.get((demo, m.group(1), m.group(2))) if m.group(2) else None
                want.append((nid, i, k, m.group(1), m.group(2), inst, inst is not None))
    assert rows(nb.rebind_links(spark, folder)) == sorted(want)


def resolve(folder_path, rel):
    parts = [] if rel.startswith("/") else [p for p in folder_path.split("/") if p]
    for seg in rel.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            parts = parts[:-1]
        else:
            parts.append(seg)
    return "/".join(parts)


def links(folder):
    all_paths = set(pd.read_parquet(os.path.join(folder, "notebooks.parquet")).path)
    out = []
    for nid, _demo, path, cells in valid(folder):
        for i, c in enumerate(cells):
            t = c.get("command") or ""
            if not t.startswith("%md"):
                continue
            for k, href in enumerate(re.findall(r'href="([^"]*)"', t)):
                if "$" in href:
                    target = resolve(path.rsplit("/", 1)[0] if "/" in path else "", href.split("$", 1)[1])
                    out.append((nid, i, k, href, "internal", target, target not in all_paths))
                else:
                    kind = "anchor" if href.startswith("#") else "external" if href.startswith("http") else "demoted"
                    out.append((nid, i, k, href, kind, None, None))
    return out


def test_link_graph(spark, folder):
    assert rows(nb.link_graph(spark, folder)) == sorted(links(folder))


def test_reachability_matches_breadth_first_search(spark, folder):
    t = pd.read_parquet(os.path.join(folder, "notebooks.parquet"))
    by_path = collections.defaultdict(set)
    for r in t.itertuples():
        by_path[r.path].add(r.notebook_id)
    edges = collections.defaultdict(set)
    for nid, _i, _k, _h, kind, target, dangling in links(folder):
        if kind == "internal" and not dangling:
            edges[nid] |= by_path[target]
    want = []
    for src in list(edges):
        seen, frontier, hops = {}, set(edges[src]), 1
        while frontier:
            for d in frontier:
                seen.setdefault(d, hops)
            frontier = {e for d in frontier for e in edges.get(d, ())} - set(seen)
            hops += 1
        want += [(src, d, h) for d, h in seen.items()]
    assert rows(nb.notebook_reachability(spark, folder)) == sorted(want)


def test_reachability_on_a_small_graph(spark):
    # a -> b -> c -> a (cycle), c -> d, e isolated target only
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 4)], "src long, dst long")
    got = rows(nb.reachability(edges))
    want = sorted([
        (1, 2, 1), (1, 3, 2), (1, 1, 3), (1, 4, 3),
        (2, 3, 1), (2, 1, 2), (2, 4, 2), (2, 2, 3),
        (3, 1, 1), (3, 4, 1), (3, 2, 2), (3, 3, 3),
        (5, 4, 1),
    ])
    assert got == want


def test_prose(spark, folder):
    def line(s):
        m = re.match(r"(#{1,5}) (.*)", s, re.S)
        return f"<h{len(m.group(1))}>{m.group(2)}</h{len(m.group(1))}>" if m else s

    want = []
    for nid, _demo, _path, cells in valid(folder):
        md = [c.get("command") or "" for c in cells if (c.get("command") or "").startswith("%md")]
        bodies = [re.sub(r"^%md\n?", "", t) for t in md]
        want.append((nid, "<br>".join("<br>".join(line(s) for s in b.split("\n")) for b in bodies), len(md)))
    assert rows(nb.extract_prose(spark, folder)) == sorted(want)


def test_search_index(spark, folder):
    counts, holders = collections.Counter(), collections.defaultdict(set)
    for nid, _demo, _path, cells in valid(folder):
        for c in cells:
            t = c.get("command") or ""
            if not t.startswith("%md"):
                continue
            t = re.sub(r"<[^>]*>", "", t[3:])
            for term in re.findall(r"[^\W_]+", t.lower()):
                counts[term] += 1
                holders[term].add(nid)
    want = sorted((t, len(holders[t]), n) for t, n in counts.items())
    assert rows(nb.notebook_search_index(spark, folder)) == want


def test_table_references(spark, folder):
    ref = re.compile(r"(?<![\w./])(\w+)\.(\w+)\.(\w+)(?![\w.])")
    occ, cells_of = collections.Counter(), collections.defaultdict(set)
    for nid, _demo, _path, cells in valid(folder):
        for i, c in enumerate(cells):
            t = c.get("command") or ""
            if t.startswith("%md"):
                continue
            for m in ref.finditer(t):
                occ[(nid, *m.groups())] += 1
                cells_of[(nid, *m.groups())].add(i)
    want = sorted((*k, n, len(cells_of[k])) for k, n in occ.items())
    assert rows(nb.table_reference_inventory(spark, folder)) == want


def test_publish_flags_and_rebuilt_pages(spark, folder):
    want = []
    for nid, _demo, _path, cells in valid(folder):
        kept = [c for c in cells if "@drop-cell" not in (c.get("command") or "").lower()]
        for i, c in enumerate(kept):
            t = c.get("command") or ""
            hide_code = True if "@hide-code" in t.lower() else bool(c.get("hideCommandCode"))
            hide_result = True if re.match(r"\s*%run", t) else c.get("hideCommandResult")
            replaced = "https://ws-" in json.dumps(c.get("results"))
            want.append((nid, i, c.get("command"), hide_code, hide_result, replaced))
    assert rows(nb.publish_notebooks(spark, folder)) == sorted(want)
    notebooks = spark.read.parquet(os.path.join(folder, "notebooks.parquet"))
    rebuilt = nb.published_pages(notebooks)
    assert rows(decoded_commands(rebuilt)) == sorted((w[0], w[1], w[2]) for w in want)
    # every other field survives, the environment version is raised, positions renumbered
    originals = {nid: [c for c in cells if "@drop-cell" not in (c.get("command") or "").lower()]
                 for nid, _d, _p, cells in valid(folder)}
    envs = {nid: doc for nid, _d, _p, reason, doc in pages(folder) if reason is None}
    for r in rebuilt.collect():
        reason, doc = decode(r.html)
        assert reason is None
        before = envs[r.notebook_id]
        assert set(before) <= set(doc)
        old_env, new_env = before.get("environmentMetadata") or {}, doc.get("environmentMetadata") or {}
        assert int(new_env["client"]) == max(int(old_env.get("client") or 0), 2)
        kept = originals[r.notebook_id]
        assert [c["position"] for c in doc["commands"]] == list(range(len(doc["commands"])))
        assert [c["command"] for c in doc["commands"]] == [c["command"] for c in kept]
        assert all(set(a) <= set(b) for a, b in zip(kept, doc["commands"]))


def test_scrubbed_pages_decode(spark, folder):
    notebooks = spark.read.parquet(os.path.join(folder, "notebooks.parquet"))
    cells = nb.scrub_cells(notebooks).filter("cell is not null")
    got = rows(decoded_commands(nb.scrubbed_pages(notebooks)))
    assert got == rows(cells, ["notebook_id", "cell_index", "command"])


def test_retargeted_pages_decode_to_the_retargeted_cells(spark, folder):
    notebooks = spark.read.parquet(os.path.join(folder, "notebooks.parquet"))
    got = rows(decoded_commands(nb.retargeted_pages(notebooks)))
    assert got == rows(nb.retarget_cells(notebooks).select("notebook_id", "cell_index", "command"))


def test_rebound_pages_decode_to_the_rebound_cells(spark, folder):
    notebooks = spark.read.parquet(os.path.join(folder, "notebooks.parquet"))
    resources = spark.read.parquet(os.path.join(folder, "resources.parquet"))
    got = rows(decoded_commands(nb.rebound_pages(notebooks, resources)))
    assert got == rows(nb.rebind_cells(notebooks, resources).select("notebook_id", "cell_index", "command"))


def test_published_pages_read_back(spark, folder):
    want = []
    for table in ("notebooks", "guide_notebooks"):
        for nid, _demo, _path, reason, doc in pages(folder, table):
            if reason is not None:
                continue
            kept = [c for c in doc.get("commands") or [] if "@drop-cell" not in (c.get("command") or "").lower()]
            kept[1:1] = [{"command": "%md Extra one"}, {"command": "%md Extra two"}]
            client = (doc.get("environmentMetadata") or {}).get("client")
            for i, c in enumerate(kept):
                text, results = c.get("command") or "", c.get("results")
                want.append((
                    nid, i, float(i), c.get("command"), c.get("state"), c.get("errorSummary"), c.get("error"), c.get("guid"), (c.get("customTag") or {}).get("k"),
                    "@hide-code" in text.lower() or bool(c.get("hideCommandCode")), True if re.match(r"\s*%run", text) else c.get("hideCommandResult"),
                    results is not None, str(max(int(client or 0), 2)),
                ))
    got = nb.notebook_publish_roundtrip(spark, folder)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
