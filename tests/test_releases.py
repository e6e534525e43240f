"""Failed-task root causes and run statistics against plain-Python readings of the tables."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
from test_notebooks import valid

from strata.plans import releases

COLOUR = re.compile(r"\x1b\[[0-9;]*m")
HEAD = re.compile(r"(?<![A-Za-z0-9_])([A-Za-z0-9_]*(?:Error|Exception)):(.*)", re.S)


def classify(text):
    m = HEAD.search(text)
    return (m.group(1), m.group(2).strip()) if m else ("Error", text)


def expected_failures(folder):
    tasks = pd.read_parquet(os.path.join(folder, "task_runs.parquet"))
    first = {}
    for nid, _demo, _path, cells in valid(folder):
        for i, c in enumerate(cells):
            s, e = c.get("errorSummary"), c.get("error")
            if (c.get("state") == "error" or s is not None or e is not None) and s != "Command skipped":
                first[nid] = (i, COLOUR.sub("", s if s is not None else e), COLOUR.sub("", c.get("command") or "")[:500])
                break
    out = []
    for t in tasks.itertuples():
        if t.state not in ("FAILED", "TIMEDOUT", "CANCELED"):
            continue
        msg = None if t.error_message is None else COLOUR.sub("", t.error_message)
        trace = None if t.error_trace is None else COLOUR.sub("", t.error_trace)
        nid = None if pd.isna(t.notebook_id) else int(t.notebook_id)
        if msg or trace is not None:
            cls, text = classify(msg if msg else trace)
            out.append((t.task_run_id, t.run_id, t.task_key, t.state, "task", cls, text, None, None))
        elif nid in first:
            i, text, src = first[nid]
            cls, text = classify(text)
            out.append((t.task_run_id, t.run_id, t.task_key, t.state, "notebook", cls, text, i, src))
        else:
            out.append((t.task_run_id, t.run_id, t.task_key, t.state, "none", None, None, None, None))
    return out


def test_failure_report(spark, medium):
    got = sorted(tuple(r) for r in releases.failure_report(spark, medium).collect())
    assert got == sorted(expected_failures(medium), key=lambda r: r[0])


def test_error_class_ranking(spark, medium):
    counts = {}
    for r in expected_failures(medium):
        if r[5] is not None:
            counts[r[5]] = counts.get(r[5], 0) + 1
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    want = [(i + 1, k, n, n / total) for i, (k, n) in enumerate(ranked)]
    got = [tuple(r) for r in releases.error_class_ranking(spark, medium).orderBy("rank").collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3]) for g, w in zip(got, want))


def test_duration_percentiles_within_rank_tolerance(spark, medium):
    runs = pd.read_parquet(os.path.join(medium, "job_runs.parquet")).drop_duplicates("run_id")
    runs = runs[runs.start_time.notna() & runs.end_time.notna() & (runs.start_time != 0) & (runs.end_time != 0)]
    durations = {j: sorted((g.end_time - g.start_time).astype("int64")) for j, g in runs.groupby("job_id")}
    got = {r.job_id: r for r in releases.job_duration_percentiles(spark, medium).collect()}
    assert set(got) == set(durations)
    for job, ds in durations.items():
        n = len(ds)
        r = got[job]
        assert r.runs == n and r.p50_ms <= r.p90_ms <= r.p99_ms
        for q, v in ((50, r.p50_ms), (90, r.p90_ms), (99, r.p99_ms)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (job, q)


def test_lead_time_percentiles_within_rank_tolerance(spark, medium):
    from helpers import duck

    exact = duck(medium, releases.COMMIT_TO_GREEN_SQL)
    exact = exact[exact.seconds_to_green.notna()]
    got = {r.demo_name: r for r in releases.release_lead_time_by_demo(spark, medium).collect()}
    assert set(got) == set(exact.demo_name)
    for demo, g in exact.groupby("demo_name"):
        values = sorted(g.seconds_to_green.astype("int64"))
        n = len(values)
        r = got[demo]
        assert r.green_commits == n and r.p50_seconds <= r.p90_seconds
        for q, v in ((50, r.p50_seconds), (90, r.p90_seconds)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, d in enumerate(values) if d == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (demo, q)
