"""What broke a demo, and the release of demos whose latest run allows it."""

from __future__ import annotations

import uuid

import pandas as pd
import pytest
from helpers import assert_same, duck, valid

from strata.operators.documents import decoded_commands
from strata.plans import releases, shipping


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_breaks_and_their_suspects_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(shipping.breaking_commits(spark, folder), duck(folder, shipping.BREAKING_COMMITS_SQL))


def test_suspects_do_not_depend_on_the_stretch(spark, small):
    tables = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("bundle_jobs", "job_runs", "commit_files")]
    tables[1] = tables[1].dropDuplicates(["run_id"])
    rows = lambda stretch: sorted(map(str, shipping.breaking_commits_df(*tables, stretch=stretch).collect()))
    assert rows(3) == rows(10**6)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_release_packages_only_what_passed(spark, request, tables):
    folder, schema = request.getfixturevalue(tables), f"packages_{uuid.uuid4().hex[:8]}"
    got = [r.asDict() for r in shipping.demo_release(spark, folder, schema).collect()]
    jobs = duck(folder, f"""
        WITH h AS ({releases.JOB_HEALTH_SQL}), r AS (SELECT DISTINCT run_id, used_commit FROM job_runs),
        c AS (SELECT commit_id, max(commit_seq) AS place FROM commit_files GROUP BY 1)
        SELECT h.job_id, h.run_id, h.outcome, c.place,
               coalesce((SELECT max(commit_seq) FROM commit_files f WHERE starts_with(f.path, j.folder || '/')), 0) AS changed
        FROM h JOIN bundle_jobs j USING (job_id) LEFT JOIN r USING (run_id) LEFT JOIN c ON c.commit_id = r.used_commit""")
    cells = {nid: [c for c in own if "@drop-cell" not in (c.get("command") or "").lower()] for nid, _, _, own in valid(folder)}
    info = pd.read_parquet(f"{folder}/notebooks.parquet").set_index("notebook_id")
    tasks = pd.read_parquet(f"{folder}/task_runs.parquet").dropna(subset=["notebook_id"])
    want = set()
    for j in jobs.itertuples():
        ids = {int(n) for n in tasks[tasks["run_id"] == j.run_id]["notebook_id"]} if j.outcome == "success" else set()
        reason = (
            "never_run" if j.outcome == "never_run" else "not_success" if j.outcome != "success" else "unknown_commit" if pd.isna(j.place)
            else "changed" if j.changed > j.place else "no_export" if ids - set(cells) else None
        )
        newest = {}
        for nid in sorted(ids, key=lambda n: (info.loc[n, "exported_at"], n)) if reason is None else ():
            newest[info.loc[nid, "path"]] = nid
        want |= {(j.job_id, reason, nid, path, len(cells[nid])) for path, nid in newest.items()} or {(j.job_id, reason, None, None, None)}
    assert {(r["job_id"], r["reason"], r["notebook_id"], r["path"], r["cells"]) for r in got} == want and len(got) == len(want)
    released = {r["demo_name"] for r in got if r["reason"] is None}
    assert {r[0] for r in spark.table(f"{schema}.dashboards").select("demo_name").collect()} <= released
    assert not any("BUILD-STAMP-" in (r["command"] or "") for r in decoded_commands(spark.table(f"{schema}.notebooks")).collect())
