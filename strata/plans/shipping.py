"""From test runs to releases: what broke a demo, and which demos may be packaged.

Each job takes ``(spark, folder)`` plus documented keyword parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.notebook import cells_of
from strata.operators.documents import decode_pages
from strata.operators.modeling import number_rows
from strata.operators.neighbours import with_neighbour
from strata.plans.builds import package_pages
from strata.plans.releases import FAILED_RESULTS, JOB_PREFIXES, LONG_MIN, job_health_df, latest_first, path_prefixes, runs_of
from strata.session import checkpoint
from strata.sources.catalog import ensure_schema, replace_table
from strata.sources.tables import read_table

MONTH_MS = 30 * 86_400_000


def commit_places(commit_files: DataFrame) -> DataFrame:
    """Each commit's place in the order of commits."""
    return commit_files.groupBy("commit_id").agg(F.max("commit_seq").alias("place"))


def folder_changes(commit_files: DataFrame) -> DataFrame:
    """Changed files once for each folder above them."""
    return commit_files.select("commit_id", "commit_seq", "path", F.explode(F.array_distinct(path_prefixes(F.col("path")))).alias("folder"))


# ---------------------------------------------------------------------------------------------
# What broke a demo


def breaks_df(runs: DataFrame) -> DataFrame:
    """Failed runs that directly follow a successful one of the same job, with both runs' commits."""
    good, bad = F.col("result_state") == "SUCCESS", F.col("result_state").isin(*FAILED_RESULTS)
    judged = runs.where(good | bad).select("job_id", "run_id", "used_commit", good.alias("good"), latest_first().alias("at"))
    month = F.floor(F.col("at.s") / MONTH_MS)
    before = with_neighbour(judged, ["job_id"], "at", month, F.struct("good", "run_id", "used_commit"), "before")
    return before.where(~F.col("good") & F.col("before.good")).select(
        "job_id", "run_id", "used_commit", F.col("before.run_id").alias("good_run_id"), F.col("before.used_commit").alias("good_commit")
    )


def breaking_commits_df(jobs: DataFrame, runs: DataFrame, commit_files: DataFrame, stretch: int = 256) -> DataFrame:
    """Each break with the commits since the good run that touched the job's folder, or one row without any.

    Breaks and commits meet by folder and ``stretch`` of commits, so a busy folder's commits are only
    compared with the breaks around them.
    """
    # Sequence numbers may lie far apart, so stretches count the places that are taken.
    places = commit_places(commit_files)
    taken = number_rows(places.select(F.lit(0).alias("all"), "place").distinct(), "all", "place", "number").select("place", F.floor(F.col("number") / stretch).alias("stretch"))
    places = checkpoint(places.join(taken, "place"))
    known = lambda commit, at: places.select(F.col("commit_id").alias(commit), F.struct("place", "stretch").alias(at))
    breaks = breaks_df(runs).join(jobs.select("job_id", "folder"), "job_id")
    breaks = breaks.join(known("good_commit", "after"), "good_commit", "left").join(known("used_commit", "until"), "used_commit", "left")
    breaks = checkpoint(breaks.select("job_id", "run_id", "good_run_id", "folder", "after", "until"))

    touched = folder_changes(commit_files).join(jobs.select("folder").distinct(), "folder", "left_semi")
    touched = touched.groupBy("folder", "commit_id").agg(F.count_distinct("path").alias("changed_files")).join(places, "commit_id")
    spans = F.when(F.col("until.place") > F.col("after.place"), F.sequence("after.stretch", "until.stretch"))
    near = breaks.select("run_id", "folder", "after", "until", F.explode(spans).alias("stretch"))
    suspects = near.join(touched, ["folder", "stretch"]).where("place > after.place AND place <= until.place")
    found = breaks.join(suspects.select("run_id", "commit_id", "changed_files"), "run_id", "left")
    comparable = F.col("after").isNotNull() & F.col("until").isNotNull()
    return found.select("job_id", "run_id", "good_run_id", comparable.alias("comparable"), "commit_id", "changed_files")


def breaking_commits(spark: SparkSession, folder: str) -> DataFrame:
    """For every run that failed after a success, the commits in between that touched the job's folder."""
    return breaking_commits_df(read_table(spark, folder, "bundle_jobs"), runs_of(spark, folder), read_table(spark, folder, "commit_files"))


# ---------------------------------------------------------------------------------------------
# Releases


def release_decisions(
    jobs: DataFrame, runs: DataFrame, exports: DataFrame, commit_files: DataFrame, notebooks: DataFrame, prefixes: Sequence[str] = JOB_PREFIXES
) -> DataFrame:
    """Each job's demo, latest run, and ``reason``, why the demo must not be released (null if it may).

    ``exports`` ties runs to the notebooks that their tasks ran.
    """
    places = commit_places(commit_files).withColumnRenamed("commit_id", "used_commit")
    changed = folder_changes(commit_files).groupBy("folder").agg(F.max("commit_seq").alias("changed"))
    latest = job_health_df(jobs, runs, prefixes).select("job_id", "run_id", "outcome").join(jobs.select("job_id", "demo_name", "folder"), "job_id")
    latest = latest.join(runs.select("run_id", "used_commit"), "run_id", "left").join(places, "used_commit", "left").join(changed, "folder", "left")

    needed = exports.join(latest.where("outcome = 'success'").select("run_id"), "run_id", "left_semi")
    pages = decode_pages(notebooks.join(needed.select("notebook_id"), "notebook_id", "left_semi"), ("notebook_id",))
    valid = pages.where("bad_reason IS NULL").select("notebook_id")
    lacking = needed.join(valid, "notebook_id", "left_anti").select("run_id").distinct().withColumn("lacking", F.lit(True))
    reason = (
        F.when(F.col("outcome") == "never_run", "never_run").when(F.col("outcome") != "success", "not_success")
        .when(F.col("place").isNull(), "unknown_commit").when(F.col("changed") > F.col("place"), "changed").when(F.col("lacking"), "no_export")
    )
    return latest.join(lacking, "run_id", "left").select("job_id", "demo_name", "run_id", reason.alias("reason"))


def demo_release(spark: SparkSession, folder: str, schema: str = "strata_packages") -> DataFrame:
    """Package every demo whose latest test run allows it; returns the packaged notebooks and the refusals.

    Writes the rebuilt pages to ``<schema>.notebooks``, the dashboards of released demos to
    ``<schema>.dashboards`` and the decisions to ``<schema>.decisions``.
    """
    read = lambda name: read_table(spark, folder, name)
    ensure_schema(spark, schema)
    notebooks, exports = read("notebooks"), read("task_runs").where("notebook_id IS NOT NULL").select("run_id", "notebook_id").distinct()
    decided = release_decisions(read("bundle_jobs"), runs_of(spark, folder), exports, read("commit_files"), notebooks)
    replace_table(spark, decided, f"{schema}.decisions", "Whether each job's demo is released, or why not.")
    decisions = spark.table(f"{schema}.decisions")

    released = decisions.where("reason IS NULL").select("job_id", "demo_name", "run_id")
    exported = released.select("job_id", "run_id").join(exports, "run_id").join(notebooks.select("notebook_id", "path", "exported_at"), "notebook_id")
    newest = F.max_by("notebook_id", F.struct("exported_at", "notebook_id")).alias("notebook_id")
    packaged = exported.groupBy("job_id", "path").agg(newest)
    pages = package_pages(notebooks.join(packaged.select("notebook_id"), "notebook_id", "left_semi"))
    replace_table(spark, packaged.join(pages, "notebook_id"), f"{schema}.notebooks", "Pages of released demos.")
    dashboards = read("dashboards").join(released.select("demo_name"), "demo_name", "left_semi")
    replace_table(spark, dashboards, f"{schema}.dashboards", "Dashboard definitions of released demos, as exported.")

    written = decode_pages(spark.table(f"{schema}.notebooks"), ("job_id", "notebook_id", "path"))
    counted = written.select("job_id", "notebook_id", "path", F.coalesce(F.size(cells_of(F.col("doc"))), F.lit(0)).alias("cells"))
    return decisions.join(counted, "job_id", "left").select("job_id", "demo_name", "run_id", "reason", "notebook_id", "path", "cells")


# Expected answers in DuckDB SQL over the same tables, used by the tests.

BREAKING_COMMITS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (run_id) * FROM job_runs SEMI JOIN bundle_jobs USING (job_id)
    WHERE result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')
),
o AS (
    SELECT *, lag(result_state) OVER w AS before, lag(run_id) OVER w AS good_run_id, lag(used_commit) OVER w AS good_commit
    FROM r WINDOW w AS (PARTITION BY job_id ORDER BY start_time NULLS FIRST, run_id)
),
c AS (SELECT commit_id, max(commit_seq) AS place FROM commit_files GROUP BY 1),
b AS (
    SELECT o.job_id, o.run_id, o.good_run_id, j.folder, g.place AS after, u.place AS until
    FROM o JOIN bundle_jobs j USING (job_id) LEFT JOIN c g ON g.commit_id = good_commit LEFT JOIN c u ON u.commit_id = used_commit
    WHERE result_state <> 'SUCCESS' AND before = 'SUCCESS'
),
s AS (
    SELECT b.run_id, f.commit_id, count(DISTINCT f.path) AS changed_files
    FROM b JOIN c ON c.place > b.after AND c.place <= b.until JOIN commit_files f ON f.commit_id = c.commit_id AND starts_with(f.path, b.folder || '/')
    GROUP BY 1, 2
)
SELECT job_id, run_id, good_run_id, after IS NOT NULL AND until IS NOT NULL AS comparable, commit_id, CAST(changed_files AS BIGINT) AS changed_files
FROM b LEFT JOIN s USING (run_id)"""
