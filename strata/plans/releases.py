"""Release-run reporting: bundle job health, failed tasks and their root causes, stale jobs,
run statistics, and the folded state of release status events.

Run logs are exported with repeats, so every job first keeps one row per ``run_id`` (or
``event_id`` for status events). "Latest" and "last" choices are ``max_by`` aggregates over an
explicit ordering struct; they combine map-side, so one busy job or demo is reduced inside
each task before anything is shuffled. Each job takes ``(spark, folder)`` plus documented
keyword parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.normalize import epoch_ms_date, error_class, error_message, lower_trim, strip_colour
from strata.operators.documents import valid_cells
from strata.operators.metrics import count_where, ratio
from strata.sources.catalog import ensure_schema, replace_table
from strata.sources.tables import read_table

FAILED_RESULTS = ("FAILED", "TIMEDOUT", "CANCELED")
FAILED_TASK_STATES = ("FAILED", "TIMEDOUT", "CANCELED")
ACTIVE_STATES = ("RUNNING", "PENDING")
JOB_PREFIXES = ("demo-bundle_",)
CELL_SOURCE_CHARS = 500
LONG_MIN = -(2**63)

HEALTH_COLUMNS = ["job_id", "job_name", "run_id", "state", "result_state", "outcome", "duration_ms", "runs", "failed_runs"]
FAILURE_COLUMNS = [
    "task_run_id", "run_id", "task_key", "state", "source", "error_class", "error_message", "cell_index", "cell_source",
]


def runs_of(spark: SparkSession, folder: str) -> DataFrame:
    """The run log, one row per run."""
    return read_table(spark, folder, "job_runs").dropDuplicates(["run_id"])


def duration_ms(start: str = "start_time", end: str = "end_time") -> Column:
    """end - start in milliseconds; null when either is null or 0 (not started or not ended)."""
    ok = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) != 0) & (F.col(end) != 0)
    return F.when(ok, F.col(end) - F.col(start))


def latest_first(start: str = "start_time", run_id: str = "run_id") -> Column:
    """Ordering for "latest run": highest start time (null lowest), then highest run id."""
    return F.struct(F.coalesce(F.col(start), F.lit(LONG_MIN)).alias("s"), F.col(run_id).alias("r"))


def _prefixed(jobs: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("job_name").startswith(p)
    return jobs.filter(cond)


# ---------------------------------------------------------------------------------------------
# Job health


def job_health_df(jobs: DataFrame, runs: DataFrame, prefixes: Sequence[str] = JOB_PREFIXES) -> DataFrame:
    """Latest run, outcome and duration per selected job, with run and failure counts."""
    selected = _prefixed(jobs, prefixes).select("job_id", "job_name")
    latest = F.max_by(F.struct("run_id", "state", "result_state", "start_time", "end_time"), latest_first())
    per_job = runs.groupBy("job_id").agg(
        latest.alias("_last"),
        F.count(F.lit(1)).alias("runs"),
        count_where(F.col("result_state").isin(*FAILED_RESULTS)).alias("failed_runs"),
    )
    joined = selected.join(per_job, "job_id", "left")
    last = F.col("_last")
    outcome = (
        F.when(last.isNull(), F.lit("never_run"))
        .when(last["state"].isin(*ACTIVE_STATES), F.lit("running"))
        .when(last["result_state"].isin(*FAILED_RESULTS), F.lit("failed"))
        .when(last["result_state"] == "SUCCESS", F.lit("success"))
        .otherwise(F.lit("other"))
    )
    ok = last["start_time"].isNotNull() & last["end_time"].isNotNull() & (last["start_time"] != 0) & (last["end_time"] != 0)
    return joined.select(
        "job_id", "job_name",
        last["run_id"].alias("run_id"), last["state"].alias("state"), last["result_state"].alias("result_state"),
        outcome.alias("outcome"),
        F.when(ok, last["end_time"] - last["start_time"]).alias("duration_ms"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.col("failed_runs"), F.lit(0)).cast("long").alias("failed_runs"),
    )


def job_health(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = JOB_PREFIXES, schema: str = "strata_release_ops"
) -> DataFrame:
    """Per bundle job with a known name prefix: latest run, outcome, duration, run counts.

    The table and its totals (jobs, running, failed, succeeded, never run) are written to
    ``<schema>.job_health`` and ``<schema>.job_health_totals``.
    """
    ensure_schema(spark, schema)
    health = job_health_df(read_table(spark, folder, "bundle_jobs"), runs_of(spark, folder), prefixes)
    replace_table(spark, health, f"{schema}.job_health", "Latest run and outcome per bundle job.")
    replace_table(spark, health_totals(spark.table(f"{schema}.job_health")), f"{schema}.job_health_totals",
                  "Bundle jobs per latest outcome.")
    return spark.table(f"{schema}.job_health")


def health_totals(health: DataFrame) -> DataFrame:
    """One row: jobs, running, failed, succeeded and never-run jobs of a job-health table."""
    o = F.col("outcome")
    return health.agg(
        F.count(F.lit(1)).alias("jobs"),
        count_where(o == "running").alias("running"),
        count_where(o == "failed").alias("failed"),
        count_where(o == "success").alias("succeeded"),
        count_where(o == "never_run").alias("never_run"),
    )


def job_health_totals(spark: SparkSession, folder: str, prefixes: Sequence[str] = JOB_PREFIXES) -> DataFrame:
    """One row: how many selected bundle jobs are running, failed, succeeded or never ran."""
    return health_totals(job_health_df(read_table(spark, folder, "bundle_jobs"), runs_of(spark, folder), prefixes))


# ---------------------------------------------------------------------------------------------
# Failed tasks and root causes


def first_failing_cells(notebooks: DataFrame) -> DataFrame:
    """Per notebook, its lowest failing cell (skipped cells excluded): index, text and source."""
    cells = valid_cells(notebooks, ("notebook_id",))
    failing = (F.col("state") == "error") | F.col("error_summary").isNotNull() | F.col("error").isNotNull()
    not_skipped = F.col("error_summary").isNull() | (F.col("error_summary") != "Command skipped")
    bad = cells.filter(failing & not_skipped).select(
        "notebook_id", "cell_index",
        strip_colour(F.coalesce("error_summary", "error")).alias("text"),
        F.substring(strip_colour("command"), 1, CELL_SOURCE_CHARS).alias("cell_source"),
    )
    first = F.min_by(F.struct("cell_index", "text", "cell_source"), F.col("cell_index"))
    return bad.groupBy("notebook_id").agg(first.alias("_cell")).select("notebook_id", "_cell.*")


def failure_report_df(tasks: DataFrame, notebooks: DataFrame) -> DataFrame:
    """Each failed task with its root-cause class and message, from itself or its notebook."""
    failed = tasks.filter(F.col("state").isin(*FAILED_TASK_STATES))
    message = strip_colour("error_message")
    trace = strip_colour("error_trace")
    own = F.when(message != "", message).otherwise(trace)
    failed = failed.withColumn("_own", own)
    # Few failed tasks lack a text of their own, so only their notebooks are decoded.
    needed = notebooks.join(failed.filter(F.col("_own").isNull()).select("notebook_id"), "notebook_id", "left_semi")
    cells = first_failing_cells(needed).withColumnRenamed("text", "_cell_text")
    joined = failed.join(cells, "notebook_id", "left")
    from_task = F.col("_own").isNotNull()
    from_cell = ~from_task & F.col("cell_index").isNotNull()
    text = F.when(from_task, F.col("_own")).when(from_cell, F.col("_cell_text"))
    source = F.when(from_task, F.lit("task")).when(from_cell, F.lit("notebook")).otherwise(F.lit("none"))
    return joined.select(
        "task_run_id", "run_id", "task_key", "state", source.alias("source"),
        F.when(from_task | from_cell, error_class(text)).alias("error_class"), error_message(text).alias("error_message"),
        F.when(from_cell, F.col("cell_index")).cast("int").alias("cell_index"),
        F.when(from_cell, F.col("cell_source")).alias("cell_source"),
    )


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed task with its root-cause error class and message."""
    return failure_report_df(read_table(spark, folder, "task_runs"), read_table(spark, folder, "notebooks"))


def error_class_ranking(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent root-cause error classes among failed tasks.

    Classes are counted with a map-side combined aggregate; only one row per class meets the
    share and the ranking, and the top rows are taken with a distributed top-k.
    """
    report = failure_report(spark, folder).filter(F.col("error_class").isNotNull())
    counts = report.groupBy("error_class").agg(F.count(F.lit(1)).alias("failures"))
    # One row per distinct class reaches this window.
    counted = counts.withColumn("_all", F.sum("failures").over(Window.partitionBy()))
    ordering = [F.col("failures").desc(), F.col("error_class").asc()]
    best = counted.orderBy(*ordering).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "error_class", "failures", ratio("failures", "_all").alias("tasks_share"),
    )


# ---------------------------------------------------------------------------------------------
# Run statistics


def job_duration_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 run duration per job (rank error at most n/accuracy)."""
    runs = runs_of(spark, folder).withColumn("_d", duration_ms()).filter(F.col("_d").isNotNull())
    out = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return out.select(
        "job_id", "runs",
        F.col("_p")[0].cast("long").alias("p50_ms"),
        F.col("_p")[1].cast("long").alias("p90_ms"),
        F.col("_p")[2].cast("long").alias("p99_ms"),
    )


def flaky_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """(job, commit) pairs with both a successful and a failed run, with their counts."""
    runs = runs_of(spark, folder).filter(F.col("used_commit").isNotNull())
    per_commit = runs.groupBy("job_id", "used_commit").agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(F.col("result_state") == "SUCCESS").alias("successes"),
        count_where(F.col("result_state").isin(*FAILED_RESULTS)).alias("failures"),
    )
    flaky = per_commit.filter((F.col("successes") > 0) & (F.col("failures") > 0))
    names = read_table(spark, folder, "bundle_jobs").select("job_id", "job_name")
    return flaky.join(names, "job_id", "left").select("job_id", "job_name", "used_commit", "runs", "successes", "failures")


def daily_job_success_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and UTC start day: finished and successful runs and the 7-day success rate."""
    runs = runs_of(spark, folder).filter(
        F.col("start_time").isNotNull() & (F.col("start_time") != 0) & F.col("result_state").isNotNull()
    )
    day = epoch_ms_date("start_time")
    daily = runs.groupBy("job_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("finished"), count_where(F.col("result_state") == "SUCCESS").alias("succeeded")
    )
    week = Window.partitionBy("job_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "job_id", "day", "finished", "succeeded",
        ratio(F.sum("succeeded").over(week), F.sum("finished").over(week)).alias("success_rate_t7d"),
    )


# ---------------------------------------------------------------------------------------------
# Stale jobs


def path_prefixes(path: Column) -> Column:
    """Every proper prefix of a path that ends just before a '/' ('a/b/c' -> ['a', 'a/b']; none for 'a')."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def stale_jobs_df(jobs: DataFrame, runs: DataFrame, commit_files: DataFrame) -> DataFrame:
    """Per job: its last successful run's commit, files changed under its folder since, and why
    it must run again.

    Repeated run rows need no de-duplication here: the last success is a ``max_by`` pick,
    which copies cannot change. Folder matching is an equi-join: each changed path is
    expanded into its folder prefixes (as many as the path is deep) and joined on the job
    folder, so no job is compared with every file and ``job1`` never matches ``job10``; the
    later-commit condition rides on that join, and one aggregate per job counts the paths.
    """
    last_ok = runs.filter(F.col("result_state") == "SUCCESS").groupBy("job_id").agg(
        F.max_by(F.struct("run_id", "used_commit"), latest_first()).alias("_ok")
    )
    commits = commit_files.groupBy("commit_id").agg(F.max("commit_seq").alias("_seq"))
    base = (
        jobs.select("job_id", "job_name", "folder")
        .join(last_ok, "job_id", "left")
        .select("job_id", "job_name", "folder", F.col("_ok.run_id").alias("last_success_run_id"), F.col("_ok.used_commit").alias("used_commit"))
        .join(commits.withColumnRenamed("commit_id", "used_commit"), "used_commit", "left")
    )
    changes = commit_files.select(
        F.col("commit_seq").alias("_changed_seq"), "path",
        F.explode(F.array_distinct(path_prefixes(F.col("path")))).alias("_folder"),
    )
    later = (F.col("folder") == F.col("_folder")) & (F.col("_changed_seq") > F.col("_seq"))
    # Inner, so that Spark can broadcast the few jobs to the changed paths.
    counts = base.select("job_id", "folder", "_seq").join(changes, later).groupBy("job_id").agg(F.count_distinct("path").alias("_changed"))
    joined = (
        base.join(counts, "job_id", "left")
        .withColumn("_changed", F.coalesce("_changed", F.lit(0)))
    )
    # The head commit's sequence number: one aggregate value, read once.
    head_seq = commit_files.agg(F.max("commit_seq")).first()[0]
    changed = F.when(F.col("_seq").isNotNull(), F.col("_changed")).cast("long")
    reason = (
        F.when(F.col("last_success_run_id").isNull(), F.lit("no_success"))
        .when(F.col("used_commit").isNull(), F.lit("no_commit"))
        .when(F.col("_seq").isNull(), F.lit("unknown_commit"))
        .when(changed > 0, F.lit("changed"))
    )
    return joined.select(
        "job_id", "job_name", "last_success_run_id", "used_commit",
        changed.alias("changed_files"),
        reason.isNotNull().alias("must_run"),
        reason.alias("reason"),
        F.when(F.col("_seq").isNotNull(), F.col("_seq") == F.lit(head_seq)).alias("commit_is_head"),
    )


def stale_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every bundle job with whether (and why) it must run again."""
    return stale_jobs_df(
        read_table(spark, folder, "bundle_jobs"), read_table(spark, folder, "job_runs"), read_table(spark, folder, "commit_files")
    )


# ---------------------------------------------------------------------------------------------
# Release status events

def _order() -> Column:
    """Event order: event time, then event id."""
    return F.struct(F.col("event_ts").alias("t"), F.col("event_id").alias("i"))


def status_events_of(events: DataFrame) -> DataFrame:
    """Status events once per event_id, status trimmed and lower-cased."""
    return events.dropDuplicates(["event_id"]).withColumn("status", lower_trim("status"))


def fold_status_df(events: DataFrame) -> DataFrame:
    """Current state per (demo, commit) from its status events, whatever their arrival order.

    Only aggregations, no window: the fold is one ``groupBy`` of ``max_by``/``min`` picks and
    the fix attempts are folded per attempt first, then per key, so every step combines
    map-side and a busy demo or commit is reduced inside each task. Both results are
    partitioned by (demo, commit), so joining them adds no shuffle.
    """
    ev = status_events_of(events)
    attempt = F.col("fix_attempt.attempt")
    result = lower_trim(F.col("fix_attempt.result"))
    keys = ["demo_name", "commit_id"]
    main = ev.groupBy(*keys).agg(
        F.max_by("status", _order()).alias("status"),
        F.min(F.when(F.col("status") == "running", F.col("event_ts"))).alias("started_at"),
        F.max(F.when(F.col("status").isin("success", "failed"), F.col("event_ts"))).alias("completed_at"),
        F.max_by("job_id", F.when(F.col("job_id").isNotNull(), _order())).alias("job_id"),
        F.max_by("run_id", F.when(F.col("run_id").isNotNull(), _order())).alias("run_id"),
        F.max_by("error_summary", F.when(F.col("status") == "failed", _order())).alias("error_summary"),
        F.count(F.lit(1)).alias("events"),
    )
    per_attempt = ev.filter(attempt.isNotNull()).groupBy(*keys, attempt.alias("_attempt")).agg(
        F.count_if(F.col("status") == "fixing").alias("_fixing"),
        F.min(F.when(F.col("status") == "fixing", _order())).alias("_began"),
        F.max(F.when(result.isin("success", "failed"), F.struct(_order().alias("at"), result.alias("result")))).alias("_last"),
    ).withColumn("_result", F.when(F.col("_last.at") > F.col("_began"), F.col("_last.result")))
    fixing = F.col("_fixing") > 0
    fixes = per_attempt.groupBy(*keys).agg(
        F.count_if(fixing).cast("int").alias("_attempts"),
        F.max(F.when(fixing, F.col("_attempt"))).alias("_top"),
        F.max_by("_result", F.when(fixing, F.col("_attempt"))).alias("_top_result"),
    )
    out = main.join(fixes, keys, "left")
    last_fix = F.when(F.col("_top").isNotNull(), F.coalesce(F.col("_top_result"), F.lit("pending")))
    return out.select(
        "demo_name", "commit_id", "status", "started_at", "completed_at", "job_id", "run_id", "error_summary",
        F.coalesce(F.col("_attempts"), F.lit(0)).cast("int").alias("fix_attempts"),
        last_fix.alias("last_fix_result"), "events",
    )


def fold_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current release state per demo and commit."""
    return fold_status_df(read_table(spark, folder, "status_events"))


def commit_to_green(spark: SparkSession, folder: str) -> DataFrame:
    """Per demo and commit: time from commit to first successful run, and runs it took."""
    ev = status_events_of(read_table(spark, folder, "status_events"))
    first = ev.groupBy("demo_name", "commit_id").agg(
        F.min(F.when(F.col("status") == "success", F.col("event_ts"))).alias("first_success_at")
    )
    running = ev.filter(F.col("status") == "running").select("demo_name", "commit_id", "event_ts")
    counted = (
        running.join(first, ["demo_name", "commit_id"])
        .filter(F.col("first_success_at").isNull() | (F.col("event_ts") <= F.col("first_success_at")))
        .groupBy("demo_name", "commit_id")
        .agg(F.count(F.lit(1)).alias("runs_started"))
    )
    commits = read_table(spark, folder, "commit_files").groupBy("commit_id").agg(F.min("committed_at").alias("committed_at"))
    out = first.join(counted, ["demo_name", "commit_id"], "left").join(commits, "commit_id", "left")
    seconds = F.floor((F.unix_micros("first_success_at") - F.unix_micros("committed_at")) / F.lit(1_000_000)).cast("long")
    return out.select(
        "demo_name", "commit_id", "committed_at", "first_success_at", seconds.alias("seconds_to_green"),
        F.coalesce(F.col("runs_started"), F.lit(0)).cast("long").alias("runs_started"),
    )


def release_lead_time_by_demo(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per demo: commits that reached a green release run, and the approximate median and 90th
    percentile seconds from commit to that first green run (rank error at most n/accuracy)."""
    green = commit_to_green(spark, folder).filter(F.col("seconds_to_green").isNotNull())
    out = green.groupBy("demo_name").agg(
        F.count(F.lit(1)).alias("green_commits"),
        F.percentile_approx("seconds_to_green", [0.5, 0.9], accuracy).alias("_p"),
    )
    return out.select(
        "demo_name", "green_commits",
        F.col("_p")[0].cast("long").alias("p50_seconds"), F.col("_p")[1].cast("long").alias("p90_seconds"),
    )


def fix_attempt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per demo: commits, failed commits, commits fixed after failing, and fix attempts."""
    ev = status_events_of(read_table(spark, folder, "status_events"))
    per_commit = ev.groupBy("demo_name", "commit_id").agg(
        F.min(F.when(F.col("status") == "failed", _order())).alias("_first_fail"),
        F.max(F.when(F.col("status") == "success", _order())).alias("_last_ok"),
        F.count_distinct(F.when(F.col("status") == "fixing", F.col("fix_attempt.attempt"))).alias("_attempts"),
    )
    failed = F.col("_first_fail").isNotNull()
    fixed = failed & F.coalesce(F.col("_last_ok") > F.col("_first_fail"), F.lit(False))
    out = per_commit.groupBy("demo_name").agg(
        F.count(F.lit(1)).alias("commits"),
        count_where(failed).alias("failed_commits"),
        count_where(fixed).alias("fixed_commits"),
        F.sum("_attempts").cast("long").alias("fix_attempts"),
    )
    return out.select("demo_name", "commits", "failed_commits", "fixed_commits", "fix_attempts",
                      ratio("fixed_commits", "failed_commits").alias("fix_rate"))


# Expected answers in DuckDB SQL over the same tables, used by the tests.

_RUNS_SQL = "runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs)"

JOB_HEALTH_SQL = f"""WITH {_RUNS_SQL},
last AS (SELECT * FROM runs QUALIFY row_number() OVER (
           PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) = 1),
cnt AS (SELECT job_id, count(*) AS runs,
               count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')) AS failed_runs
        FROM runs GROUP BY 1)
SELECT j.job_id, j.job_name, l.run_id, l.state, l.result_state,
       CASE WHEN l.run_id IS NULL THEN 'never_run' WHEN l.state IN ('RUNNING', 'PENDING') THEN 'running'
            WHEN l.result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') THEN 'failed'
            WHEN l.result_state = 'SUCCESS' THEN 'success' ELSE 'other' END AS outcome,
       CASE WHEN l.start_time <> 0 AND l.end_time <> 0 THEN l.end_time - l.start_time END AS duration_ms,
       CAST(coalesce(c.runs, 0) AS BIGINT) AS runs, CAST(coalesce(c.failed_runs, 0) AS BIGINT) AS failed_runs
FROM bundle_jobs j LEFT JOIN last l USING (job_id) LEFT JOIN cnt c USING (job_id)
WHERE starts_with(j.job_name, 'demo-bundle_')"""

JOB_HEALTH_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS jobs, CAST(count(*) FILTER (WHERE outcome = 'running') AS BIGINT) AS running,
       CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'success') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE outcome = 'never_run') AS BIGINT) AS never_run
FROM ({JOB_HEALTH_SQL})"""

FLAKY_JOBS_SQL = f"""WITH {_RUNS_SQL},
c AS (SELECT job_id, used_commit, count(*) AS runs, count(*) FILTER (WHERE result_state = 'SUCCESS') AS successes,
             count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')) AS failures
      FROM runs WHERE used_commit IS NOT NULL GROUP BY 1, 2)
SELECT c.job_id, j.job_name, used_commit, CAST(runs AS BIGINT) AS runs, CAST(successes AS BIGINT) AS successes,
       CAST(failures AS BIGINT) AS failures
FROM c LEFT JOIN bundle_jobs j USING (job_id) WHERE successes > 0 AND failures > 0"""

DAILY_JOB_SUCCESS_ROLLING_SQL = f"""WITH {_RUNS_SQL},
d AS (SELECT job_id, CAST(make_timestamp(start_time * 1000) AS DATE) AS day, count(*) AS finished,
             count(*) FILTER (WHERE result_state = 'SUCCESS') AS succeeded
      FROM runs WHERE start_time IS NOT NULL AND start_time <> 0 AND result_state IS NOT NULL GROUP BY 1, 2)
SELECT job_id, day, CAST(finished AS BIGINT) AS finished, CAST(succeeded AS BIGINT) AS succeeded,
       sum(succeeded) OVER w / sum(finished) OVER w AS success_rate_t7d
FROM d WINDOW w AS (PARTITION BY job_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

STALE_JOBS_SQL = f"""WITH {_RUNS_SQL},
ok AS (SELECT * FROM runs WHERE result_state = 'SUCCESS' QUALIFY row_number() OVER (
         PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) = 1),
cm AS (SELECT commit_id, max(commit_seq) AS seq FROM commit_files GROUP BY 1),
b AS (SELECT j.job_id, j.job_name, j.folder, ok.run_id AS last_success_run_id, ok.used_commit, cm.seq
      FROM bundle_jobs j LEFT JOIN ok USING (job_id) LEFT JOIN cm ON cm.commit_id = ok.used_commit),
ch AS (SELECT b.job_id, count(DISTINCT f.path) AS n FROM b JOIN commit_files f
         ON f.commit_seq > b.seq AND starts_with(f.path, b.folder || '/') GROUP BY 1)
SELECT b.job_id, job_name, last_success_run_id, used_commit,
       CASE WHEN seq IS NOT NULL THEN CAST(coalesce(ch.n, 0) AS BIGINT) END AS changed_files,
       CASE WHEN last_success_run_id IS NULL OR used_commit IS NULL OR seq IS NULL OR ch.n > 0 THEN TRUE ELSE FALSE END
         AS must_run,
       CASE WHEN last_success_run_id IS NULL THEN 'no_success' WHEN used_commit IS NULL THEN 'no_commit'
            WHEN seq IS NULL THEN 'unknown_commit' WHEN ch.n > 0 THEN 'changed' END AS reason,
       CASE WHEN seq IS NOT NULL THEN seq = (SELECT max(commit_seq) FROM commit_files) END AS commit_is_head
FROM b LEFT JOIN ch USING (job_id)"""

_STATUS_SQL = """ev AS (SELECT DISTINCT ON (event_id) * REPLACE (lower(trim(status)) AS status) FROM status_events)"""

FOLD_STATUS_SQL = f"""WITH {_STATUS_SQL},
t AS (SELECT *, max(fix_attempt.attempt) FILTER (WHERE status = 'fixing')
                  OVER (PARTITION BY demo_name, commit_id) AS top,
                min((event_ts, event_id)) FILTER (WHERE status = 'fixing')
                  OVER (PARTITION BY demo_name, commit_id, fix_attempt.attempt) AS began FROM ev)
SELECT demo_name, commit_id,
       arg_max(status, (event_ts, event_id)) AS status,
       min(event_ts) FILTER (WHERE status = 'running') AS started_at,
       max(event_ts) FILTER (WHERE status IN ('success', 'failed')) AS completed_at,
       arg_max(job_id, (event_ts, event_id)) FILTER (WHERE job_id IS NOT NULL) AS job_id,
       arg_max(run_id, (event_ts, event_id)) FILTER (WHERE run_id IS NOT NULL) AS run_id,
       arg_max(error_summary, (event_ts, event_id)) FILTER (WHERE status = 'failed') AS error_summary,
       CAST(count(DISTINCT fix_attempt.attempt) FILTER (WHERE status = 'fixing') AS INTEGER) AS fix_attempts,
       CASE WHEN max(top) IS NOT NULL THEN coalesce(arg_max(lower(trim(fix_attempt.result)), (event_ts, event_id))
            FILTER (WHERE fix_attempt.attempt = top AND lower(trim(fix_attempt.result)) IN ('success', 'failed')
                          AND (event_ts, event_id) > began),
            'pending') END AS last_fix_result,
       CAST(count(*) AS BIGINT) AS events
FROM t GROUP BY 1, 2"""

COMMIT_TO_GREEN_SQL = f"""WITH {_STATUS_SQL},
f AS (SELECT demo_name, commit_id, min(event_ts) FILTER (WHERE status = 'success') AS first_success_at FROM ev GROUP BY 1, 2),
r AS (SELECT f.demo_name, f.commit_id, count(*) AS n FROM f JOIN ev USING (demo_name, commit_id)
      WHERE ev.status = 'running' AND (f.first_success_at IS NULL OR ev.event_ts <= f.first_success_at) GROUP BY 1, 2),
c AS (SELECT commit_id, min(committed_at) AS committed_at FROM commit_files GROUP BY 1)
SELECT f.demo_name, f.commit_id, c.committed_at, f.first_success_at,
       CAST(floor((epoch_us(f.first_success_at) - epoch_us(c.committed_at)) / 1000000) AS BIGINT) AS seconds_to_green,
       CAST(coalesce(r.n, 0) AS BIGINT) AS runs_started
FROM f LEFT JOIN r USING (demo_name, commit_id) LEFT JOIN c USING (commit_id)"""

FIX_ATTEMPT_OUTCOMES_SQL = f"""WITH {_STATUS_SQL},
p AS (SELECT demo_name, commit_id,
             min((event_ts, event_id)) FILTER (WHERE status = 'failed') AS ff,
             max((event_ts, event_id)) FILTER (WHERE status = 'success') AS lo,
             count(DISTINCT fix_attempt.attempt) FILTER (WHERE status = 'fixing') AS a
      FROM ev GROUP BY 1, 2)
SELECT demo_name, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE ff IS NOT NULL) AS BIGINT) AS failed_commits,
       CAST(count(*) FILTER (WHERE ff IS NOT NULL AND lo > ff) AS BIGINT) AS fixed_commits,
       CAST(sum(a) AS BIGINT) AS fix_attempts,
       count(*) FILTER (WHERE ff IS NOT NULL AND lo > ff) / NULLIF(count(*) FILTER (WHERE ff IS NOT NULL), 0) AS fix_rate
FROM p GROUP BY 1"""

BUNDLE_RERUN_PLAN_SQL = f"SELECT * FROM ({STALE_JOBS_SQL}) WHERE must_run"
