"""Cases in which one value must not be taken for another. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.functions.normalize import error_class
from strata.plans.contacts import clean_contacts_df
from strata.plans.notebooks import retarget_text
from strata.plans.releases import fold_status_df, stale_jobs_df
from strata.sources import files


def test_csv_keeps_line_breaks_and_quotes(spark, tmp_path):
    schema = StructType([StructField("a", StringType()), StructField("b", LongType())])
    rows = [("one\ntwo \"three\", \\\"four\\\"", 1), ("plain", 2), ("\r\nlast\n", 3)]
    files.land_dataset(spark.createDataFrame(rows, schema), str(tmp_path / "t"), "csv")
    assert sorted(map(tuple, files.scan_files(spark, str(tmp_path / "t"), "csv", schema).collect())) == sorted(rows)


def test_csv_tells_an_empty_text_from_null(spark, tmp_path):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType()), StructField("c", LongType())])
    rows = [("", None, 1), (None, "", None), ("x", " ", 3)]
    files.land_dataset(spark.createDataFrame(rows, schema), str(tmp_path / "t"), "csv")
    assert sorted(map(tuple, files.scan_files(spark, str(tmp_path / "t"), "csv", schema).collect()), key=repr) == sorted(rows, key=repr)


def test_contacts_lose_white_space_of_any_kind(spark):
    row = (1, "\tAda ", "\n", " A@x.org\r\n", "\tfr", "2024-02-03\n", "\tYes ")
    columns = "contact_id long, first_name string, last_name string, email string, country string, signup_date string, opt_in string"
    got = clean_contacts_df(spark.createDataFrame([row], columns)).first()
    assert tuple(got) == (1, "Ada", None, "a@x.org", "FR", dt.date(2024, 2, 3), True)


def test_a_file_named_like_a_folder_does_not_change_it(spark):
    jobs = spark.createDataFrame([(1, "j", "a"), (2, "k", "b")], "job_id long, job_name string, folder string")
    runs = spark.createDataFrame([(i, i, "SUCCESS", "c1", 5) for i in (1, 2)], "run_id long, job_id long, result_state string, used_commit string, start_time long")
    files_changed = spark.createDataFrame([(1, "c1", "x"), (2, "c2", "a"), (2, "c2", "b/x")], "commit_seq long, commit_id string, path string")
    assert {r["job_id"]: r["changed_files"] for r in stale_jobs_df(jobs, runs, files_changed).collect()} == {1: 0, 2: 1}


def test_retargeting_replaces_names_only(spark):
    text = "\ue000 main.demo_x_y.t main_old `demo_x_y`"
    got = spark.range(1).select(retarget_text(F.lit(text), F.lit("x-y"), "cat", "main")).first()[0]
    assert got == "\ue000 cat.main.t main_old `main`"


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "x.csv").write_text("b,a,c\n1,x,9\n")
    schema = StructType([StructField("a", StringType()), StructField("b", LongType()), StructField("d", LongType())])
    assert files.scan_files(spark, str(tmp_path), "csv", schema).collect() == [Row(a="x", b=1, d=None)]


def test_error_without_text_has_a_class(spark):
    got = spark.createDataFrame([(None,), ("x",), ("a ValueError: b",)], "t string").select(error_class("t")).collect()
    assert [r[0] for r in got] == ["Error", "Error", "ValueError"]


def test_schema_name_that_looks_like_a_catalog(spark):
    text = spark.range(1).select(retarget_text(F.lit("build.demo_x.t"), F.lit("x"), "cat", "main", ["build", "main"]).alias("t")).first()[0]
    assert text.startswith("cat.") and "cat.cat" not in text


def test_result_before_its_fixing_event_is_pending(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    event = "event_id long, demo_name string, commit_id string, status string, event_ts timestamp, job_id long, run_id long, error_summary string, fix_attempt struct<attempt:int,result:string>"
    rows = [(1, "d", "c", "failed", at(1), 1, 1, "x", (1, "failed")), (2, "d", "c", "fixing", at(2), 1, 1, None, (1, None))]
    assert fold_status_df(spark.createDataFrame(rows, event)).first()["last_fix_result"] == "pending"
    rows.append((3, "d", "c", "success", at(3), 1, 2, None, (1, "success")))
    assert fold_status_df(spark.createDataFrame(rows, event)).first()["last_fix_result"] == "success"
