"""Loads of exports whose files differ, on small made-up files."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import D1, D2, instance, table

from fleetscope.plans import jobs
from fleetscope.sources import Fleet
from fleetscope.sources.validate import land_exports, load_summary, telemetry_load

DAY = "2026-03-02"


def test_files_with_different_columns_keep_every_valid_row(spark, tmp_path):
    folder = str(tmp_path / "db_tablespaces.parquet")
    old = "db_id int, snap_date date, tablespace string, contents string, status string, bigfile string"
    spark.createDataFrame([(1, D1, "A", "PERMANENT", "ONLINE", "y")], old).write.parquet(folder)
    new = "snap_date timestamp, db_id long, tablespace string, contents string, status string, bigfile boolean, encrypted boolean, extra map<string,int>"
    spark.createDataFrame([(dt.datetime(2026, 3, 9), 2, "B", "UNDO", "ONLINE", False, True, {"x": 1}),
                           (None, 2, "C", "UNDO", "ONLINE", False, None, None)], new).write.mode("append").parquet(folder)
    loud = "DB_ID string, SNAP_DATE string, TABLESPACE string, CONTENTS string, STATUS string, BIGFILE string, ENCRYPTED string"
    spark.createDataFrame([("3", DAY, "D", "TEMPORARY", "ONLINE", "NO", ""), ("x", DAY, "E", "UNDO", "ONLINE", "NO", "")],
                          loud).write.mode("append").parquet(folder)
    lacking = "db_id long, snap_date long, tablespace string, contents string, status string"
    spark.createDataFrame([(4, 7, "F", "UNDO", "ONLINE")], lacking).write.mode("append").parquet(folder)

    good, rejected = telemetry_load(spark, str(tmp_path), "db_tablespaces")
    assert sorted(tuple(r) for r in good.collect()) == [
        (1, D1, "A", "PERMANENT", "ONLINE", True, None), (2, D2, "B", "UNDO", "ONLINE", False, True),
        (3, D1, "D", "TEMPORARY", "ONLINE", False, None)]
    assert {r.tablespace: r.reason for r in rejected.collect()} == {
        "C": "missing snap_date", "E": "bad db_id; missing db_id", "F": "bad snap_date; missing snap_date; missing bigfile"}
    summary = load_summary(spark, str(tmp_path), ["db_tablespaces", "job_runs"]).collect()
    assert [(r.entity, r.status, r.shapes, r.kept, r.rejected) for r in summary] == [
        ("db_tablespaces", "reconciled", 4, 3, 3), ("job_runs", "absent", 0, 0, 0)]


def test_text_files_with_columns_in_another_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"db_id,owner,job_name,logged,status\n1,SYS,J,{DAY} 01:00:00,FAILED\n")
    (tmp_path / "b.csv").write_text(f"logged,job_name,owner,db_id\n{DAY} 02:00:00,K,APP,2\nnever,L,APP,2\n")
    (tmp_path / "c.csv").write_text("")
    good, rejected = telemetry_load(spark, str(tmp_path), "job_runs", "csv")
    assert sorted((r.db_id, r.owner, r.job_name, r.logged.hour, r.status) for r in good.collect()) == [
        (1, "SYS", "J", 1, "FAILED"), (2, "APP", "K", 2, None)]
    assert [r.reason for r in rejected.collect()] == ["bad logged; missing logged"]


def test_an_audit_goes_on_without_some_exports(spark, tmp_path):
    raw, landed = str(tmp_path / "raw"), str(tmp_path / "landed")
    table(spark, "db_instances", [instance(), instance(db_id=2, host="")]).write.parquet(raw + "/db_instances.parquet")
    summary = land_exports(spark, raw, landed).where(F.col("status") != "absent").collect()
    assert [(r.entity, r.kept, r.top_reason) for r in summary] == [("db_instances", 1, "missing host")]
    assert Fleet(spark, landed).job_runs.count() == 0
    assert jobs.tablespace_capacity(spark, landed).count() == 0
    assert [r.severity for r in jobs.recovery_area_usage(spark, landed).collect()] == ["WARN"]
