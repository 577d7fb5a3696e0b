"""Events and the audits that cover them, against plain comparisons of all with all."""

import datetime as dt
import re

import pytest
from helpers import instance, table
from pyspark.sql import functions as F

from fleetscope.operators import findings, logs, redo, workload
from fleetscope.operators.common import audit_periods
from fleetscope.sources import Fleet


@pytest.fixture(scope="module")
def fleet(spark, odd):
    f = Fleet(spark, odd)
    return f, audit_periods(f.instances, F.lit("2026-03-31").cast("timestamp_ntz"))


def first_day(period, look_back):
    start = period.end_day - dt.timedelta(days=look_back - 1)
    return min(start, period.start_day or start)


def test_latest_runs(fleet):
    f, periods = fleet
    runs = {(r.db_id, r.owner, r.job_name, r.logged, r.status) for r in f.job_runs.collect()}
    expect = set()
    for p in periods.collect():
        for job in {r[:3] for r in runs if r[0] == p.db_id}:
            covered = [r for r in runs if r[:3] == job and r[3] and first_day(p, 7) <= r[3].date() <= p.end_day]
            last = max((r[3] for r in covered), default=None)
            expect |= {(p.snap_date, *job, *r[3:]) for r in covered if r[3] == last} or {(p.snap_date, *job, None, None)}
    got = workload.audited_job_status(f.job_runs, periods)
    assert {(r.snap_date, r.db_id, r.owner, r.job_name, r.last_run, r.last_status) for r in got.collect()} == expect


def test_last_runs_of_days_give_the_same_latest_status(spark, fleet):
    f, periods = fleet
    # Made-up runs: two end in the last second of a day with different results, the others are older.
    more = table(spark, "job_runs", [
        dict(db_id=periods.first().db_id, owner="SYS", job_name="STATS", logged=dt.datetime(2026, 3, 1, hour), status=status)
        for hour, status in [*((h, "SUCCEEDED") for h in range(24)), (23, "FAILED"), (23, None)]])
    runs = f.job_runs.unionByName(more)
    last = workload.last_runs_of_days(runs)
    assert last.filter("job_name = 'STATS'").join(more, ["db_id", "job_name"], "left_semi").count() == 3
    for full, short in ((workload.audited_job_status(runs, periods), workload.audited_job_status(last, periods)),
                        (workload.stats_job_status(runs, f.instances), workload.stats_job_status(last, f.instances))):
        assert full.count() and not full.exceptAll(short).count() and not short.exceptAll(full).count()


def test_switch_days(fleet):
    f, periods = fleet
    days = {}
    for r in {(r.db_id, r.first_change): r for r in f.redo_switches.collect()}.values():
        days[r.db_id, r.first_time.date()] = days.get((r.db_id, r.first_time.date()), 0) + 1
    expect = {(p.db_id, p.snap_date, day, n) for p in periods.collect() for (db, day), n in days.items()
              if db == p.db_id and first_day(p, 30) <= day <= p.end_day}
    got = redo.audited_switches_per_day(f.redo_switches, periods).collect()
    assert {(r.db_id, r.snap_date, r.day, r.n) for r in got} == expect and len(got) == len(expect)


def test_runs_never_meet_every_audit(fleet):
    """Job runs are reduced to days before audits join them."""
    f, periods = fleet
    plan = workload.audited_job_status(f.job_runs, periods)._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join Inner, (db_id" in line]
    assert len(joined) == 1 and "Aggregate [db_id" in plan


def test_incidents_read_the_log_once(spark):
    # Made-up log lines.
    lines = table(spark, "alert_lines", [dict(db_id=1, line_no=i, text=t) for i, t in enumerate(
        ["2026-03-02T10:00:00", "  ORA-00600: internal error", " ", "  ARC0: routine", "ORA-00600: internal error"])])
    inst = table(spark, "db_instances", [instance()])
    periods = audit_periods(inst, F.lit("2026-04-01 00:00:00").cast("timestamp_ntz"))
    found = logs.audited_incidents(lines, inst, periods)
    assert [(r.text, r.n) for r in found.collect()] == [("ORA-00600: internal error", 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*REPARTITION_BY_COL", plan)


def test_english_stamps(spark):
    # Made-up stamp lines, with and without trailing white space.
    texts = ["Mon Mar  2 10:15:00 2026", "Tue Dec 29 23:59:59 2026 \t ", "Tue Feb   3 01:02:03 2026", "Mon Mar 2 10:15 2026",
             "Sat Feb 31 10:15:00 2026", "Mon morning"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(logs.parse_stamp("text")).collect()
    assert [r[0] for r in got] == [dt.datetime(2026, 3, 2, 10, 15), dt.datetime(2026, 12, 29, 23, 59, 59),
                                   dt.datetime(2026, 2, 3, 1, 2, 3), None, None, None]


def test_only_stamps_and_possible_incidents_are_shuffled(spark):
    """The log's routine and other messages are left where they were read."""
    lines = table(spark, "alert_lines", [dict(db_id=1, line_no=1, text="x")])
    plan = logs.alert_log_incident_digest(lines, table(spark, "db_instances", [instance()]))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RepartitionByExpression"):]
    assert "checkpoint not complete" in below and "Undo Segment" in plan and "Undo Segment" not in below


def test_placeholders_leave_findings_unsorted(spark):
    inst = table(spark, "db_instances", [instance()])
    found = spark.createDataFrame([], "db_id long, snap_date date, section string, check string, subject string, value string, severity string")
    out = findings.with_placeholders(found, inst, [("log", "log_size")])
    assert [(r.check, r.severity) for r in out.collect()] == [("log_size", "NA")]
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString()
