import datetime as dt

from helpers import D1, MIB, instance, table
from pyspark.sql import functions as F

from fleetscope.operators import findings, logs, memory, redo, schema, workload
from fleetscope.operators.common import audit_periods
from fleetscope.plans import audit_run
from fleetscope.sources import Fleet
from fleetscope.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def switch(db, first, nxt, at):
    return dict(db_id=db, first_time=at, first_change=first, switch_change=nxt)


def test_broken_chain(spark):
    sw = table(spark, "redo_switches", [switch(1, 1, 2, T0), switch(1, 2, 3, T0 + dt.timedelta(minutes=10)),
                                        switch(1, 4, 5, T0 + dt.timedelta(hours=1)),
                                        switch(1, 4, 5, T0 + dt.timedelta(hours=1))])
    gap = redo.switch_interval_stats(sw).first()
    assert (gap.min_s, gap.max_s, gap.avg_s) == (600.0, 600.0, 600.0)
    assert redo.switch_daily_average(sw).first().avg_per_day == 1


def test_busy_day(spark):
    rows = [switch(1, i, i + 1, T0 + dt.timedelta(minutes=i)) for i in range(120)]
    rows += [switch(1, 1000 + i, 1001 + i, T0 + dt.timedelta(days=1, minutes=i)) for i in range(121)]
    got = {r.day: (r.n, r.severity)
           for r in redo.switches_per_day(table(spark, "redo_switches", rows), dt.datetime(2026, 3, 3)).collect()}
    assert got == {dt.date(2026, 3, 1): (120, "OK"), dt.date(2026, 3, 2): (121, "WARN")}


def stmt(addr, executions, elapsed, gets=10_000):
    return dict(db_id=1, snap_date=D1, address=addr, text="select 1", command_type=3,
                executions=executions, parse_calls=1, sorts=0, disk_reads=0, elapsed_us=elapsed,
                buffer_gets=gets)


def test_statement_filter_and_zero_executions(spark):
    st = table(spark, "sql_areas", [stmt("A", 0, 5000), stmt("B", 50, 5000), stmt("C", 51, 5000)])
    assert [r.address for r in workload.top_costly_statements(st).collect()] == ["C"]


def test_top_k_keeps_costliest_first(spark):
    st = table(spark, "sql_areas", [stmt(f"S{i:02d}", 100, 10_000 * (i + 1), gets=100_000) for i in range(25)])
    got = workload.top_costly_statements(st).orderBy("rank").collect()
    assert len(got) == 20 and got[0].address == "S24" and got[0].rank == 1


def test_hard_parse_shares(spark):
    rows = []
    users = {4: "AUDIT_RO", 5: "CHECKER", 6: "Checker"}
    for sid, hard in ((1, 10), (2, 11), (3, 20), (4, 90), (5, 90), (6, 10)):
        for stat, v in (("parse count (hard)", hard), ("parse count (total)", 100)):
            rows.append(dict(db_id=1, snap_date=D1, source="session_stat", qualifier=users.get(sid, "APP"), item=str(sid),
                             stat=stat, value=float(v)))
    perf = table(spark, "perf_counters", rows)
    inst = table(spark, "db_instances", [instance(), instance(instance_name="db1b", audit_user="CHECKER"),
                                         instance(db_id=2, audit_user="APP")])
    got = {r.sid: r.severity for r in workload.top_hard_parse_sessions(perf, inst).collect()}
    assert got == {1: "OK", 2: "WARN", 3: "ALERT", 6: "OK"}


def line(no, text, db=1):
    return dict(db_id=db, line_no=no, text=text)


def test_log_formats_and_fill_across_blocks(spark):
    raw = table(spark, "alert_lines", [
        line(1, "orphan before any stamp"),
        line(2, "2024-01-15T08:00:00.5+01:00"), line(3, "ORA-00600: internal error"),
        line(4, "   "), line(5, "Mon Jan 15 09:00:00 2024"), line(6, "  ORA-01555 snapshot too old\r"),
        line(7, "x" * 2001), line(8, "Tue Jan  2 10:00:00 2024"), line(9, "create tablespace T"),
        line(9, "create tablespace T")])
    for block in (2, 3, 1 << 16):
        got = {r.line_no: (r.ts, r.text) for r in logs.log_timestamp_fill(logs.log_lines_load(raw), block).collect()}
        assert got == {3: (dt.datetime(2024, 1, 15, 8), "ORA-00600: internal error"),
                       6: (dt.datetime(2024, 1, 15, 9), "ORA-01555 snapshot too old\r"),
                       9: (dt.datetime(2024, 1, 2, 10), "create tablespace T")}, block


def test_repeats_counted_per_day(spark):
    # One error three times on a day and once the next.
    texts = ["2026-03-01T01:00:00", "ORA-00060 deadlock", "2026-03-01T02:00:00", "ORA-00060 deadlock",
             "2026-03-01T03:00:00", "ORA-00060 deadlock", "2026-03-02T01:00:00", "ORA-00060 deadlock"]
    raw = table(spark, "alert_lines", [line(i + 1, t) for i, t in enumerate(texts)])
    inst = table(spark, "db_instances", [instance(snap_date=D1)])
    msgs = logs.log_timestamp_fill(logs.log_lines_load(raw), per_database=logs.digest_start(inst))
    got = sorted((r.day, r.n, r.first_ts) for r in logs.log_incidents(logs.log_daily_digest(msgs)).collect())
    assert got == [(dt.date(2026, 3, 1), 3, dt.datetime(2026, 3, 1, 1)), (dt.date(2026, 3, 2), 1, dt.datetime(2026, 3, 2, 1))]


def test_noise_filter(spark):
    raw = table(spark, "alert_lines", [line(1, "Thread 1 advanced to log sequence 5 (LGWR switch)"),
                                       line(2, "Thread 2 cannot allocate new log, sequence 7"),
                                       line(3, "BEGIN BACKUP of tablespace"), line(4, "(db1)"),
                                       line(5, "ORA-00600: internal error"), line(6, "")])
    inst = table(spark, "db_instances", [instance()])
    kept = logs.log_noise_filter(logs.log_lines_load(raw), inst)
    assert [r.line_no for r in kept.collect()] == [5]


def test_index_usage_cases(spark):
    objs = [dict(db_id=1, snap_date=D1, kind="index", owner="APP", name=n, ref_owner="APP", ref_name="T")
            for n in ("NOUSAGE", "NULLCOUNT", "ZERO")]
    objs += [dict(db_id=1, snap_date=D1, kind="index_usage", owner="APP", name="NULLCOUNT", num_value=None),
             dict(db_id=1, snap_date=D1, kind="index_usage", owner="APP", name="ZERO", num_value=0)]
    segs = [dict(db_id=1, snap_date=D1, owner="APP", name=n, type="INDEX", tablespace="IDX", bytes=MIB, blocks=128)
            for n in ("NOUSAGE", "NULLCOUNT", "ZERO")]
    got = schema.unused_indexes(table(spark, "schema_objects", objs), table(spark, "db_segments", segs),
                                table(spark, "db_instances", [instance()]))
    assert sorted(r.name for r in got.collect()) == ["NOUSAGE", "NULLCOUNT"]


def test_pools(spark):
    perf = [dict(db_id=1, snap_date=D1, source="sgastat", qualifier="large pool", item=i, stat="bytes",
                 value=float(m * MIB)) for i, m in (("PX msg pool", 16), ("free memory", 48))]
    params = [dict(db_id=1, snap_date=D1, scope="live", name="large_pool_size", value=str(64 * MIB),
                   is_default=False)]
    got = {r.pool: r for r in memory.pool_usage(table(spark, "perf_counters", perf),
                                                table(spark, "db_parameters", params)).collect()}
    large = got["large pool"]
    assert (float(large.total_mib), float(large.used_mib), float(large.free_mib)) == (64.0, 16.0, 48.0)


def test_job_last_status_keeps_ties_and_jobs_without_runs(spark):
    as_of = dt.datetime(2026, 3, 10)
    runs = [dict(db_id=1, owner="APP", job_name="J", logged=as_of - dt.timedelta(hours=1), status="FAILED"),
            dict(db_id=1, owner="APP", job_name="J", logged=as_of - dt.timedelta(hours=1), status="SUCCEEDED"),
            dict(db_id=1, owner="APP", job_name="J", logged=as_of - dt.timedelta(days=2), status="SUCCEEDED"),
            dict(db_id=1, owner="APP", job_name="OLD", logged=as_of - dt.timedelta(days=30), status="FAILED")]
    got = sorted((r.job_name, r.last_status or "", r.severity)
                 for r in workload.job_last_status(table(spark, "job_runs", runs), as_of).collect())
    assert got == [("J", "FAILED", "WARN"), ("J", "SUCCEEDED", "OK"), ("OLD", "", "NA")]


def _like_brute(text: str, pattern: str) -> bool:
    """SQL LIKE by plain recursion: '%' any run of characters, '_' exactly one."""
    if not pattern:
        return not text
    head, rest = pattern[0], pattern[1:]
    if head == "%":
        return any(_like_brute(text[i:], rest) for i in range(len(text) + 1))
    if not text:
        return False
    return (head == "_" or head == text[0]) and _like_brute(text[1:], rest)


def test_noise_patterns_match_like_semantics(spark):
    texts = []
    for pattern, _ in logs.NOISE_PATTERNS + ((logs.LOG_ALLOCATION_PATTERN, False),):
        filled = pattern.replace("%", " x ").replace("_", "Z").strip()
        texts += [filled, filled.upper(), filled.lower(), "pre " + filled, filled[:-1],
                  filled.replace(" x ", "\n"), filled[1:]]
    texts += ["Current log# 1 seq# 2", "Private_strands", "PrivateXstrands", "Privatestrands",
              "ARC:", "ARC9: started", "Thread 12 cannot allocate new log, sequence 3", "", None]
    rows = [dict(db_id=1, line_no=i, text=t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "db_id long, line_no long, text string")
    got = {r.line_no: r.noise for r in df.select("line_no", logs.is_noise("text").alias("noise")).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i] is None
            continue
        want = any(_like_brute(t.lower(), p.lower()) if ci else _like_brute(t, p)
                   for p, ci in logs.NOISE_PATTERNS) or _like_brute(t, logs.LOG_ALLOCATION_PATTERN)
        assert got[i] == want, (t, got[i], want)


def test_stats_job_status_keeps_system_statistics_jobs_only(spark):
    as_of = dt.datetime(2026, 3, 10)
    runs = [dict(db_id=1, owner="SYS", job_name="GATHER_STATS_JOB", logged=as_of - dt.timedelta(hours=2),
                 status="SUCCEEDED"),
            dict(db_id=1, owner="SYS", job_name="AUTO_SPACE_ADVISOR_JOB", logged=as_of - dt.timedelta(days=1),
                 status="FAILED"),
            dict(db_id=1, owner="SYS", job_name="nightly_stats_refresh", logged=as_of - dt.timedelta(days=20),
                 status="SUCCEEDED"),
            dict(db_id=1, owner="SYS", job_name="PURGE_LOG", logged=as_of - dt.timedelta(hours=1),
                 status="FAILED"),
            dict(db_id=1, owner="APP", job_name="APP_STATS", logged=as_of - dt.timedelta(hours=1),
                 status="FAILED")]
    got = sorted((r.job_name, r.last_status or "", r.severity)
                 for r in workload.stats_job_status(
                     table(spark, "job_runs", runs), table(spark, "db_instances", [
                         instance(snap_date=as_of.date()), instance(snap_date=dt.date(2026, 3, 8))])).collect())
    # At the later audit all have run, long ago or not; at the earlier one only the oldest had.
    assert got == [("AUTO_SPACE_ADVISOR_JOB", "", "NA"), ("AUTO_SPACE_ADVISOR_JOB", "FAILED", "WARN"),
                   ("GATHER_STATS_JOB", "", "NA"), ("GATHER_STATS_JOB", "SUCCEEDED", "OK"),
                   ("nightly_stats_refresh", "SUCCEEDED", "OK"), ("nightly_stats_refresh", "SUCCEEDED", "OK")]


def test_events_belong_to_the_audits_that_cover_them(spark, tmp_path):
    """Two audits a fortnight apart and one long after: each has its own incidents, switches, job states and log size."""
    days = [dt.date(2026, 1, 5), dt.date(2026, 1, 19), dt.date(2026, 3, 30)]
    # Invented log lines, one incident before each audit.
    lines = [line for day, error in (("2026-01-04", "ORA-00001"), ("2026-01-12", "ORA-00002"), ("2026-02-01", "ORA-00003"))
             for line in (f"{day}T10:00:00.000000+00:00", error)]
    at = [dt.datetime(2026, 1, 4, 5), dt.datetime(2026, 1, 12, 5), dt.datetime(2026, 2, 1, 5)]
    tables = {
        "db_instances": [instance(1, d) for d in days],
        "alert_lines": [dict(db_id=1, line_no=i, text=t) for i, t in enumerate(lines, 1)],
        "redo_switches": [switch(1, i, i + 1, t) for i, t in enumerate(at)],
        "job_runs": [dict(db_id=1, owner="APP", job_name="J", logged=t, status=s)
                     for t, s in zip(at, ("SUCCEEDED", "FAILED", "SUCCEEDED"))],
    }
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).write.parquet(f"{tmp_path}/{name}.parquet")
    f = Fleet(spark, str(tmp_path))
    periods = audit_periods(f.instances, F.lit("2026-03-31").cast("timestamp_ntz"))
    found = [r for group in audit_run.log_checks(f, periods) for r in findings.audit_findings(f.instances, group).collect()]

    def of(check):
        return [sorted((r.subject, r.severity) for r in found if r.check == check and r.snap_date == d) for d in days]

    assert of("log_incidents") == [[("ORA-00001", "WARN")], [("ORA-00002", "WARN")], [("ORA-00003", "WARN")]]
    assert of("switches_per_day") == [[("2026-01-04", "OK")], [("2026-01-04", "OK"), ("2026-01-12", "OK")], [("2026-02-01", "OK")]]
    assert of("job_last_status") == [[("APP.J", "OK")], [("APP.J", "WARN")], [("APP.J", "OK")]]
    sizes = {r.snap_date: r.bytes for r in logs.audited_log_size(f.alert_lines, periods).collect()}
    assert sizes == {d: sum(len(t) + 1 for t in lines[:2 * (i + 1)]) for i, d in enumerate(days)}
