"""Queries without a SQL statement, checked on small built inputs or by brute force."""

import datetime as dt
import os
import re

import pytest

from helpers import D1, D2, MIB, instance, table
from pyspark.sql import functions as F

from fleetscope.operators import features, findings, logs, memory
from fleetscope.operators.findings import FINDING_COLUMNS, finding_rows
from fleetscope.plans import report
from fleetscope.sources import Fleet
from fleetscope.sources.validate import conform


def test_licensed_options_gate_and_evidence(spark):
    def rows(entity, *found):
        return table(spark, entity, [dict(db_id=1, snap_date=D2) | r for r in found])

    inst = table(spark, "db_instances", [instance(snap_date=D1, major_version=10), instance(snap_date=D2)])
    used = rows("feature_usage", *[dict(name=n, version="19.0", detected=3, in_use=True) for n in (
        "Spatial", "In-Memory Column Store", "Heat Map", "Backup BASIC Compression", "SQL Plan Management",
        "Automatic SQL Tuning Advisor", "OLAP - Analytic Workspaces", "Data Mining", "Database Vault")])
    objects = rows("schema_objects", dict(kind="user", owner="MDSYS"),
                   dict(kind="table", owner="APP", name="A", detail="QUERY HIGH"))
    settings = rows("db_parameters", dict(scope="live", name="inmemory_size", value="0"),
                    dict(scope="live", name="log_archive_dest_2", value="SERVICE=x compression=enable"))
    parts = rows("db_segments", dict(owner="APP", name="P", type="TABLE PARTITION", tablespace="T", bytes=MIB))
    registry = rows("registry", dict(kind="option", id="Spatial", enabled=True),
                    dict(kind="option", id="OLAP", enabled=False), dict(kind="option", id="Data Mining"))
    got = {(r.snap_date, r.option): (r.installed, r.gated, r.used, r.severity) for r in features.licensed_option_usage(
        used, objects, settings, table(spark, "db_tablespaces", []), inst, parts, registry).collect()}
    assert len(got) == 2 * len(features.OPTION_RULES)
    assert got[(D1, "Data Mining")] == (None, False, False, "NA")          # release too old
    assert got[(D2, "Data Mining")] == (None, True, True, "ALERT")         # the registry does not say
    assert got[(D2, "Spatial")] == (True, True, True, "ALERT")
    assert got[(D2, "OLAP")] == (False, False, True, "NA")                 # option is off
    assert got[(D2, "Database Vault")] == (None, False, True, "NA")        # its schema is missing
    assert got[(D2, "In-Memory")] == (None, False, True, "NA")             # no area is set aside
    assert got[(D2, "Partitioning")] == (None, True, True, "ALERT")
    assert got[(D2, "Tuning Pack")] == (None, True, False, "OK")
    assert got[(D2, "Advanced Compression: tables")] == (None, True, False, "OK")
    assert got[(D2, "Advanced Compression: archives")] == (None, True, True, "ALERT")


@pytest.mark.parametrize("name, counts", [
    ("Automatic Workload Repository", True), ("SQL Access", True), ("ADDM", True), ("An AWR Report", True),
    ("AWR Baseline Template", True), ("SQL Tuning Advisor", True), ("Real-Time SQL Monitoring", True),
    ("SQL Performance Analyzer", True), ("EM Performance Page", True), ("SQL Access Advisor", False),
    ("Diagnostic Pack", False), ("My SQL Performance", False), ("Tuning", False)])
def test_management_pack_names(spark, name, counts):
    uses = table(spark, "feature_usage", [dict(db_id=1, snap_date=D1, name=name, version=v, detected=2)
                                          for v in ("12.1", "19.0", "19.0")])
    live = table(spark, "db_parameters", [dict(db_id=d, snap_date=D1, scope="live", name="enable_ddl_logging", value=" false ")
                                          for d in (1, 2)])
    got = {(r.db_id, r.item): (r.value, r.severity) for r in features.management_pack_usage(live, uses).collect()}
    assert got[(1, "pack_usage")] == (("4", "ALERT") if counts else ("0", "OK"))
    assert got[(2, "pack_usage")] == ("0", "OK") and got[(2, "ddl_logging")] == (" false ", "OK")
    assert got[(1, "pack_access")] == (None, "WARN")


def test_memory_summary_counts_every_allocation(spark):
    perf = table(spark, "perf_counters", [
        dict(db_id=d, snap_date=D1, source="sgastat", stat="bytes", qualifier=q, item=i, value=float(v * MIB))
        for d, q, i, v in ((1, None, "buffer_cache", 300), (1, "shared pool", "free memory", 20),
                           (1, "shared pool", "free memory", 20), (1, "large pool", "free memory", 5),
                           (1, "shared pool", "KGH: NO ACCESS", 71), (2, None, "buffer_cache", 8))]
        + [dict(db_id=1, snap_date=D1, source="sgainfo", stat="bytes", item="Maximum SGA Size", value=float(999 * MIB))])
    live = table(spark, "db_parameters", [dict(db_id=1, snap_date=D1, scope="stored", name="sga_target", value="2097152")])
    got = {(r.db_id, r.section, r.item): (float(r.mib), r.severity) for r in memory.memory_summary(perf, live).collect()}
    assert got == {(1, "sga", "SGA total"): (325.0, "INFO"), (1, "sga", "SGA without access"): (71.0, "ALERT"),
                   (2, "sga", "SGA total"): (8.0, "INFO"), (2, "sga", "SGA without access"): (0.0, "OK"),
                   (1, "area", "Maximum SGA Size"): (999.0, "INFO"), (1, "setting stored", "sga_target"): (2.0, "INFO")}


def test_incidents_shuffle_the_log_by_block_only(spark):
    """With nothing small enough to broadcast, log lines are still dealt out by database and block."""
    inst = table(spark, "db_instances", [instance()])
    lines = table(spark, "alert_lines", [dict(db_id=1, line_no=1, text="x")])
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = logs.alert_log_incident_digest(lines, inst)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by = [re.sub(r"#\d+L?|, \d+$", "", x) for x in dealt]
    assert "db_id, block" in by and not any("line_no" in x for x in by)


def test_findings_placeholder_and_rollup(spark):
    inst = table(spark, "db_instances", [instance(snap_date=D1), instance(db_id=2, snap_date=D1)])
    hit = spark.createDataFrame([(1, D1, "x", "1", "ALERT"), (1, D1, "y", "2", "WARN")],
                                "db_id long, snap_date date, subject string, value string, severity string")
    rows = [("storage", "check_a", finding_rows(hit, "storage", "check_a", "subject", "value", "severity")),
            ("log", "check_b", finding_rows(hit.limit(0), "log", "check_b", "subject", "value", "severity"))]
    out = findings.audit_findings(inst, rows)
    got = sorted((r.db_id, r.check, r.severity) for r in out.collect())
    assert got == [(1, "check_a", "ALERT"), (1, "check_a", "WARN"), (1, "check_b", "NA"),
                   (2, "check_a", "NA"), (2, "check_b", "NA")]
    roll = {(r.db_id, r.section): (r.alert, r.warn, r.na, r.total)
            for r in findings.fleet_severity_rollup(out).collect()}
    assert roll[(1, "storage")] == (1, 1, 0, 2) and roll[(2, "log")] == (0, 0, 1, 1)


def test_report_documents_escape_and_name(spark):
    inst = table(spark, "db_instances", [instance(snap_date=dt.date(2026, 3, 30), host="HOST1")])
    f = spark.createDataFrame([(1, dt.date(2026, 3, 30), "log", "log_incidents", "<b>ORA-1 & co</b>", "12.5", "WARN"),
                               (1, dt.date(2026, 3, 30), "information", "version_drift", "version", "19", "INFO")],
                              ", ".join(f"{c} {t}" for c, t in zip(FINDING_COLUMNS, [
                                  "long", "date", "string", "string", "string", "string", "string"])))
    doc = report.report_documents(f, inst, "fleet").first()
    assert doc.name == "fleet_DB1_host1_300326" and doc.findings == 2
    assert "&lt;b&gt;ORA-1 &amp; co&lt;/b&gt;" in doc.html
    assert doc.html.index("version_drift") < doc.html.index("log_incidents")
    assert ">12,5<" in doc.html


def test_long_reports_are_split_into_pages(spark):
    day = dt.date(2026, 3, 30)
    inst = table(spark, "db_instances", [instance(snap_date=day), instance(db_id=2, snap_date=day)])
    f = spark.range(3001).select(
        F.expr("if(id = 3000, 2, 1)").cast("long").alias("db_id"), F.lit(day).alias("snap_date"),
        F.expr("if(id % 3 = 0, 'cpu', 'schemas')").alias("section"), F.lit("check").alias("check"),
        F.format_string("object %05d", "id").alias("subject"), F.lit(None).cast("string").alias("value"),
        F.lit("INFO").alias("severity")).repartition(5)
    pages = report.report_documents(f, inst, page_bytes=20_000).orderBy("db_id", "page").collect()
    assert pages[-1].db_id == 2 and pages[-1].page == 1 and pages[-1].findings == 1
    first = pages[:-1]
    assert [p.page for p in first] == list(range(1, len(first) + 1)) and len(first) > 10
    assert max(len(p.html) for p in first) < 21_000
    assert first[1].name == first[0].name + "_2"
    found = [int(n) for p in first for n in re.findall(r"object (\d+)", p.html)]
    assert found == [i for i in range(3000) if i % 3 == 0] + [i for i in range(3000) if i % 3]


def test_conform_rejects_bad_rows(spark):
    # Made-up export rows for the test: one good, one with a bad number, one missing a key.
    raw = spark.createDataFrame([("1", "2026-03-02", "DATA", "PERMANENT", "ONLINE", "TRUE", ""),
                                 ("x", "2026-03-02", "DATA", "PERMANENT", "ONLINE", "n", "y"),
                                 ("1", "2026-03-02", "", "PERMANENT", "ONLINE", "0", None)],
                                "db_id string, snap_date string, tablespace string, contents string, "
                                "status string, bigfile string, encrypted string")
    good, bad = conform(raw, "db_tablespaces")
    g = good.collect()
    assert len(g) == 1 and g[0].bigfile is True and g[0].encrypted is None and g[0].db_id == 1
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad db_id; missing db_id", "missing tablespace"]


def test_log_size_matches_brute_force(spark, odd):
    f = Fleet(spark, odd)
    got = {r.db_id: r.bytes for r in logs.log_size_check(f.alert_lines).collect()}
    rows = {(r.db_id, r.line_no, r.text) for r in f.alert_lines.collect()}
    expect = {}
    for db, _, text in rows:
        expect[db] = expect.get(db, 0) + len(text.encode("utf-8")) + 1
    assert got == expect


def test_software_inventory_and_summary_run_on_odd(spark, odd):
    from fleetscope.plans import jobs
    inv = jobs.software_inventory(spark, odd)
    assert {r.kind for r in inv.select("kind").distinct().collect()} == {"patch", "component", "option"}
    assert jobs.memory_summary(spark, odd).filter(F.col("mib").isNotNull()).count() > 0
    assert os.path.isdir(odd)


def _like(text, pattern):
    """SQL LIKE as a Python full match: '%' any run of characters, '_' exactly one."""
    body = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(body, text, re.S) is not None


def _stamp(text):
    if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        try:
            return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    if re.match(logs.ENGLISH_STAMP.replace(r"\d", "[0-9]").replace(r"\s", "[ \t\n\r\f\v]"), text):
        try:
            return dt.datetime.strptime(" ".join(text[4:].split()), "%b %d %H:%M:%S %Y")
        except ValueError:
            return None
    return None


def _incidents_brute_force(lines, instances):
    """The incident digest computed line by line in plain Python."""
    names = {}
    for r in instances:
        names.setdefault(r.db_id, set()).add(f"({r.instance_name})")
    days = {}
    for r in instances:
        days.setdefault(r.db_id, set()).add(r.snap_date)
    start = {}
    for db, ds in days.items():
        ordered = sorted(ds)
        start[db] = ordered[-2] if len(ordered) > 1 else dt.date(ordered[-1].year, 1, 1)
    by_db = {}
    for db, no, text in set(lines):
        if text is None or len(text) > logs.MAX_LINE:
            continue
        by_db.setdefault(db, []).append((no, text.lstrip(" ") or None))
    digest = {}
    for db, rows in by_db.items():
        current = None
        for _, text in sorted(rows, key=lambda r: r[0]):
            if text is None:
                continue
            if any(_like(text.strip(" "), n) for n in names.get(db, ())):
                continue
            stamp = _stamp(text)
            if stamp is not None:
                current = stamp
                continue
            noise = any(_like(text.lower(), p.lower()) if ci else _like(text, p)
                        for p, ci in logs.NOISE_PATTERNS) or _like(text, logs.LOG_ALLOCATION_PATTERN)
            if noise or current is None or db not in start or current.date() < start[db]:
                continue
            low = text.lower()
            incident = ("ORA-" in text or "TNS-" in text or "checkpoint not complete" in low
                        or "create" in low or "drop" in low or "alter" in low
                        or low.startswith("shutting down") or low.startswith("instance terminated"))
            if incident:
                first, n = digest.get((db, current.date(), text), (current, 0))
                digest[(db, current.date(), text)] = (min(first, current), n + 1)
    return digest


@pytest.mark.parametrize("block_lines", [logs.BLOCK_LINES, 97])
def test_incident_digest_matches_brute_force(spark, odd, block_lines):
    f = Fleet(spark, odd)
    got = {(r.db_id, r.day, r.text): (r.first_ts, r.n)
           for r in logs.alert_log_incident_digest(f.alert_lines, f.instances, block_lines).collect()}
    lines = [(r.db_id, r.line_no, r.text) for r in f.alert_lines.collect()]
    expect = _incidents_brute_force(lines, f.instances.collect())
    assert expect and got == expect


def test_fleet_audit_run_writes_what_it_reports_and_reruns_cleanly(spark, odd, tmp_path):
    from fleetscope.plans import audit_run
    out = str(tmp_path / "run")
    index = audit_run.fleet_audit_run(spark, odd, out).collect()
    audits = {(r.db_id, r.snap_date) for r in Fleet(spark, odd).instances.select("db_id", "snap_date").collect()}
    assert sorted((r.db_id, r.snap_date) for r in index) == sorted(audits)
    written = spark.read.parquet(os.path.join(out, "findings")).select(*FINDING_COLUMNS)
    expect = audit_run.audit_findings(spark, odd)
    assert written.exceptAll(expect).count() == 0 and expect.exceptAll(written).count() == 0
    history_rows = spark.read.parquet(os.path.join(out, "history")).count()
    finding_rows_written = written.count()
    audit_run.fleet_audit_run(spark, odd, out)
    assert spark.read.parquet(os.path.join(out, "history")).count() == history_rows
    assert spark.read.parquet(os.path.join(out, "findings")).count() == finding_rows_written
