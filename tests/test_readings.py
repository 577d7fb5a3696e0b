"""Hand-computed cases for checks over single readings, compile errors and grade bands."""

from fleetscope.operators import readings, schema, storage
from helpers import D1, D2, MIB, instance, table

GIB = 1024 * MIB


def key(**kw):
    return dict(db_id=1, snap_date=D1) | kw


def test_redo_file_status(spark):
    members = [key(group_id=1, path="/a", type="ONLINE"), key(group_id=1, path="/a", type="ONLINE"),
               key(group_id=1, path="/b", type="ONLINE", status="STALE"),
               key(group_id=9, path="/c", type="STANDBY", status="INVALID")]
    groups = [key(kind="redo_group", id=1, amount=50 * MIB, state="ONLINE")]
    got = {r.path: (r.size_mib and float(r.size_mib), r.severity, r.type_severity) for r in readings.redo_file_status(
        table(spark, "redo_members", members), table(spark, "audit_readings", groups)).collect()}
    assert got == {"/a": (50.0, "OK", "OK"), "/b": (50.0, "WARN", "OK"), "/c": (None, "ALERT", "WARN")}


def test_log_wait_sessions(spark):
    rows = [key(kind="session_wait", id=i, name=n, state=s, amount=3) for i, (n, s) in enumerate(
        [("log file sync", "WAITING"), ("log file sync", "WAITED KNOWN TIME"), ("db file read", "WAITING")])]
    assert [r.sid for r in readings.log_wait_sessions(table(spark, "audit_readings", rows)).collect()] == [0]


def test_full_scan_ratio(spark):
    files = [key(file_id=i, path=f"/{i}", tablespace=t, is_temp=False) for i, t in enumerate(["DATA", "UNDO1", "SYSTEM", "DATA"])]
    spaces = [key(tablespace="UNDO1", contents="UNDO"), key(tablespace="DATA", contents="PERMANENT")]
    reads = [key(kind="file_reads", id=i, amount=20, total=t) for i, t in enumerate([100, 100, 100, 0])]
    got = {r.file_id: (r.pct, r.severity) for r in readings.full_scan_ratio(
        table(spark, "db_datafiles", files), table(spark, "db_tablespaces", spaces), table(spark, "audit_readings", reads)).collect()}
    assert got == {0: (80.0, "ALERT"), 3: (-1900.0, "OK")}


def test_recovery_area(spark):
    rows = [dict(db_id=i, snap_date=D1, kind="recovery_area", id=0, name=n, total=10 * GIB, amount=u * GIB)
            for i, n, u in ((1, "+FRA", 5), (2, "+FRA", 7), (3, "+FRA", 10), (4, None, 0))]
    got = {r.db_id: (r.used_gib, r.severity) for r in readings.recovery_area_usage(
        table(spark, "audit_readings", rows), table(spark, "db_instances", [instance(i) for i in range(1, 6)])).collect()}
    assert got == {1: (5.0, "OK"), 2: (7.0, "WARN"), 3: (10.0, "ALERT"), 4: (0.0, "WARN"), 5: (None, "WARN")}


def test_memory_advice_curve(spark):
    points = [key(snap_date=d, kind=k, id=size, factor=size / 400, amount=9) for d in (D1, D2)
              for k in ("sga_advice", "memory_advice") for size in (200, 400)]
    params = [key(snap_date=d, scope="live", name=n, value=v) for d in (D1, D2)
              for n, v in (("db_cache_advice", "ON"), ("memory_target", "0"))]
    inst = table(spark, "db_instances", [instance(snap_date=D1), instance(snap_date=D2, major_version=10)])
    got = readings.memory_advice(table(spark, "audit_readings", points), table(spark, "db_parameters", params), inst).collect()
    assert {(r.snap_date, r.curve, r.size_mib, r.is_current) for r in got} == {(D1, "SGA", 200, False), (D1, "SGA", 400, True)}


def test_first_compile_error_with_source(spark):
    thing = dict(owner="APP", name="P", type="PROCEDURE")
    rows = [key(kind="source", line=2, sequence=2, position=0, text="  x := y;\n", **thing),
            key(kind="error", line=2, sequence=1, position=5, text=" bad y ", **thing),
            key(kind="error", line=1, sequence=2, position=1, text="later", **thing),
            key(kind="error", line=0, sequence=1, position=0, text="view", owner="APP", name="V", type="VIEW"),
            key(kind="error", line=1, sequence=1, position=1, text="gone", owner="APP", name="BIN$1", type="TRIGGER")]
    got = {(r.name, r.line, r.position, r.source, r.message) for r in schema.compile_errors(table(spark, "code_lines", rows)).collect()}
    assert got == {("P", 2, 4, "x := y;", "bad y"), ("V", 0, -1, None, "view")}


def test_lower_band_edge_is_a_warning(spark):
    """70 per cent of 1,024 MiB is the band's lower end; for a file it is 72 per cent."""
    block = 8192
    inst = table(spark, "db_instances", [instance()])
    space = table(spark, "db_tablespaces", [key(tablespace="T", contents="PERMANENT", status="ONLINE", bigfile=False)])
    used = round(737.28 * MIB / block)
    files = table(spark, "db_datafiles", [key(file_id=1, path="/t", tablespace="T", is_temp=False, bytes=used * block, blocks=used,
                                              max_bytes=1024 * MIB, autoextend=True, increment_blocks=1)])
    segment = round(716.8 * MIB / block)
    segments = table(spark, "db_segments", [key(owner="A", name="S", type="TABLE", tablespace="T", bytes=segment * block, blocks=segment)])
    assert storage.tablespace_capacity(space, files, segments, inst).first().severity == "WARN"
    assert storage.datafile_capacity(files, space, inst).first().severity == "WARN"
