from helpers import D1, D2, D3, MIB, instance, table

from fleetscope.operators import history, storage


def ts_row(name, contents="PERMANENT", snap_date=D1, status="ONLINE", bigfile=False):
    return dict(db_id=1, snap_date=snap_date, tablespace=name, contents=contents, status=status,
                bigfile=bigfile, encrypted=False)


def file_row(fid, name, mib, max_mib=0, temp=False, snap_date=D1, blocks=None, autoextend=None):
    return dict(db_id=1, snap_date=snap_date, file_id=fid, path=f"/d/{name}_{fid}.dbf", tablespace=name,
                is_temp=temp, bytes=mib * MIB, blocks=blocks if blocks is not None else mib * 128,
                max_bytes=max_mib * MIB, autoextend=max_mib > 0 if autoextend is None else autoextend,
                increment_blocks=128)


def seg_row(name, mib, snap_date=D1, owner="APP", type_="TABLE", seg="T1"):
    return dict(db_id=1, snap_date=snap_date, owner=owner, name=seg, type=type_, tablespace=name,
                bytes=mib * MIB, blocks=mib * 128)


def test_mixed_files(spark):
    tss = table(spark, "db_tablespaces", [ts_row("DATA")])
    files = table(spark, "db_datafiles", [file_row(1, "DATA", 100), file_row(2, "DATA", 50, 300)])
    segs = table(spark, "db_segments", [seg_row("DATA", 120)])
    inst = table(spark, "db_instances", [instance()])
    r = storage.tablespace_capacity(tss, files, segs, inst).first()
    assert (float(r.max_mib), float(r.allocated_mib), float(r.used_mib), float(r.free_mib), r.severity) == \
        (400.0, 150.0, 120.0, 280.0, "OK")


def test_no_segments(spark):
    tss = table(spark, "db_tablespaces", [ts_row("DATA")])
    files = table(spark, "db_datafiles", [file_row(1, "DATA", 100)])
    segs = table(spark, "db_segments", [seg_row("OTHER", 1)])
    inst = table(spark, "db_instances", [instance()])
    r = storage.tablespace_capacity(tss, files, segs, inst).first()
    assert (float(r.used_mib), float(r.free_mib), r.severity) == (0.0, 100.0, "OK")


def test_file_band(spark):
    files = [file_row(i, "DATA", 10, 100, blocks=m * 128) for i, m in enumerate([71, 72, 88, 89])]
    df = storage.datafile_capacity(table(spark, "db_datafiles", files),
                                   table(spark, "db_tablespaces", [ts_row("DATA")]),
                                   table(spark, "db_instances", [instance()]))
    got = [r.severity for r in df.orderBy("file_id").collect()]
    assert got == ["OK", "WARN", "WARN", "ALERT"]


def test_bigfile_total_in_mib(spark):
    tss = table(spark, "db_tablespaces", [ts_row("BIG", bigfile=True), ts_row("SMALL")])
    files = table(spark, "db_datafiles", [file_row(1, "BIG", 2048), file_row(2, "SMALL", 100)])
    segs = table(spark, "db_segments", [seg_row("SMALL", 1)])
    r = storage.storage_totals(tss, files, segs, table(spark, "db_instances", [instance()])).first()
    assert float(r.max_mib) == 2148.0


def test_gap_and_new_tablespace(spark):
    inst = table(spark, "db_instances", [instance(snap_date=D1), instance(snap_date=D3)])
    tss = table(spark, "db_tablespaces", [ts_row("DATA", snap_date=D1), ts_row("DATA", snap_date=D3),
                                          ts_row("NEW", snap_date=D3)])
    files = table(spark, "db_datafiles", [file_row(1, "DATA", 100, snap_date=D1),
                                          file_row(1, "DATA", 150, snap_date=D3),
                                          file_row(2, "NEW", 10, snap_date=D3)])
    segs = table(spark, "db_segments", [seg_row("DATA", 5, snap_date=D1), seg_row("DATA", 5, snap_date=D3)])
    hist = history.snapshot_storage(tss, files, segs, inst)
    rows = {(r.snap_date, r.tablespace): r for r in history.tablespace_growth(hist).collect()}
    new = rows[(D3, "NEW")]
    assert new.is_new and new.d_allocated is None and new.allocated_severity == "NA"
    data = rows[(D3, "DATA")]
    assert (float(data.d_allocated), data.allocated_severity, data.used_severity) == (50.0, "WARN", "INFO")
    total = rows[(D3, None)]
    assert float(total.d_allocated) == 50.0
    first = rows[(D1, "DATA")]  # a first audit is compared with itself
    assert (first.is_new, float(first.d_allocated), float(first.d_used), first.used_severity) == (False, 0, 0, "INFO")
    assert float(rows[(D1, None)].d_used) == 0.0


def test_dropped_and_recreated_is_new(spark):
    days = [D1, D2, D3]
    inst = table(spark, "db_instances", [instance(snap_date=d) for d in days])
    tss = table(spark, "db_tablespaces", [ts_row("X", snap_date=D1), ts_row("X", snap_date=D3),
                                          ts_row("Y", snap_date=D2)])
    files = table(spark, "db_datafiles", [file_row(1, "X", 10, snap_date=D1), file_row(1, "X", 10, snap_date=D3),
                                          file_row(2, "Y", 10, snap_date=D2)])
    segs = table(spark, "db_segments", [seg_row("Y", 1, snap_date=D2)])
    hist = history.snapshot_storage(tss, files, segs, inst)
    rows = {(r.snap_date, r.tablespace): r for r in history.tablespace_growth(hist).collect()}
    assert rows[(D3, "X")].is_new
    dropped = storage.dropped_tablespaces(tss).collect()
    assert sorted((r.snap_date, r.tablespace) for r in dropped) == [(D2, "X"), (D3, "Y")]


def test_segment_classes(spark):
    segs = table(spark, "db_segments", [seg_row("DATA", 4, type_="TABLE PARTITION"),
                                        seg_row("DATA", 4, type_="TABLE PARTITION"),
                                        seg_row("DATA", 2, type_="INDEX", seg="I1"),
                                        seg_row("DATA", 8, owner="SYS", seg="S1")])
    got = {r.cls: float(r.mib) for r in storage.segment_class_growth(segs).collect()}
    assert got == {"TAB": 4.0, "IND": 2.0, "AUT": 0.0}
    from fleetscope.operators.schema import schema_footprint
    fp = schema_footprint(segs).first()
    assert (fp.n_tables, fp.n_others, float(fp.mib_others)) == (0, 1, 4.0)
