import datetime as dt

from helpers import D1, D2, D3, instance, table

from fleetscope.operators import history
from fleetscope.plans.history_table import HistoryTable


def hist_rows(spark, rows):
    return spark.createDataFrame(rows, history.HISTORY_SCHEMA)


def row(db, day, kind, obj, total=0, value=None):
    from decimal import Decimal
    return (db, day, kind, obj, Decimal(total), Decimal(0), value)


def test_upsert_replaces_day_kind_and_is_idempotent(spark):
    old = hist_rows(spark, [row(1, D1, "TBS", "A", 10), row(1, D1, "TBS", "B", 20),
                            row(2, D1, "TBS", "A", 5), row(1, D1, "FIL", "/f1")])
    batch = hist_rows(spark, [row(1, D1, "TBS", "A", 11), row(1, D1, "TBS", "A", 11)])
    once = history.history_upsert(old, batch)
    twice = history.history_upsert(once, batch)
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in twice.collect())
    keys = sorted((r.db_id, r.kind, r.object, float(r.total)) for r in once.collect())
    assert keys == [(1, "FIL", "/f1", 0.0), (1, "TBS", "A", 11.0), (2, "TBS", "A", 5.0)]


def test_history_table_rerun_keeps_one_copy(spark, tmp_path):
    table_ = HistoryTable(spark, str(tmp_path / "history"))
    first = hist_rows(spark, [row(1, D1, "TBS", "A", 10), row(2, D1, "TBS", "A", 7)])
    table_.upsert(first)
    batch = hist_rows(spark, [row(1, D1, "TBS", "A", 12)])
    table_.upsert(batch)
    after = sorted((r.db_id, float(r.total)) for r in table_.upsert(batch).collect())
    assert after == [(1, 12.0), (2, 7.0)]


def test_previous_audit_and_first(spark):
    inst = table(spark, "db_instances", [instance(snap_date=D1), instance(snap_date=D1, instance_name="db1b"),
                                         instance(snap_date=D3), instance(db_id=2, snap_date=D2)])
    got = sorted(tuple(r) for r in history.previous_audit(inst).collect())
    assert got == [(1, D1, None, True), (1, D3, D1, False), (2, D2, None, True)]


def test_parameter_drift_null_safe(spark):
    # {a=1, b=2, d=NULL} -> {a=3, c=4, d=5}
    inst = table(spark, "db_instances", [instance(snap_date=D1), instance(snap_date=D2)])
    init = hist_rows(spark, [row(1, D1, "INIT", "a", value="1"), row(1, D1, "INIT", "b", value="2"),
                             row(1, D1, "INIT", "d"), row(1, D2, "INIT", "a", value="3"),
                             row(1, D2, "INIT", "c", value="4"), row(1, D2, "INIT", "d", value="5")])
    got = {(r.snap_date, r.name): (r.change, r.old_value, r.new_value)
           for r in history.parameter_drift(init, inst).collect()}
    assert got[(D2, "a")] == ("changed", "1", "3")
    assert got[(D2, "b")] == ("reset", "2", None)
    assert got[(D2, "c")] == ("added", None, "4")
    assert got[(D2, "d")] == ("changed", None, "5")
    assert got[(D1, "a")][0] == "added" and len([k for k in got if k[0] == D1]) == 3


def test_memory_growth_first_audit_gives_nothing(spark):
    h = hist_rows(spark, [row(1, D1, "SGA", "SGA", 100), row(1, D2, "SGA", "SGA", 120),
                          row(2, D2, "SGA", "SGA", 50)])
    got = [(r.db_id, r.snap_date, float(r.d_total), r.total_severity) for r in history.memory_growth(h).collect()]
    assert got == [(1, D2, 20.0, "WARN")]


def test_version_drift(spark):
    inst = table(spark, "db_instances", [instance(snap_date=D1, major_version=12),
                                         instance(snap_date=D2, major_version=19),
                                         instance(snap_date=D3, major_version=19)])
    got = sorted((r.snap_date, r.old_version, r.severity) for r in history.version_drift(inst).collect())
    assert got == [(D1, None, "INFO"), (D2, 12, "ALERT"), (D3, 19, "INFO")]


def test_consolidate_later_export_wins(spark):
    legacy = spark.createDataFrame([(1, D1, "tbs", "A", 10.0, 1.0, "x")],
                                   "db_id long, snap_date date, kind string, name string, total double, used double, collected_by string")
    current = hist_rows(spark, [row(1, D1, "TBS", "A", 12), row(1, D2, "TBS", "A", 13)])
    got = sorted((r.snap_date, float(r.total)) for r in history.history_consolidate(legacy, current).collect())
    assert got == [(D1, 12.0), (D2, 13.0)]
    only_old = history.history_consolidate(legacy).first()
    assert (only_old.kind, only_old.object, only_old.value) == ("TBS", "A", None)
    assert isinstance(only_old.snap_date, dt.date)
