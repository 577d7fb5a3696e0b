"""Each stream, fed file by file and resumed from its checkpoint, equals its batch form."""

import datetime as dt
import os
import re

from helpers import table
from pyspark.sql import functions as F

from fleetscope.operators import logs, redo
from fleetscope.operators.history import HISTORY_SCHEMA
from fleetscope.plans import jobs
from fleetscope.plans.history_table import HistoryTable
from fleetscope.sources import Fleet
from fleetscope.streaming import history_stream, log_digest_stream, switch_rate_stream


def land(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files in ``order`` (one write per piece, so one file each)."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.select(F.percentile_approx(order, [i / pieces for i in range(1, pieces)])).first()[0]
    edges = [None] + list(bounds) + [None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_switch_rate_stream(spark, odd, tmp_path):
    root = str(tmp_path / "landing")
    f = Fleet(spark, odd)
    land(f.redo_switches, os.path.join(root, "redo_switches.parquet"), 4, "first_time")
    out = str(tmp_path / "out")
    streamed = switch_rate_stream.run_switch_rate(spark, root, out, max_files=1)
    batch = (redo.distinct_switches(f.redo_switches)
             .groupBy("db_id", F.to_date("first_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("severity", F.when(F.col("n") > 120, "WARN").otherwise("OK")))
    assert as_set(streamed) == as_set(batch)
    again = switch_rate_stream.run_switch_rate(spark, root, out, max_files=1)
    assert as_set(again) == as_set(batch)


def test_switch_rate_stream_lets_each_database_go_at_its_own_pace(spark, tmp_path):
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    folder = os.path.join(root, "redo_switches.parquet")

    def land_switches(*found):
        rows = [dict(db_id=d, first_time=dt.datetime(2026, 3, day, 23), first_change=c, switch_change=c + 1)
                for d, day, c in found]
        table(spark, "redo_switches", rows).coalesce(1).write.mode("append").parquet(folder)
        return {(r.db_id, r.day.day): r.n for r in switch_rate_stream.run_switch_rate(spark, root, out).collect()}

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # log times are local to their server
    try:
        assert land_switches((1, 20, 1), (1, 21, 2), (1, 25, 3)) == {(1, 20): 1, (1, 21): 1, (1, 25): 1}
        closed = spark.read.parquet(os.path.join(out, "days"))
        assert {r.day.day for r in closed.collect()} == {20, 21}
        # A database whose export is weeks behind, a copy, a switch of an open day and one of a closed day.
        found = land_switches((2, 2, 1), (2, 2, 2), (2, 9, 3), (1, 25, 3), (1, 24, 4), (1, 20, 5))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {(1, 20): 1, (1, 21): 1, (1, 24): 1, (1, 25): 1, (2, 2): 2, (2, 9): 1}


def whole_digest(lines):
    return log_digest_stream.digest(logs.log_timestamp_fill(logs.log_lines_load(lines)))


def test_log_digest_stream_takes_lines_in_any_order(spark, odd, tmp_path):
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines = Fleet(spark, odd).alert_lines
    folder = os.path.join(root, "alert_lines.parquet")
    mixed = lines.withColumn("pile", F.pmod(F.xxhash64("db_id", F.floor(F.col("line_no") / 7)), F.lit(5)))
    for pile in range(5):
        mixed.filter(F.col("pile") == pile).drop("pile").coalesce(1).write.mode("append").parquet(folder)
        if pile == 2:  # stop and go on from the checkpoint
            log_digest_stream.run_log_digest(spark, root, out, max_files=1, block_lines=64)
    lines.filter(F.col("line_no") % 3 == 0).coalesce(1).write.mode("append").parquet(folder)  # lands again
    streamed = log_digest_stream.run_log_digest(spark, root, out, max_files=1, block_lines=64)
    assert as_set(streamed) == as_set(whole_digest(lines))
    assert log_digest_stream.run_log_digest(spark, root, out).count() == whole_digest(lines).count()


def test_log_digest_stream_settles_closed_days(spark, tmp_path):
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    folder = os.path.join(root, "alert_lines.parquet")

    def write(*rows):
        table(spark, "alert_lines", [dict(db_id=1, line_no=n, text=t) for n, t in rows]).coalesce(1) \
            .write.mode("append").parquet(folder)
        return log_digest_stream.run_log_digest(spark, root, out)

    write((11, "2026-03-02T10:00:00"), (12, "late start"))
    write((1, "Mon Mar  2 08:00:00 2026"), (2, "early start"))
    write((13, "2026-03-09T10:00:00"), (14, "next week"))
    settled = spark.read.parquet(os.path.join(out, "days"))
    assert {r.text for r in settled.collect()} == {"early start", "late start"}
    found = write((12, "late start"), (3, "early start"))  # one line again, one line late
    day, week = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    assert as_set(found) == {(1, day, "early start", dt.datetime(2026, 3, 2, 8), 2),
                             (1, day, "late start", dt.datetime(2026, 3, 2, 10), 1),
                             (1, week, "next week", dt.datetime(2026, 3, 9, 10), 1)}


def test_log_lines_settle_without_frames_that_shrink(spark):
    lines = spark.createDataFrame([(1, 1, 1, "a")], log_digest_stream.OPEN_SCHEMA)
    plan = log_digest_stream.settle(lines)._jdf.queryExecution().executedPlan().toString()
    frames = re.findall(r"specifiedwindowframe\(RowFrame, ([^,]+), ([^)]+)\(\)\)", plan)
    assert frames and not [f for f in frames if f[0] != "unboundedpreceding$()" and f[1] == "unboundedfollowing$"], frames


def test_history_stream_replay_changes_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "landing")
    f = Fleet(spark, odd)
    for entity in ("db_parameters", "db_tablespaces", "db_datafiles", "db_segments", "perf_counters"):
        f.table(entity).write.parquet(os.path.join(root, f"{entity}.parquet"))
    inst_dir = os.path.join(root, "db_instances.parquet")
    for (day,) in f.instances.select("snap_date").distinct().orderBy("snap_date").collect():
        f.instances.filter(F.col("snap_date") == day).coalesce(1).write.mode("append").parquet(inst_dir)
    hist, ck = str(tmp_path / "history"), str(tmp_path / "ck")
    streamed = as_set(history_stream.run_history_stream(spark, root, hist, ck, max_files=1))
    expected = as_set(jobs.audit_history_build(spark, odd, str(tmp_path / "batch_history")))
    assert streamed == expected
    # The same audits landing again (a replayed batch) leave the history unchanged.
    f.instances.coalesce(1).write.mode("append").parquet(inst_dir)
    assert as_set(history_stream.run_history_stream(spark, root, hist, ck)) == expected


def test_history_stream_takes_tables_in_any_order(spark, odd, tmp_path):
    root = str(tmp_path / "landing")
    f = Fleet(spark, odd)
    for entity in history_stream.SNAPSHOT_TABLES:
        f.table(entity).limit(0).write.parquet(os.path.join(root, f"{entity}.parquet"))
    hist, ck = str(tmp_path / "history"), str(tmp_path / "ck")
    first, rest = history_stream.SNAPSHOT_TABLES[:3], history_stream.SNAPSHOT_TABLES[3:]
    for group in (first, rest):
        for entity in group:
            f.table(entity).write.mode("append").parquet(os.path.join(root, f"{entity}.parquet"))
        streamed = as_set(history_stream.run_history_stream(spark, root, hist, ck))
    assert streamed == as_set(jobs.audit_history_build(spark, odd, str(tmp_path / "batch_history")))


def test_history_survives_a_stop_while_partitions_are_replaced(spark, tmp_path, monkeypatch):
    def batch(db_id, value):
        return spark.createDataFrame([(db_id, dt.date(2026, 3, 2), "VERS", "version", 0, 0, value)],
                                     "db_id long, snap_date date, kind string, object string, total int, used int, "
                                     "value string").select(*[F.col(c.name).cast(c.dataType) for c in HISTORY_SCHEMA])

    history = HistoryTable(spark, str(tmp_path / "history"))
    history.upsert(batch(1, "19").union(batch(2, "19")))

    def stopped(self, run):
        # As after a stop between deleting a partition and moving its new files in.
        self.spark.createDataFrame([], HISTORY_SCHEMA).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("snap_date", "kind").parquet(self.path)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(HistoryTable, "_publish", stopped)
        try:
            history.upsert(batch(1, "21"))
        except KeyboardInterrupt:
            pass
    again = HistoryTable(spark, str(tmp_path / "history")).upsert(batch(1, "21"))
    assert {(r.db_id, r.value) for r in again.collect()} == {(1, "21"), (2, "19")}
