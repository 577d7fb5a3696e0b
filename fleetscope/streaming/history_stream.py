"""Audit history kept current as snapshots land.

All six snapshot tables are read as streams, so it does not matter which of
an audit's tables lands first.  Each micro-batch names the audits that gained
rows; these are snapshotted anew from everything landed so far and upserted
into the history table.  The upsert replaces each ``(db_id, snap_date,
kind)``, so a batch replayed after a stop, or landed twice, leaves the same
history; the stream's checkpoint records which files were processed, so a
restart resumes where it stopped.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.common import K
from fleetscope.operators.history import snapshot_batch
from fleetscope.plans.history_table import HistoryTable
from fleetscope.session import work_dir
from fleetscope.sources import Fleet
from fleetscope.streaming.common import read_stream, run_available

SNAPSHOT_TABLES = ("db_instances", "db_parameters", "db_tablespaces", "db_datafiles", "db_segments",
                   "perf_counters")


def upsert_audits(fleet: Fleet, table: HistoryTable, arrived: DataFrame) -> None:
    """Snapshot the audits present in ``arrived`` and merge them into the history."""
    audits = arrived.select(*K).distinct()
    first, last = audits.agg(F.min("snap_date"), F.max("snap_date")).first()
    if first is None:
        return

    def only(entity: str) -> DataFrame:
        # The plain day range lets the scan skip files and row groups.
        return fleet.table(entity).filter(F.col("snap_date").between(first, last)).join(audits, K, "left_semi")

    table.upsert(snapshot_batch(*map(only, SNAPSHOT_TABLES)))


def run_history_stream(spark: SparkSession, root: str, history_path: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Process every snapshot available under ``root``; return the history table.

    The folders of all six tables must exist; they may still be empty.
    ``max_files`` bounds the files that one micro-batch takes from each table.
    """
    table = HistoryTable(spark, history_path)
    arrivals = reduce(DataFrame.union, [read_stream(spark, root, entity, max_files).select(*K)
                                        for entity in SNAPSHOT_TABLES])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_audits(Fleet(spark, root), table, batch)

    run_available(arrivals.writeStream.foreachBatch(each_batch), checkpoint)
    return table.read()


def stream_history_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "history-stream")
    return run_history_stream(spark, root, os.path.join(out, "history"),
                              os.path.join(out, "checkpoint"))
