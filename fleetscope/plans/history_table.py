"""The audit history as a Parquet table partitioned by ``snap_date`` and ``kind``.

Plain Parquet has no transactions: overwriting a partition deletes it before
the new files move in.  An upsert therefore first writes the new content of
every affected partition (the other databases' rows of it plus the batch) to
a staging folder beside the table, and only then replaces the partitions.  A
run stopped in between leaves a complete staging folder; the next one to open
the table publishes it again before it reads anything, so no row is lost.
Partitions that the batch does not touch are never rewritten.  One process
writes the table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA, history_upsert
from fleetscope.sources import files

PARTITIONS = ["snap_date", "kind"]
PUBLISHED = "_PUBLISHED"


class HistoryTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = f"{self.path}_staging"

    def read(self) -> DataFrame:
        self.finish_earlier()
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self._scan(self.path)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Replace each ``(db_id, snap_date, kind)`` of the batch; return the table."""
        run = f"{self.staging}/{uuid.uuid4().hex}"
        # The batch is computed once: its partitions and its merge read what was written.
        batch.select(*HISTORY_COLUMNS).write.parquet(f"{run}/batch")
        landed = self._scan(f"{run}/batch")
        current = self.read().join(landed.select(*PARTITIONS).distinct(), PARTITIONS, "left_semi")
        self._write(history_upsert(current, landed), f"{run}/merged", "error")
        self._publish(run)
        files.delete_made(self.spark, run)
        return self.read()

    def finish_earlier(self) -> None:
        """Publish what a stopped run had staged in full but not yet moved into the table."""
        for name in files.children(self.spark, self.staging):
            run = f"{self.staging}/{name}"
            if files.exists(self.spark, f"{run}/merged/_SUCCESS") and not files.exists(self.spark, f"{run}/{PUBLISHED}"):
                self._publish(run)

    def _publish(self, run: str) -> None:
        self._write(self._scan(f"{run}/merged"), self.path, "overwrite")
        files.mark(self.spark, f"{run}/{PUBLISHED}")

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        """One file for a small partition; a large one is split over tasks by its measured size."""
        (rows.hint("rebalance", *[F.col(c) for c in PARTITIONS]).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path))
