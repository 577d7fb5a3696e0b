"""Daily redo switch counts maintained over a stream of switches.

Every database goes at its own pace, since exports of one may land days after
those of the others.  A day of a database closes once a switch over a day
later has landed for that same database.  Each micro-batch adds its switches
to the open ones, counts the days that close and writes these counts out; only
the switches of open days, at most the last two days of each database, are
carried to the next batch.  A switch of a day that closed before is late and
left out.  The result covers closed and open days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.redo import distinct_switches, graded_days
from fleetscope.session import work_dir
from fleetscope.sources import files
from fleetscope.streaming.common import read_stream, run_available

OPEN_SCHEMA = "db_id bigint, first_change bigint, first_time timestamp_ntz"
DAYS_SCHEMA = "db_id bigint, day date, n bigint, severity string"


def open_from(switches: DataFrame) -> DataFrame:
    """Per database, the first day that is still open: the one before its latest switch."""
    return switches.groupBy("db_id").agg(F.date_sub(F.to_date(F.max("first_time")), 1).alias("open_day"))


def with_arrivals(still_open: DataFrame, arrived: DataFrame) -> DataFrame:
    """Open switches and new ones, copies once, each with whether its day ``closes`` now."""
    known = arrived.where("first_time IS NOT NULL").select(*still_open.columns).join(open_from(still_open), "db_id", "left")
    in_time = known.where("open_day IS NULL OR to_date(first_time) >= open_day").drop("open_day")
    switches = distinct_switches(still_open.unionByName(in_time))
    return switches.join(open_from(switches), "db_id").select(
        *still_open.columns, (F.to_date("first_time") < F.col("open_day")).alias("closes"))


def run_switch_rate(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Process every switch available under ``root`` and return the daily counts so far.

    ``out_dir`` keeps the closed days, the open switches after each of the
    last batches and the stream's checkpoint.  A batch that runs again after a
    stop starts from the open switches before it and replaces what it wrote.
    """
    days, opened = os.path.join(out_dir, "days"), os.path.join(out_dir, "open")
    made = set()

    def open_after(batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], OPEN_SCHEMA)
        return spark.read.schema(OPEN_SCHEMA).parquet(f"{opened}/{batch_id}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        switches = with_arrivals(open_after(batch_id - 1), batch).persist()
        graded_days(switches.where("closes")).write.mode("overwrite").parquet(f"{days}/batch={batch_id}")
        switches.where("NOT closes").drop("closes").write.mode("overwrite").parquet(f"{opened}/{batch_id}")
        switches.unpersist()
        made.add(batch_id)
        if batch_id - 2 in made:  # the batch after it is complete, so it is not needed again
            files.delete_made(spark, f"{opened}/{batch_id - 2}")

    run_available(read_stream(spark, root, "redo_switches", max_files).writeStream.foreachBatch(each_batch),
                  os.path.join(out_dir, "checkpoint"))
    batches = [int(name) for name in files.children(spark, opened)]
    still_open = graded_days(open_after(max(batches, default=-1)))
    if not batches:
        return still_open
    closed = spark.read.schema(DAYS_SCHEMA).parquet(days).select("db_id", "day", "n", "severity")
    return closed.unionByName(still_open)


def stream_switch_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return run_switch_rate(spark, root, work_dir(spark, "switch-rate"))
