"""Daily log digest maintained over a stream of log lines.

Lines may land in any order and in batches of any size, and a message belongs
to the nearest timestamp line above it, which may land later.  So each
micro-batch adds its lines to a table of open lines and settles those whose
time is certain: an unbroken run of line numbers leads back to their timestamp
line.  Settled messages of closed days (over a day older than the newest
timestamp of their database) are counted and written out.  Their lines leave
the open table; one timestamp line stands for each run of them, so that what
follows still finds its time and a line that lands again is known.

Runs are found within blocks of line numbers, so a busy database's log is
spread over many tasks.  The digest adds up what was written out and the open
lines, and equals the digest of the whole log computed at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.logs import BLOCK_LINES, MAX_LINE, log_timestamp_fill, parse_stamp
from fleetscope.session import work_dir
from fleetscope.sources import files
from fleetscope.streaming.common import read_stream, run_available

#: ``text`` stands for the lines from ``first_no`` to ``line_no``: one line, or a settled run under one timestamp.
OPEN_SCHEMA = "db_id bigint, first_no bigint, line_no bigint, text string"
DAYS_SCHEMA = "db_id bigint, day date, text string, first_ts timestamp_ntz, n bigint"
BLOCK = ["db_id", "block"]
MAX_FILES_PER_BATCH = 16


def arrived_lines(lines: DataFrame) -> DataFrame:
    """Landed lines as open lines; an over-long line keeps its number but not its text."""
    text = F.when(F.length("text") <= MAX_LINE, F.nullif(F.ltrim("text"), F.lit("")))
    return lines.select("db_id", F.col("line_no").alias("first_no"), "line_no", text.alias("text"))


def settle(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Open lines without repeats, each with ``ts``, ``run`` and whether it is ``settled``.

    ``run`` numbers the settled lines that stand together within a block.
    """
    numbered = lines.withColumn("block", F.floor(F.col("line_no") / block_lines))
    order = Window.partitionBy(*BLOCK).orderBy("line_no", F.col("line_no") - F.col("first_no"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Read backwards, the lines ahead are a growing frame; Spark would go through a shrinking one anew for every line.
    ahead = Window.partitionBy(*BLOCK).orderBy(F.desc("line_no"), (F.col("line_no") - F.col("first_no")).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    spans = F.col("first_no") < F.col("line_no")
    next_span = F.last(F.when(spans, F.col("first_no")), ignorenulls=True).over(ahead)
    repeat = (next_span <= F.col("line_no")) | (F.lag("line_no").over(order) == F.col("line_no"))
    known = ~spans & F.coalesce(repeat, F.lit(False))
    once = numbered.withColumn("known", known).filter(~F.col("known")).drop("known")

    gap = F.coalesce(F.lag("line_no").over(order) + 1 != F.col("first_no"), F.lit(True))
    timed = (once.withColumn("stamp", parse_stamp("text")).withColumn("gap", gap.cast("int"))
             .withColumn("stretch", F.sum("gap").over(so_far)))
    above = F.last(F.when(F.col("stamp").isNotNull(), F.struct("stamp", "stretch")), ignorenulls=True).over(so_far)
    timed = timed.withColumn("above", above)

    newest = timed.groupBy(*BLOCK).agg(F.max("stamp").alias("newest"))
    newest = newest.select(*BLOCK, F.max("newest").over(Window.partitionBy("db_id")).alias("newest"))
    closed = F.to_date("above.stamp") < F.date_sub(F.to_date("newest"), 1)
    settled = F.coalesce((F.col("above.stretch") == F.col("stretch")) & closed, F.lit(False))
    marked = timed.join(newest, BLOCK).withColumn("settled", settled)
    starts = ~F.col("settled") | (F.col("gap") == 1) | ~F.coalesce(F.lag("settled").over(order), F.lit(False))
    return marked.select(*BLOCK, "first_no", "line_no", "text", "stamp", F.col("above.stamp").alias("ts"), "settled",
                         F.sum(starts.cast("int")).over(so_far).alias("run"))


def digest(messages: DataFrame) -> DataFrame:
    return messages.groupBy("db_id", F.to_date("ts").alias("day"), "text").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))


def still_open(marked: DataFrame) -> DataFrame:
    """Unsettled lines, and one timestamp line for each run of settled ones."""
    stamp = F.replace(F.max_by("ts", "line_no").cast("string"), F.lit(" "), F.lit("T"))
    runs = marked.filter("settled").groupBy(*BLOCK, "run").agg(
        F.min("first_no").alias("first_no"), F.max("line_no").alias("last_no"), stamp.alias("text"))
    return marked.filter(~F.col("settled")).select("db_id", "first_no", "line_no", "text").union(
        runs.select("db_id", "first_no", "last_no", "text"))


def run_log_digest(spark: SparkSession, root: str, out_dir: str, max_files: int | None = MAX_FILES_PER_BATCH,
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """Process every line available under ``root``; return the digest of all lines so far.

    ``out_dir`` keeps the settled days, the open lines after each of the last
    batches and the stream's checkpoint.  A batch that runs again after a stop
    starts from the open lines before it and replaces what it had written.
    """
    days, opened = os.path.join(out_dir, "days"), os.path.join(out_dir, "open")
    made = set()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = arrived_lines(batch)
        if batch_id:
            lines = lines.union(spark.read.schema(OPEN_SCHEMA).parquet(f"{opened}/{batch_id - 1}"))
        marked = settle(lines, block_lines).persist()
        messages = marked.filter(F.col("settled") & F.col("stamp").isNull() & F.col("text").isNotNull())
        digest(messages).write.mode("overwrite").parquet(f"{days}/batch={batch_id}")
        still_open(marked).write.mode("overwrite").parquet(f"{opened}/{batch_id}")
        marked.unpersist()
        made.add(batch_id)
        if batch_id - 2 in made:  # the batch after it is complete, so it is not needed again
            files.delete_made(spark, f"{opened}/{batch_id - 2}")

    run_available(read_stream(spark, root, "alert_lines", max_files).writeStream.foreachBatch(each_batch),
                  os.path.join(out_dir, "checkpoint"))
    batches = [int(name) for name in files.children(spark, opened)]
    if not batches:
        return spark.createDataFrame([], DAYS_SCHEMA)
    left = spark.read.schema(OPEN_SCHEMA).parquet(f"{opened}/{max(batches)}")
    parts = spark.read.schema(DAYS_SCHEMA).parquet(days).select("db_id", "day", "text", "first_ts", "n").unionByName(
        digest(log_timestamp_fill(left, block_lines)))
    return parts.groupBy("db_id", "day", "text").agg(F.min("first_ts").alias("first_ts"), F.sum("n").alias("n"))


def stream_log_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return run_log_digest(spark, root, work_dir(spark, "log-digest"))
