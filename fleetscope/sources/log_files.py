"""Raw server log files as numbered lines.

A log is read in splits by many tasks, yet its lines need the numbers that
reading it from the top would give.  Each split's lines are counted, running
sums over the splits of a database say where each one starts, and lines are
numbered from there within their split.  No task reads a whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Where the instance's name stands in the path of its log.
LOG_NAME = r"alert_([^/]+)\.log[^/]*$"


def read_log_files(spark: SparkSession, path: str, instances: DataFrame, log_name: str = LOG_NAME) -> DataFrame:
    """The lines of all logs at ``path`` as (db_id, line_no, text), the shape of the landed log lines.

    The first group of ``log_name`` finds the instance in a file's path; names
    are compared without case.  Logs of several instances of one database, and
    parts of one log, follow each other in the order of their paths.  Logs of
    instances that no audit knows are left out.  Blank lines count, and a
    carriage return before the line end stays.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    known = instances.groupBy(F.lower("instance_name").alias("instance")).agg(F.min("db_id").alias("db_id"))
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    owned = splits.withColumn("instance", F.lower(F.regexp_extract("file", log_name, 1))).join(known, "instance")
    before = Window.partitionBy("db_id").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = owned.select("file", "start", "db_id", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
                          .alias("shift"))
    return lines.join(placed, ["file", "start"]).select("db_id", (F.col("at") + F.col("shift")).alias("line_no"), "text")
