"""Redo log activity: switches per day and month, chained switch rates and intervals.

Switches are linked by change numbers, not by time: switch B follows switch
A when ``B.first_change = A.switch_change``.  The self-join is keyed by the
change number, so its work spreads evenly even for the busiest database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import OK, WARN, utc_instant
from fleetscope.operators.common import covered_days, period_start
from fleetscope.operators.workload import _instant

DAILY_LIMIT = 120


def distinct_switches(switches: DataFrame) -> DataFrame:
    """One row per switch: rows with the same database and first change are copies."""
    return switches.dropDuplicates(["db_id", "first_change"])


def switches_per_day(switches: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Switches per calendar day over the ``days`` days before ``as_of``; over 120 is WARN."""
    end = _instant(as_of)
    # Copies of a switch share their time, so old history is left out before they are compared.
    sw = distinct_switches(switches.filter(
        (F.col("first_time") > end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("first_time") <= end)))
    return graded_days(sw)


def graded_days(switches: DataFrame) -> DataFrame:
    n = switches.groupBy("db_id", F.to_date("first_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return n.withColumn("severity", F.when(F.col("n") > DAILY_LIMIT, WARN).otherwise(OK))


def audited_switches_per_day(switches: DataFrame, periods: DataFrame, days: int = 30) -> DataFrame:
    """Per audit, the switches of each day since the previous audit, and of the last ``days`` days at least."""
    covered = covered_days(periods, period_start(days))
    return graded_days(distinct_switches(switches)).join(covered, ["db_id", "day"]).select(
        "db_id", "snap_date", "day", "n", "severity")


SWITCHES_PER_DAY_SQL = """
SELECT db_id, CAST(first_time AS DATE) AS day, count(*) AS n,
       CASE WHEN count(*) > 120 THEN 'WARN' ELSE 'OK' END AS severity
FROM (SELECT DISTINCT ON (db_id, first_change) * FROM redo_switches)
WHERE first_time > {as_of} - INTERVAL 30 DAY AND first_time <= {as_of}
GROUP BY ALL
"""


def switches_per_month(switches: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Switches per month (first day of the month) over the ``days`` days before ``as_of``."""
    end = _instant(as_of)
    # Copies of a switch share their time, so old history is left out before they are compared.
    sw = distinct_switches(switches.filter(
        (F.col("first_time") > end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("first_time") <= end)))
    month = F.trunc(F.to_date("first_time"), "month")
    return sw.groupBy("db_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))


SWITCHES_PER_MONTH_SQL = """
SELECT db_id, CAST(date_trunc('month', first_time) AS DATE) AS month, count(*) AS n
FROM (SELECT DISTINCT ON (db_id, first_change) * FROM redo_switches)
WHERE first_time > {as_of} - INTERVAL 365 DAY AND first_time <= {as_of}
GROUP BY ALL
"""


def chained_pairs(switches: DataFrame) -> DataFrame:
    """Pairs (A, B) of one database where B starts at A's switch change number."""
    sw = distinct_switches(switches)
    a = sw.select("db_id", F.col("switch_change").alias("link"), F.col("first_time").alias("a_time"))
    b = sw.select("db_id", F.col("first_change").alias("link"), F.col("first_time").alias("b_time"))
    return a.join(b, ["db_id", "link"])


def switch_daily_average(switches: DataFrame) -> DataFrame:
    """Mean number of chained switch pairs per day (days without pairs left out), rounded."""
    pairs = chained_pairs(switches).filter(F.to_date("a_time") == F.to_date("b_time"))
    per_day = pairs.groupBy("db_id", F.to_date("a_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("db_id").agg(F.round(F.avg("n")).cast("bigint").alias("avg_per_day"))


SWITCH_DAILY_AVERAGE_SQL = """
WITH s AS (SELECT DISTINCT ON (db_id, first_change) * FROM redo_switches),
p AS (SELECT a.db_id, CAST(a.first_time AS DATE) AS day, count(*) AS n
      FROM s a JOIN s b ON b.db_id = a.db_id AND b.first_change = a.switch_change
      WHERE CAST(a.first_time AS DATE) = CAST(b.first_time AS DATE) GROUP BY ALL)
SELECT db_id, CAST(round(avg(n)) AS BIGINT) AS avg_per_day FROM p GROUP BY db_id
"""


def switch_interval_stats(switches: DataFrame) -> DataFrame:
    """Minimum, maximum and mean seconds between chained redo logs."""
    pairs = chained_pairs(switches)
    micros = F.unix_micros(utc_instant("b_time")) - F.unix_micros(utc_instant("a_time"))
    gap = (micros / 1e6).alias("gap")
    g = pairs.select("db_id", gap)
    return g.groupBy("db_id").agg(F.min("gap").alias("min_s"), F.max("gap").alias("max_s"),
                                  F.avg("gap").alias("avg_s"))


SWITCH_INTERVAL_STATS_SQL = """
WITH s AS (SELECT DISTINCT ON (db_id, first_change) * FROM redo_switches),
g AS (SELECT a.db_id, date_diff('microsecond', a.first_time, b.first_time) / 1e6 AS gap
      FROM s a JOIN s b ON b.db_id = a.db_id AND b.first_change = a.switch_change)
SELECT db_id, min(gap) AS min_s, max(gap) AS max_s, avg(gap) AS avg_s FROM g GROUP BY db_id
"""
