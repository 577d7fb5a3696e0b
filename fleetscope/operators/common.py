"""Building blocks shared by the audit operators.

Every operator is a pure function from DataFrames to a DataFrame.  The audit
key ``(db_id, snap_date)`` is part of every grouping, join and window, so one
plan covers the whole fleet.  Small per-audit tables (one row per audit) are
joined with plain equi-joins; Spark's adaptive execution broadcasts them when
their measured size allows, and shuffles them otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = ["db_id", "snap_date"]


def audits(instances: DataFrame) -> DataFrame:
    """The distinct audits ``(db_id, snap_date)``; several instances count once."""
    return instances.select(*K).distinct()


def audit_properties(instances: DataFrame) -> DataFrame:
    """One row per audit with its database-wide properties (greatest over instance rows)."""
    return instances.groupBy(*K).agg(
        F.max("block_size").alias("block_size"),
        F.max("major_version").alias("major_version"),
        F.max("default_tablespace").alias("default_tablespace"),
        F.max("default_temp_tablespace").alias("default_temp_tablespace"),
        F.max("audit_trail_rows").alias("audit_trail_rows"),
        F.max("log_mode").alias("log_mode"),
        F.max("platform").alias("platform"),
        F.max("host").alias("host"),
        F.max("db_name").alias("db_name"),
        F.max("audit_user").alias("audit_user"),
        F.max(F.col("is_container").cast("int")).cast("boolean").alias("is_container"),
    )


def instance_counts(instances: DataFrame) -> DataFrame:
    """Number of distinct instances per audit (two or more for a clustered database)."""
    return instances.select(*K, "instance_name").distinct().groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_instances"))


def with_previous(audit_keys: DataFrame, key: str = "db_id", day: str = "snap_date") -> DataFrame:
    """Add ``prev_date``: the latest earlier audit day of the same database.

    The window runs over distinct audit days only, so each database's
    partition holds one row per audit day however large the fleet grows.
    """
    days = audit_keys.select(key, day).distinct()
    w = Window.partitionBy(key).orderBy(day)
    return days.withColumn("prev_date", F.lag(day).over(w))


def audit_periods(instances: DataFrame, as_of: Column) -> DataFrame:
    """Per audit, the days whose events it covers: from the previous audit day to its own.

    Audits take place during their day, so what happens on it belongs to this
    audit and the next.  ``start_day`` is the previous audit day, or NULL; ``end_day``
    is the audit day, for a database's latest audit the last day before ``as_of``.
    ``latest`` marks that audit.
    """
    days = with_previous(instances.select("db_id", "snap_date"))
    latest = F.col("snap_date") == F.max("snap_date").over(Window.partitionBy("db_id"))
    last = F.to_date(as_of - F.expr("INTERVAL 1 SECOND"))
    return days.withColumnRenamed("prev_date", "start_day").withColumn("latest", latest).withColumn(
        "end_day", F.when(F.col("latest"), F.greatest(last, "snap_date")).otherwise(F.col("snap_date")))


def period_start(look_back: int) -> Column:
    """The first day that an audit covers; at least the last ``look_back`` days count."""
    return F.least(F.date_sub("end_day", look_back - 1), "start_day")


def covered_days(periods: DataFrame, start: Column) -> DataFrame:
    """A row (db_id, day, snap_date) for every day from ``start`` to the end of an audit's period.

    Events counted by day meet their audits in an equi-join on it, so they are
    never compared with other audits.
    """
    return periods.select(*K, F.explode(F.sequence(start, F.col("end_day"))).alias("day"))


def settings(parameters: DataFrame, names: Iterable[str], scope: str = "live",
             aliases: dict[str, str] | None = None) -> DataFrame:
    """Widen chosen settings of one scope into columns, one row per audit.

    A conditional ``max`` per listed name replaces one self-join per setting;
    it also takes the greatest value when an export repeats a setting.
    """
    aliases = aliases or {}
    names = list(names)
    rows = parameters.filter((F.col("scope") == scope) & F.col("name").isin(names))
    return rows.groupBy(*K).agg(*[
        F.max(F.when(F.col("name") == n, F.col("value"))).alias(aliases.get(n, n)) for n in names
    ])


def counters(perf: DataFrame, source: str, items: Iterable[str], stat: str = "value",
             aliases: dict[str, str] | None = None) -> DataFrame:
    """Widen chosen counters of one source into columns, one row per audit (greatest value)."""
    aliases = aliases or {}
    items = list(items)
    rows = perf.filter((F.col("source") == source) & (F.col("stat") == stat)
                       & F.col("item").isin(items))
    return rows.groupBy(*K).agg(*[
        F.max(F.when(F.col("item") == i, F.col("value"))).alias(aliases.get(i, i)) for i in items
    ])


def first_rank(partition: list[str], order: list[Column], name: str = "rank") -> Column:
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).alias(name)
