"""Checks over single readings of an audit: redo files, waits, file reads, recovery area, sizing advice."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import ALERT, OK, WARN, hi, mib, parse_number
from fleetscope.operators.common import K, audit_properties, audits, settings

GIB = 1073741824.0


def _kind(readings: DataFrame, kind: str) -> DataFrame:
    """The readings of one kind; rows with the same id are copies."""
    return readings.filter(F.col("kind") == kind).dropDuplicates([*K, "id"])


def redo_file_status(members: DataFrame, readings: DataFrame) -> DataFrame:
    """Online and standby redo files with size; a stale file is WARN, an invalid one ALERT, a standby type WARN."""
    groups = _kind(readings, "redo_group").select(*K, F.col("id").alias("group_id"), mib("amount").alias("size_mib"))
    status = F.upper(F.trim("status"))
    return members.dropDuplicates([*K, "path"]).join(groups, [*K, "group_id"], "left").select(
        *K, "group_id", "path", "type", "status", "size_mib",
        F.when(status == "STALE", WARN).when(status == "INVALID", ALERT).otherwise(OK).alias("severity"),
        F.when(F.upper("type") == "ONLINE", OK).otherwise(WARN).alias("type_severity"))


def log_wait_sessions(readings: DataFrame) -> DataFrame:
    """Sessions that wait on an event of the redo log right now."""
    waits = _kind(readings, "session_wait").filter(F.lower("name").startswith("log") & (F.col("state") == "WAITING"))
    return waits.select(*K, F.col("id").alias("sid"), F.col("name").alias("event"), F.col("amount").alias("seconds"), "state")


def full_scan_ratio(datafiles: DataFrame, tablespaces: DataFrame, readings: DataFrame) -> DataFrame:
    """Per data file, the share of its blocks that came by multi-block reads; undo and system spaces are left out.

    The share is graded in whole percents.
    """
    reads = _kind(readings, "file_reads").select(*K, F.col("id").alias("file_id"), F.col("amount").alias("reads"),
                                                 F.col("total").alias("blocks_read"))
    undo = tablespaces.filter(F.col("contents") == "UNDO").select(*K, "tablespace")
    files = (datafiles.filter(~F.col("is_temp") & ~F.col("tablespace").isin("SYSTEM", "SYSAUX"))
             .select(*K, "file_id", "path", "tablespace").distinct().join(undo, [*K, "tablespace"], "left_anti"))
    pct = 100 * (1 - F.col("reads") / F.greatest("blocks_read", F.lit(1)))
    return files.join(reads, [*K, "file_id"]).select(
        *K, "file_id", "path", "tablespace", "reads", "blocks_read", F.round(pct, 2).alias("pct"), hi(F.round(pct), 50, 5).alias("severity"))


def recovery_area_usage(readings: DataFrame, instances: DataFrame) -> DataFrame:
    """Per audit, the recovery area's limit and used GiB, graded at 80 per cent of the limit; no named area is WARN."""
    area = readings.filter(F.col("kind") == "recovery_area").groupBy(*K).agg(
        F.max("name").alias("path"), F.max("total").alias("limit"), F.max("amount").alias("used"))
    limit, used = (F.col(c).cast("decimal(20,0)") for c in ("limit", "used"))
    named = F.coalesce(F.trim("path") != "", F.lit(False))
    return audits(instances).join(area, K, "left").select(
        *K, "path", F.round(F.col("limit") / GIB, 2).alias("limit_gib"), F.round(F.col("used") / GIB, 2).alias("used_gib"),
        F.when(named, hi(used, limit * Decimal("0.8"), limit * Decimal("0.1"))).otherwise(WARN).alias("severity"))


def memory_advice(readings: DataFrame, parameters: DataFrame, instances: DataFrame) -> DataFrame:
    """The sizing advice curve of each audit, the current size marked.

    Advice exists from release 11 on, with cache advice switched on.  The SGA
    curve applies where no memory target is set, else the curve of all memory.
    """
    live = settings(parameters, ["db_cache_advice", "memory_target"])
    release = audit_properties(instances).select(*K, "major_version")
    on = (F.col("major_version") >= 11) & F.upper(F.trim("db_cache_advice")).isin("ON", "READY")
    curve = F.when(F.coalesce(parse_number(F.col("memory_target")), F.lit(0.0)) == 0, "sga_advice").otherwise("memory_advice")
    chosen = release.join(live, K).filter(on).select(*K, curve.alias("kind"))
    points = readings.filter(F.col("kind").isin("sga_advice", "memory_advice")).dropDuplicates([*K, "kind", "id"])
    return points.join(chosen, [*K, "kind"]).select(
        *K, F.when(F.col("kind") == "sga_advice", "SGA").otherwise("MEMORY").alias("curve"), F.col("id").alias("size_mib"),
        "factor", F.col("amount").alias("est_time"), (F.col("factor") == 1).alias("is_current"))
