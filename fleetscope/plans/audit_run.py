"""The whole fleet audit: history, every graded check, findings and report documents.

The functions in ``CHECKS`` shape every graded check as findings rows.  Checks on
event tables (log incidents, log size, switches, jobs) are made for every
audit, from the events up to it since the previous one.

Dozens of checks read the same few tables.  ``shared_tables`` therefore reads
each of these once and writes it by what checks select on, so that a check
scans only the part it needs.  Checks run in small groups, each with a plan of
its own instead of one very wide plan; documents and summaries read the
written findings.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import INFO, WARN, delta_severity
from fleetscope.operators import (config, features, findings, history, logs, ratios, readings, redo,
                                  schema, storage, workload)
from fleetscope.operators.common import K, audit_periods
from fleetscope.plans import report
from fleetscope.plans.history_table import HistoryTable
from fleetscope.plans.jobs import audit_as_of, tablespace_days
from fleetscope.session import work_dir
from fleetscope.sources import Fleet

#: Tables that many checks read, with the column that each check selects on.
SHARED = {"perf_counters": "source", "db_parameters": "scope", "schema_objects": "kind"}


def kept_in(path: str, df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder, parted by a column if one is named, and read it back."""
    out = (df.hint("rebalance", by) if by else df).write
    (out.partitionBy(by) if by else out).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class AuditTables(Fleet):
    """A fleet's tables, with the storage history that several checks compare."""

    @cached_property
    def storage_history(self) -> DataFrame:
        return history.snapshot_storage(self.tablespaces, self.datafiles, self.segments, self.instances)


def shared_tables(f: Fleet) -> AuditTables:
    """The fleet's tables, those that many checks read being copied once, by what checks select on."""
    path = work_dir(f.spark, "audit-tables")
    shared = AuditTables(f.spark, f.root)
    shared.perf_counters = kept_in(f"{path}/counters", f.perf_counters, SHARED["perf_counters"])
    shared.parameters = kept_in(f"{path}/parameters", f.parameters, SHARED["db_parameters"])
    shared.instances = kept_in(f"{path}/instances", f.instances.distinct())
    shared.schema_objects = kept_in(f"{path}/objects", f.schema_objects, SHARED["schema_objects"])
    shared.job_runs = kept_in(f"{path}/runs", workload.last_runs_of_days(f.job_runs))
    shared.storage_history = kept_in(f"{path}/storage", shared.storage_history)
    return shared


def rows(df: DataFrame, section: str, check: str, subject, value, severity):
    return section, check, findings.finding_rows(df, section, check, subject, value, severity)


def _dotted(*cols):
    return F.concat_ws(".", *[F.col(c) for c in cols])


def information_checks(f: AuditTables, periods: DataFrame):
    inst = f.instances
    config_rows = history.snapshot_config(inst, f.parameters)
    arch = config.archive_posture(inst, f.parameters)
    yield [
        rows(history.version_drift(inst), "information", "version_drift", F.lit("version"),
             "new_version", "severity"),
        rows(config.nondefault_parameters(f.parameters, inst), "information",
             "nondefault_parameters", "name", "value", "severity"),
        rows(history.parameter_drift(config_rows, inst), "information", "parameter_drift",
             "name", "change", F.lit(WARN)),
        rows(arch, "information", "archive_mode", F.lit("log_mode"), "log_mode", "mode_severity"),
        rows(arch, "information", "archive_destinations", F.lit("destinations"),
             F.array_join("destinations", ", "), "dest_severity"),
        rows(config.instance_inventory(inst, f.parameters), "information", "spfile",
             "instance_name", "server_mode", "spfile_severity"),
    ]
    options = features.licensed_option_usage(f.feature_usage, f.schema_objects, f.parameters,
                                             f.tablespaces, inst, f.segments, f.registry)
    yield [
        rows(features.management_pack_usage(f.parameters, f.feature_usage), "information",
             "management_pack_usage", "item", "value", "severity"),
        rows(options, "information", "licensed_option_usage", "option",
             F.array_join("evidence", ", "), "severity"),
    ]


def cpu_checks(f: AuditTables, periods: DataFrame):
    perf = f.perf_counters
    yield [
        rows(workload.cpu_health(perf), "cpu", "cpu_health", "metric", "value", "severity"),
        rows(workload.block_contention(perf), "cpu", "block_contention", "wait_class", "n",
             "severity"),
        rows(workload.io_wait_events(perf), "cpu", "io_wait_events", "event", "timeouts",
             "severity"),
    ]


def storage_checks(f: AuditTables, periods: DataFrame):
    cap = storage.tablespace_capacity(f.tablespaces, f.datafiles, f.segments, f.instances)
    days = tablespace_days(f)
    raw_growth = history.tablespace_growth(f.storage_history, days)
    forecast = findings.tablespace_forecast(cap, raw_growth, days)
    growth = raw_growth.withColumn(
        "tablespace", F.coalesce(F.col("tablespace"), F.lit("(total)")))
    yield [
        rows(cap, "storage", "tablespace_capacity", "tablespace", "used_mib", "severity"),
        rows(cap, "storage", "tablespace_status", "tablespace", "status", "status_severity"),
        rows(growth, "storage", "tablespace_growth", "tablespace", "d_used", "used_severity"),
        rows(growth, "storage", "tablespace_allocation_growth", "tablespace", "d_allocated",
             "allocated_severity"),
        rows(forecast, "storage", "tablespace_forecast", "tablespace", "days_to_full", "severity"),
    ]
    files = storage.datafile_capacity(f.datafiles, f.tablespaces, f.instances)
    classes = storage.segment_class_growth(f.segments)
    yield [
        rows(files, "storage", "datafile_capacity", "path", "size_mib", "severity"),
        rows(files, "storage", "datafile_autoextend", "path", "max_mib", "autoextend_severity"),
        rows(readings.full_scan_ratio(f.datafiles, f.tablespaces, f.audit_readings), "storage", "full_scan_ratio",
             "path", "pct", "severity"),
        rows(storage.dropped_tablespaces(f.tablespaces), "storage", "dropped_tablespaces",
             "tablespace", F.lit(None), "severity"),
        rows(readings.recovery_area_usage(f.audit_readings, f.instances), "storage", "recovery_area_usage",
             "path", "used_gib", "severity"),
        rows(classes, "storage", "segment_class_growth", "cls", "delta",
             delta_severity(F.col("delta"))),
    ]


def instance_checks(f: AuditTables, periods: DataFrame):
    perf = f.perf_counters
    namespaces = ratios.namespace_hit_ratios(perf)
    yield [
        rows(ratios.dictionary_cache_ratio(perf), "instance", "dictionary_cache_ratio",
             F.lit("dictionary cache"), "pct", "severity"),
        rows(ratios.library_cache_ratio(perf), "instance", "library_cache_ratio",
             F.lit("library cache"), "pct", "severity"),
        rows(namespaces, "instance", "namespace_hit_ratios", "namespace",
             "get_pct", "get_severity"),
        rows(namespaces, "instance", "namespace_pin_ratios", "namespace", "pin_pct", "pin_severity"),
        rows(ratios.parse_ratios(perf), "instance", "parse_ratios", "ratio", "pct", "severity"),
        rows(ratios.table_scan_ratio(perf), "instance", "table_scan_ratio",
             F.lit("blocks per scan"), "ratio", "severity"),
        rows(ratios.buffer_hit_ratio(perf), "instance", "buffer_hit_ratio", "scope", "pct",
             "severity"),
    ]
    redo_eff = ratios.redo_efficiency(perf)
    mem = history.memory_growth(history.snapshot_memory(perf, f.parameters), perf.select(*K).distinct())
    yield [
        rows(redo_eff, "instance", "redo_space_requests", F.lit("space requests"),
             "space_requests", "requests_severity"),
        rows(redo_eff, "instance", "redo_space_wait", F.lit("space wait"), "space_wait",
             "wait_severity"),
        rows(redo_eff, "instance", "redo_not_wasted", F.lit("redo not wasted"), "pct",
             "pct_severity"),
        rows(ratios.sort_efficiency(perf), "instance", "sort_efficiency", F.lit("sorts"), "pct",
             "severity"),
        rows(workload.top_hard_parse_sessions(perf, f.instances), "instance", "top_hard_parse_sessions",
             "sid", "pct", "severity"),
        rows(mem, "instance", "memory_growth", "area", "d_total", "total_severity"),
        rows(mem, "instance", "memory_use_growth", "area", "d_used", "used_severity"),
    ]


def log_checks(f: AuditTables, periods: DataFrame):
    incidents = logs.audited_incidents(f.alert_lines, f.instances, periods)
    yield [
        rows(incidents, "log", "log_incidents", "text", "n",
             F.when(F.col("text").contains("ORA-") | F.col("text").contains("TNS-"), WARN)
             .otherwise(INFO)),
        rows(logs.audited_log_size(f.alert_lines, periods), "log", "log_size", F.lit("server log"), "mib",
             "severity"),
    ]
    redo_files = readings.redo_file_status(f.redo_members, f.audit_readings)
    yield [
        rows(redo_files, "log", "redo_file_status", "path", "status", "severity"),
        rows(redo_files, "log", "redo_file_type", "path", "type", "type_severity"),
        rows(redo.audited_switches_per_day(f.redo_switches, periods), "log", "switches_per_day", F.col("day"), "n",
             "severity"),
        rows(workload.stats_job_status(f.job_runs, f.instances), "log", "stats_job_status",
             _dotted("owner", "job_name"), "last_status", "severity"),
        rows(workload.audited_job_status(f.job_runs, periods), "log", "job_last_status",
             _dotted("owner", "job_name"), "last_status", "severity"),
    ]


def schema_checks(f: AuditTables, periods: DataFrame):
    objects = f.schema_objects
    yield [
        rows(schema.invalid_objects(objects), "schemas", "invalid_objects",
             _dotted("owner", "name"), "status", F.lit(WARN)),
        rows(schema.unusable_indexes(objects), "schemas", "unusable_indexes",
             _dotted("owner", "name"), "status", F.lit(WARN)),
        rows(schema.unused_indexes(objects, f.segments, f.instances), "schemas",
             "unused_indexes", _dotted("owner", "name"), "mib", F.lit(INFO)),
        rows(schema.large_segments(f.segments, objects), "schemas", "large_segments",
             _dotted("owner", "name"), "mib", F.lit(INFO)),
        rows(schema.objects_in_system_space(objects), "schemas",
             "objects_in_system_space", _dotted("owner", "kind"), "n", F.lit(WARN)),
        rows(schema.empty_schemas(objects, f.segments), "schemas", "empty_schemas",
             "username", F.lit(None), F.lit(INFO)),
        rows(schema.database_links(objects), "schemas", "database_links",
             _dotted("owner", "name"), "host", F.lit(INFO)),
    ]


#: Each yields groups of checks, shaped as findings rows, that share what they are computed from.
CHECKS = (information_checks, cpu_checks, storage_checks, instance_checks, log_checks, schema_checks)


def write_findings(shared: AuditTables, path: str) -> DataFrame:
    """Make every check of every audit, write the findings by day and section, and read them back.

    Checks are planned and run a group at a time, so the driver holds one
    small plan, not those of all checks.  Checks without a row are looked for
    in what was written.  A later run into the same folder replaces only the
    days it audits.
    """
    spark = shared.spark
    periods = audit_periods(shared.instances, F.lit(audit_as_of(shared).isoformat()).cast("timestamp_ntz"))
    made = work_dir(spark, "findings-made")
    done = []
    for checks in CHECKS:
        for group in checks(shared, periods):
            part = findings.union_all([df.select(*findings.FINDING_COLUMNS) for _, _, df in group])
            part.write.mode("append").parquet(made)
            done += [(section, check) for section, check, _ in group]
    found = spark.read.schema(part.schema).parquet(made)
    (findings.with_placeholders(found, shared.instances, done).hint("rebalance", "snap_date", "section")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snap_date", "section").parquet(path))
    return spark.read.schema(part.schema).parquet(path).select(*findings.FINDING_COLUMNS)


def audit_findings(spark: SparkSession, root: str) -> DataFrame:
    return write_findings(shared_tables(Fleet(spark, root)), os.path.join(work_dir(spark, "findings"), "table"))


def report_documents(spark: SparkSession, root: str) -> DataFrame:
    return report.report_documents(audit_findings(spark, root), Fleet(spark, root).instances)


def fleet_severity_rollup(spark: SparkSession, root: str) -> DataFrame:
    return findings.fleet_severity_rollup(audit_findings(spark, root))


def fleet_audit_run(spark: SparkSession, root: str, out_dir: str | None = None,
                    prefix: str = "audit") -> DataFrame:
    """Run the whole audit and return the index of written reports, one row per audit.

    Writes ``history/`` (partitioned by snap_date and kind), ``findings/``
    (partitioned by snap_date and section) and ``documents/`` (partitioned by
    snap_date) under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "audit-run")
    f = shared_tables(Fleet(spark, root))
    HistoryTable(spark, os.path.join(out_dir, "history")).upsert(
        history.with_storage(f.storage_history, f.instances, f.parameters, f.perf_counters))
    written = write_findings(f, os.path.join(out_dir, "findings"))
    docs = report.report_documents(written, f.instances, prefix)
    docs_path = os.path.join(out_dir, "documents")
    docs.write.mode("overwrite").partitionBy("snap_date").parquet(docs_path)
    index = spark.read.parquet(docs_path).groupBy(*K).agg(
        F.min_by("name", "page").alias("name"), F.sum("findings").alias("findings"), F.count("*").alias("pages"))
    roll = findings.fleet_severity_rollup(written).groupBy(*K).agg(
        F.sum("alert").alias("alerts"), F.sum("warn").alias("warnings"))
    return index.join(roll, K, "left")
