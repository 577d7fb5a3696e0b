"""One job per analysis: ``job(spark, root) -> DataFrame`` over a landing folder.

``root`` holds one Parquet dataset per landed entity.  Each job reads only
the entities it needs and returns a lazy DataFrame; jobs that write tables
(history, findings, documents) do so under a fresh folder of the shared
work area (see ``fleetscope.session.work_dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import (config, features, findings, history, logs, memory, ratios, readings,
                                  redo, schema, storage, trends, workload)
from fleetscope.operators.common import K
from fleetscope.plans.history_table import HistoryTable
from fleetscope.session import work_dir
from fleetscope.sources import Fleet
from fleetscope.sources.validate import load_summary


def audit_as_of(fleet: Fleet) -> _dt.datetime:
    """The end of the fleet's latest audit day: the instant that windowed checks look back from."""
    last = fleet.instances.agg(F.max("snap_date").alias("d")).first()["d"]
    return _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time())


AS_OF_SQL = "(SELECT CAST(max(snap_date) + INTERVAL 1 DAY AS TIMESTAMP) FROM db_instances)"


# Sources, history and snapshots
def telemetry_load(spark: SparkSession, root: str) -> DataFrame:
    return load_summary(spark, root)


def log_lines_load(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_lines_load(Fleet(spark, root).alert_lines)


def app_owner_filter(spark: SparkSession, root: str) -> DataFrame:
    return schema.app_owner_filter(Fleet(spark, root).segments)


def previous_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.previous_audit(Fleet(spark, root).instances)


def snapshot_config(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return history.snapshot_config(f.instances, f.parameters)


def snapshot_storage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return history.snapshot_storage(f.tablespaces, f.datafiles, f.segments, f.instances)


def snapshot_memory(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return history.snapshot_memory(f.perf_counters, f.parameters)


def _batch(f: Fleet) -> DataFrame:
    return history.snapshot_batch(f.instances, f.parameters, f.tablespaces, f.datafiles,
                                  f.segments, f.perf_counters)


def audit_history_build(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Snapshot every landed audit into the history table (replacing each day's rows per kind)."""
    table = HistoryTable(spark, history_path or work_dir(spark, "history"))
    return table.upsert(_batch(Fleet(spark, root)))


def history_upsert(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Land all audits but the latest day, then merge the latest day's snapshots, twice.

    The second merge of the same batch must change nothing.
    """
    f = Fleet(spark, root)
    batch = _batch(f)
    last = f.instances.agg(F.max("snap_date").alias("d"))
    latest = batch.join(last, batch.snap_date == last.d, "left_semi")
    earlier = batch.join(last, batch.snap_date == last.d, "left_anti")
    table = HistoryTable(spark, history_path or work_dir(spark, "history"))
    table.upsert(earlier)
    table.upsert(latest)
    return table.upsert(latest)


def tablespace_days(f: Fleet) -> DataFrame:
    """Audits with at least one permanent or temporary tablespace (those with TBS history)."""
    return (f.tablespaces.filter(F.col("contents").isin("PERMANENT", "TEMPORARY"))
            .select(*K).distinct())


def tablespace_growth(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    hist = history.snapshot_storage(f.tablespaces, f.datafiles, f.segments, f.instances)
    return history.tablespace_growth(hist, tablespace_days(f))


def memory_growth(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return history.memory_growth(history.snapshot_memory(f.perf_counters, f.parameters),
                                 f.perf_counters.select(*K).distinct())


def parameter_drift(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return history.parameter_drift(history.snapshot_config(f.instances, f.parameters), f.instances)


def version_drift(spark: SparkSession, root: str) -> DataFrame:
    return history.version_drift(Fleet(spark, root).instances)


# Configuration
def host_inventory(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return config.host_inventory(f.instances, f.perf_counters)


def instance_inventory(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return config.instance_inventory(f.instances, f.parameters)


def software_inventory(spark: SparkSession, root: str) -> DataFrame:
    return config.software_inventory(Fleet(spark, root).registry)


def nondefault_parameters(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return config.nondefault_parameters(f.parameters, f.instances)


def archive_posture(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return config.archive_posture(f.instances, f.parameters)


def recovery_area_usage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return readings.recovery_area_usage(f.audit_readings, f.instances)


# Features and licences
def feature_latest_usage(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_latest_usage(Fleet(spark, root).feature_usage)


def feature_text_evidence(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_text_evidence(Fleet(spark, root).feature_usage)


def other_features_in_use(spark: SparkSession, root: str) -> DataFrame:
    return features.other_features_in_use(Fleet(spark, root).feature_usage)


def management_pack_usage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return features.management_pack_usage(f.parameters, f.feature_usage)


def licensed_option_usage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return features.licensed_option_usage(f.feature_usage, f.schema_objects, f.parameters,
                                          f.tablespaces, f.instances, f.segments, f.registry)


# Storage
def tablespace_capacity(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return storage.tablespace_capacity(f.tablespaces, f.datafiles, f.segments, f.instances)


def undo_capacity(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return storage.undo_capacity(f.tablespaces, f.datafiles, f.segments, f.instances)


def temp_capacity(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return storage.temp_capacity(f.tablespaces, f.datafiles, f.instances)


def storage_totals(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return storage.storage_totals(f.tablespaces, f.datafiles, f.segments, f.instances)


def dropped_tablespaces(spark: SparkSession, root: str) -> DataFrame:
    return storage.dropped_tablespaces(Fleet(spark, root).tablespaces)


def datafile_capacity(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return storage.datafile_capacity(f.datafiles, f.tablespaces, f.instances)


def segment_class_growth(spark: SparkSession, root: str) -> DataFrame:
    return storage.segment_class_growth(Fleet(spark, root).segments)


def fleet_growth_watch(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    cap = storage.tablespace_capacity(f.tablespaces, f.datafiles, f.segments, f.instances)
    growth = history.tablespace_growth(
        history.snapshot_storage(f.tablespaces, f.datafiles, f.segments, f.instances),
        tablespace_days(f))
    return findings.fleet_growth_watch(cap, growth)


def tablespace_forecast(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    days = tablespace_days(f)
    cap = storage.tablespace_capacity(f.tablespaces, f.datafiles, f.segments, f.instances)
    growth = history.tablespace_growth(
        history.snapshot_storage(f.tablespaces, f.datafiles, f.segments, f.instances), days)
    return findings.tablespace_forecast(cap, growth, days)


# Redo
def switches_per_day(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return redo.switches_per_day(f.redo_switches, audit_as_of(f))


def switches_per_month(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return redo.switches_per_month(f.redo_switches, audit_as_of(f))


def switch_daily_average(spark: SparkSession, root: str) -> DataFrame:
    return redo.switch_daily_average(Fleet(spark, root).redo_switches)


def switch_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    return redo.switch_interval_stats(Fleet(spark, root).redo_switches)


# CPU, waits, jobs and workload
def cpu_health(spark: SparkSession, root: str) -> DataFrame:
    return workload.cpu_health(Fleet(spark, root).perf_counters)


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return workload.metric_summary(Fleet(spark, root).perf_counters)


def block_contention(spark: SparkSession, root: str) -> DataFrame:
    return workload.block_contention(Fleet(spark, root).perf_counters)


def io_wait_events(spark: SparkSession, root: str) -> DataFrame:
    return workload.io_wait_events(Fleet(spark, root).perf_counters)


def top_hard_parse_sessions(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return workload.top_hard_parse_sessions(f.perf_counters, f.instances)


def top_costly_statements(spark: SparkSession, root: str) -> DataFrame:
    return workload.top_costly_statements(Fleet(spark, root).sql_areas)


def sessions_by_user(spark: SparkSession, root: str) -> DataFrame:
    return workload.sessions_by_user(Fleet(spark, root).perf_counters)


def process_memory(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return workload.process_memory(f.perf_counters, f.parameters)


def job_failure_history(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_failure_history(Fleet(spark, root).job_runs)


def job_last_status(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return workload.job_last_status(f.job_runs, audit_as_of(f))


def stats_job_status(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return workload.stats_job_status(f.job_runs, f.instances)


# Memory and ratios
def pool_usage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return memory.pool_usage(f.perf_counters, f.parameters)


def memory_summary(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return memory.memory_summary(f.perf_counters, f.parameters)


def memory_advice(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return readings.memory_advice(f.audit_readings, f.parameters, f.instances)


def dictionary_cache_ratio(spark: SparkSession, root: str) -> DataFrame:
    return ratios.dictionary_cache_ratio(Fleet(spark, root).perf_counters)


def library_cache_ratio(spark: SparkSession, root: str) -> DataFrame:
    return ratios.library_cache_ratio(Fleet(spark, root).perf_counters)


def namespace_hit_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ratios.namespace_hit_ratios(Fleet(spark, root).perf_counters)


def parse_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ratios.parse_ratios(Fleet(spark, root).perf_counters)


def table_scan_ratio(spark: SparkSession, root: str) -> DataFrame:
    return ratios.table_scan_ratio(Fleet(spark, root).perf_counters)


def buffer_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    return ratios.buffer_hit_ratio(Fleet(spark, root).perf_counters)


def redo_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return ratios.redo_efficiency(Fleet(spark, root).perf_counters)


def latch_miss_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ratios.latch_miss_ratios(Fleet(spark, root).perf_counters)


def sort_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return ratios.sort_efficiency(Fleet(spark, root).perf_counters)


# Logs
def log_noise_filter(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return logs.log_noise_filter(logs.log_lines_load(f.alert_lines), f.instances)


def log_timestamp_fill(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_timestamp_fill(logs.prepare_lines(Fleet(spark, root).alert_lines))


def log_daily_digest(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return logs.log_daily_digest(logs.log_timestamp_fill(
        logs.prepare_lines(f.alert_lines), per_database=logs.digest_start(f.instances)))


def log_incidents(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_incidents(log_daily_digest(spark, root))


def alert_log_incident_digest(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return logs.alert_log_incident_digest(f.alert_lines, f.instances)


def log_size_check(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_size_check(Fleet(spark, root).alert_lines)


# Schema hygiene
def invalid_objects(spark: SparkSession, root: str) -> DataFrame:
    return schema.invalid_objects(Fleet(spark, root).schema_objects)


def unusable_indexes(spark: SparkSession, root: str) -> DataFrame:
    return schema.unusable_indexes(Fleet(spark, root).schema_objects)


def unused_indexes(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return schema.unused_indexes(f.schema_objects, f.segments, f.instances)


def large_segments(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return schema.large_segments(f.segments, f.schema_objects)


def user_inventory(spark: SparkSession, root: str) -> DataFrame:
    return schema.user_inventory(Fleet(spark, root).schema_objects)


def objects_in_system_space(spark: SparkSession, root: str) -> DataFrame:
    return schema.objects_in_system_space(Fleet(spark, root).schema_objects)


def colocated_indexes(spark: SparkSession, root: str) -> DataFrame:
    return schema.colocated_indexes(Fleet(spark, root).schema_objects)


def user_roles(spark: SparkSession, root: str) -> DataFrame:
    return schema.user_roles(Fleet(spark, root).schema_objects)


def empty_schemas(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return schema.empty_schemas(f.schema_objects, f.segments)


def schema_footprint(spark: SparkSession, root: str) -> DataFrame:
    return schema.schema_footprint(Fleet(spark, root).segments)


def database_links(spark: SparkSession, root: str) -> DataFrame:
    return schema.database_links(Fleet(spark, root).schema_objects)


def app_synonyms(spark: SparkSession, root: str) -> DataFrame:
    return schema.app_synonyms(Fleet(spark, root).schema_objects)


# Grading
METRIC_RULES = [
    ("Host CPU Utilization (%)", 80.0, 10.0, "hi"),
    ("Database Wait Time Ratio", 30.0, 10.0, "hi"),
]


def metric_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(METRIC_RULES, "metric string, limit double, margin double, direction string")


def sampled_metrics(perf: DataFrame) -> DataFrame:
    """Each system metric of an audit at its longest sampling interval (greatest value)."""
    m = perf.filter(F.col("source") == "metric").withColumn(
        "interval", F.trim(F.col("stat")).try_cast("double"))
    longest = m.groupBy(*K, "item").agg(F.max("interval").alias("longest"))
    top = m.join(longest, K + ["item"]).filter(F.col("interval") == F.col("longest"))
    return top.groupBy(*K, F.col("item").alias("metric")).agg(F.max("value").alias("value"))


def grade_metrics(spark: SparkSession, root: str) -> DataFrame:
    return findings.grade_metrics(sampled_metrics(Fleet(spark, root).perf_counters), metric_rules(spark))


GRADE_METRICS_SQL = """
WITH m AS (SELECT *, TRY_CAST(trim(stat) AS DOUBLE) AS iv FROM perf_counters WHERE source = 'metric'),
t AS (SELECT db_id, snap_date, item AS metric, max(value) AS value FROM m
      WHERE iv = (SELECT max(iv) FROM m x WHERE x.db_id = m.db_id AND x.snap_date = m.snap_date AND x.item = m.item)
      GROUP BY ALL),
r AS (SELECT * FROM (VALUES ('Host CPU Utilization (%)', 80.0, 10.0, 'hi'),
                            ('Database Wait Time Ratio', 30.0, 10.0, 'hi')) v(metric, lim, margin, direction))
SELECT t.db_id, t.snap_date, t.metric, t.value,
       CASE WHEN r.direction = 'lo' THEN (CASE WHEN t.value > r.lim + r.margin THEN 'OK' WHEN t.value < r.lim - r.margin THEN 'ALERT' ELSE 'WARN' END)
            ELSE (CASE WHEN t.value < r.lim - r.margin THEN 'OK' WHEN t.value > r.lim + r.margin THEN 'ALERT' ELSE 'WARN' END) END AS severity
FROM t JOIN r USING (metric)
"""


# Single readings, code and trends
def redo_file_status(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return readings.redo_file_status(f.redo_members, f.audit_readings)


def log_wait_sessions(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return readings.log_wait_sessions(f.audit_readings)


def full_scan_ratio(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return readings.full_scan_ratio(f.datafiles, f.tablespaces, f.audit_readings)


def compile_errors(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return schema.compile_errors(f.code_lines)


def fleet_error_trend(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return trends.fleet_error_trend(logs.log_timestamp_fill(logs.prepare_lines(f.alert_lines)))


def fleet_patch_gap(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return trends.fleet_patch_gap(f.registry, f.instances)


def counter_activity(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return trends.counter_activity(f.perf_counters, f.instances)


def statement_regressions(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return trends.statement_regressions(f.sql_areas)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return trends.schema_drift(f.schema_objects)
