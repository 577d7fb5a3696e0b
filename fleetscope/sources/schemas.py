"""Declared schemas of the landed fleet telemetry.

Reading with a declared schema skips footer-based inference across thousands
of files and makes a renamed or retyped export fail loudly at the scan.
Audit tables carry ``(db_id, snap_date)``; event tables carry ``db_id`` only.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

S, L, D, B, T, DT = StringType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType(), DateType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


AUDIT = (("db_id", L), ("snap_date", DT))

SCHEMAS: dict[str, StructType] = {
    "db_instances": _schema(*AUDIT, ("db_name", S), ("instance_name", S), ("host", S),
                            ("platform", S), ("major_version", L), ("block_size", L),
                            ("created", T), ("started", T), ("log_mode", S), ("role", S),
                            ("is_container", B), ("default_tablespace", S),
                            ("default_temp_tablespace", S), ("audit_user", S),
                            ("audit_trail_rows", L)),
    "db_parameters": _schema(*AUDIT, ("scope", S), ("name", S), ("value", S),
                             ("display_value", S), ("is_default", B)),
    "db_tablespaces": _schema(*AUDIT, ("tablespace", S), ("contents", S), ("status", S),
                              ("bigfile", B), ("encrypted", B)),
    "db_datafiles": _schema(*AUDIT, ("file_id", L), ("path", S), ("tablespace", S),
                            ("is_temp", B), ("bytes", L), ("blocks", L), ("max_bytes", L),
                            ("autoextend", B), ("increment_blocks", L)),
    "db_segments": _schema(*AUDIT, ("owner", S), ("name", S), ("type", S), ("tablespace", S),
                           ("bytes", L), ("blocks", L)),
    "redo_switches": _schema(("db_id", L), ("first_time", T), ("first_change", L),
                             ("switch_change", L)),
    "alert_lines": _schema(("db_id", L), ("line_no", L), ("text", S)),
    "sql_areas": _schema(*AUDIT, ("address", S), ("text", S), ("command_type", L),
                         ("executions", L), ("parse_calls", L), ("sorts", L),
                         ("disk_reads", L), ("elapsed_us", L), ("buffer_gets", L)),
    "perf_counters": _schema(*AUDIT, ("source", S), ("qualifier", S), ("item", S), ("stat", S),
                             ("value", D)),
    "job_runs": _schema(("db_id", L), ("owner", S), ("job_name", S), ("logged", T),
                        ("status", S)),
    "feature_usage": _schema(*AUDIT, ("name", S), ("version", S), ("detected", L),
                             ("in_use", B), ("last_used", T), ("info", S)),
    "schema_objects": _schema(*AUDIT, ("kind", S), ("owner", S), ("name", S), ("obj_type", S),
                              ("status", S), ("tablespace", S), ("ref_owner", S),
                              ("ref_name", S), ("num_value", L), ("detail", S)),
    "redo_members": _schema(*AUDIT, ("group_id", L), ("path", S), ("type", S), ("status", S)),
    "audit_readings": _schema(*AUDIT, ("kind", S), ("id", L), ("name", S), ("state", S),
                              ("amount", L), ("total", L), ("factor", D)),
    "code_lines": _schema(*AUDIT, ("kind", S), ("owner", S), ("name", S), ("type", S),
                          ("sequence", L), ("line", L), ("position", L), ("text", S)),
    "registry": _schema(*AUDIT, ("kind", S), ("id", S), ("name", S), ("version", S),
                        ("status", S), ("applied", T), ("enabled", B)),
}

# Columns that a well-formed export never leaves empty; a row missing one is rejected.
# Lines of logs and source code may be blank.
REQUIRED: dict[str, tuple[str, ...]] = {
    "db_instances": ("db_id", "snap_date", "db_name", "instance_name", "host", "platform",
                     "major_version", "block_size", "created", "started", "log_mode", "role",
                     "is_container", "default_tablespace", "audit_user"),
    "db_parameters": ("db_id", "snap_date", "scope", "name"),
    "db_tablespaces": ("db_id", "snap_date", "tablespace", "contents", "status", "bigfile"),
    "db_datafiles": ("db_id", "snap_date", "file_id", "path", "tablespace", "is_temp", "bytes",
                     "blocks", "max_bytes", "autoextend", "increment_blocks"),
    "db_segments": ("db_id", "snap_date", "owner", "name", "type", "tablespace", "bytes",
                    "blocks"),
    "redo_switches": ("db_id", "first_time", "first_change", "switch_change"),
    "alert_lines": ("db_id", "line_no"),
    "sql_areas": ("db_id", "snap_date", "address", "text", "command_type", "executions",
                  "parse_calls", "sorts", "disk_reads", "elapsed_us", "buffer_gets"),
    "perf_counters": ("db_id", "snap_date", "source", "item", "stat", "value"),
    "job_runs": ("db_id", "owner", "job_name", "logged"),
    "feature_usage": ("db_id", "snap_date", "name", "version", "detected", "in_use"),
    "schema_objects": ("db_id", "snap_date", "kind", "owner"),
    "redo_members": ("db_id", "snap_date", "group_id", "path", "type"),
    "audit_readings": ("db_id", "snap_date", "kind", "id"),
    "code_lines": ("db_id", "snap_date", "kind", "owner", "name", "type", "sequence", "line"),
    "registry": ("db_id", "snap_date", "kind", "id"),
}

EVENT_TABLES = ("redo_switches", "alert_lines", "job_runs")
