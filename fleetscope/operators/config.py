"""Configuration inventory and posture: host, instance, software, settings and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import ALERT, INFO, OK, WARN, hi, mib, parse_number
from fleetscope.operators.common import K, audit_properties, counters, settings

OS_ITEMS = {"NUM_CPUS": "cpus", "NUM_CPU_CORES": "cores", "NUM_CPU_SOCKETS": "sockets",
            "PHYSICAL_MEMORY_BYTES": "ram_bytes"}
LICENSE_ITEMS = {"cpu_count_current": "cpu_current", "cpu_count_highwater": "cpu_peak",
                 "cpu_core_count_current": "cores_current", "cpu_core_count_highwater": "cores_peak",
                 "cpu_socket_count_current": "sockets_current",
                 "cpu_socket_count_highwater": "sockets_peak"}


def host_inventory(instances: DataFrame, perf: DataFrame) -> DataFrame:
    """Host platform, CPUs, cores, sockets and RAM beside current and peak licensed counts."""
    platform = instances.groupBy(*K).agg(F.max("platform").alias("platform"))
    os_ = counters(perf, "osstat", OS_ITEMS, aliases=OS_ITEMS)
    lic = counters(perf, "license", LICENSE_ITEMS, aliases=LICENSE_ITEMS)
    out = platform.join(os_, K, "left").join(lic, K, "left")
    whole = [F.col(c).cast("bigint").alias(c) for c in ("cpus", "cores", "sockets")]
    peaks = [F.col(c).cast("bigint").alias(c) for c in LICENSE_ITEMS.values()]
    return out.select(*K, "platform", *whole, mib("ram_bytes").alias("ram_mib"), *peaks)


HOST_INVENTORY_SQL = """
SELECT i.db_id, i.snap_date, i.platform,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'osstat' AND stat = 'value' AND item = 'NUM_CPUS') AS BIGINT) AS cpus,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'osstat' AND stat = 'value' AND item = 'NUM_CPU_CORES') AS BIGINT) AS cores,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'osstat' AND stat = 'value' AND item = 'NUM_CPU_SOCKETS') AS BIGINT) AS sockets,
  CAST(round((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'osstat' AND stat = 'value' AND item = 'PHYSICAL_MEMORY_BYTES') / 1048576.0, 2) AS DECIMAL(20,2)) AS ram_mib,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'license' AND stat = 'value' AND item = 'cpu_count_current') AS BIGINT) AS cpu_current,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'license' AND stat = 'value' AND item = 'cpu_count_highwater') AS BIGINT) AS cpu_peak,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'license' AND stat = 'value' AND item = 'cpu_core_count_current') AS BIGINT) AS cores_current,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'license' AND stat = 'value' AND item = 'cpu_core_count_highwater') AS BIGINT) AS cores_peak,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'license' AND stat = 'value' AND item = 'cpu_socket_count_current') AS BIGINT) AS sockets_current,
  CAST((SELECT max(value) FROM perf_counters p WHERE p.db_id = i.db_id AND p.snap_date = i.snap_date AND source = 'license' AND stat = 'value' AND item = 'cpu_socket_count_highwater') AS BIGINT) AS sockets_peak
FROM (SELECT db_id, snap_date, max(platform) AS platform FROM db_instances GROUP BY ALL) i
"""


def instance_inventory(instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per instance: names, creation and startup, block size, server mode, recycle bin, spfile grade."""
    inst = instances.dropDuplicates(K + ["instance_name"])
    live = settings(parameters, ["recyclebin", "shared_servers", "spfile"])
    out = inst.join(live, K, "left")
    shared = parse_number(F.col("shared_servers")) > 0
    blank_spfile = F.col("spfile").isNull() | (F.trim(F.col("spfile")) == "")
    return out.select(
        *K, "instance_name", "db_name", "host", "created", "started", "block_size",
        F.when(shared, "SHARED").otherwise("DEDICATED").alias("server_mode"),
        "recyclebin",
        F.when(blank_spfile, WARN).otherwise(OK).alias("spfile_severity"))


INSTANCE_INVENTORY_SQL = """
WITH l AS (SELECT db_id, snap_date,
                  max(value) FILTER (WHERE name = 'recyclebin') AS rb,
                  max(value) FILTER (WHERE name = 'shared_servers') AS ss,
                  max(value) FILTER (WHERE name = 'spfile') AS sp
           FROM db_parameters WHERE scope = 'live' GROUP BY ALL),
i AS (SELECT DISTINCT ON (db_id, snap_date, instance_name) * FROM db_instances)
SELECT i.db_id, i.snap_date, i.instance_name, i.db_name, i.host, i.created, i.started, i.block_size,
       CASE WHEN TRY_CAST(trim(l.ss) AS DOUBLE) > 0 THEN 'SHARED' ELSE 'DEDICATED' END AS server_mode,
       l.rb AS recyclebin,
       CASE WHEN l.sp IS NULL OR trim(l.sp) = '' THEN 'WARN' ELSE 'OK' END AS spfile_severity
FROM i LEFT JOIN l USING (db_id, snap_date)
"""


def nondefault_parameters(parameters: DataFrame, instances: DataFrame) -> DataFrame:
    """Non-default live settings, plus the audit-trail setting with the audit table's row count."""
    live = parameters.filter((F.col("scope") == "live") & (
        (F.col("is_default") == F.lit(False)) | (F.col("name") == "audit_trail")))
    rows = live.groupBy(*K, "name").agg(F.max("value").alias("value"))
    trail = audit_properties(instances).select(*K, "audit_trail_rows")
    out = rows.join(trail, K, "left")
    norm = F.upper(F.trim(F.col("value")))
    severity = (F.when(F.col("name") == "use_large_pages",
                       F.when(norm.eqNullSafe(F.lit("FALSE")), WARN).otherwise(OK))
                .when(F.col("name") == "audit_trail",
                      F.when(norm.eqNullSafe(F.lit("NONE")), OK).otherwise(WARN))
                .otherwise(INFO))
    return out.select(*K, "name", "value", severity.alias("severity"),
                      F.when(F.col("name") == "audit_trail", F.col("audit_trail_rows"))
                      .alias("audit_rows"))


NONDEFAULT_PARAMETERS_SQL = """
SELECT p.db_id, p.snap_date, p.name, max(p.value) AS value,
       CASE WHEN p.name = 'use_large_pages' THEN
              CASE WHEN upper(trim(max(p.value))) = 'FALSE' THEN 'WARN' ELSE 'OK' END
            WHEN p.name = 'audit_trail' THEN
              CASE WHEN upper(trim(max(p.value))) = 'NONE' THEN 'OK' ELSE 'WARN' END
            ELSE 'INFO' END AS severity,
       CASE WHEN p.name = 'audit_trail' THEN
         (SELECT max(audit_trail_rows) FROM db_instances i WHERE i.db_id = p.db_id AND i.snap_date = p.snap_date)
       END AS audit_rows
FROM db_parameters p
WHERE p.scope = 'live' AND (p.is_default = false OR p.name = 'audit_trail')
GROUP BY p.db_id, p.snap_date, p.name
"""


def archive_posture(instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Archiving mode, archive destinations and format, graded for missing archiving."""
    mode = instances.groupBy(*K).agg(F.max("log_mode").alias("log_mode"))
    live = parameters.filter(F.col("scope") == "live")
    lname = F.lower(F.col("name"))
    is_dest = lname.startswith("log_archive_dest") & ~lname.contains("state")
    dest_value = F.when(is_dest & F.col("value").isNotNull() & (F.trim(F.col("value")) != ""),
                        F.col("value"))
    wide = live.groupBy(*K).agg(
        F.array_sort(F.collect_set(dest_value)).alias("destinations"),
        F.max(F.when(F.col("name") == "log_archive_format", F.col("value"))).alias("format"),
        F.max(F.when(F.col("name") == "db_recovery_file_dest", F.col("value"))).alias("fra"))
    out = mode.join(wide, K, "left")
    dests = F.coalesce(F.col("destinations"), F.array().cast("array<string>"))
    archiving = F.col("log_mode") == "ARCHIVELOG"
    fra_set = F.col("fra").isNotNull() & (F.trim(F.col("fra")) != "")
    dest_sev = (F.when(archiving & (F.size(dests) == 0), F.when(fra_set, WARN).otherwise(ALERT))
                .otherwise(OK))
    return out.select(*K, "log_mode",
                      F.when(archiving, OK).otherwise(WARN).alias("mode_severity"),
                      dests.alias("destinations"), "format", dest_sev.alias("dest_severity"))


ARCHIVE_POSTURE_SQL = """
WITH m AS (SELECT db_id, snap_date, max(log_mode) AS log_mode FROM db_instances GROUP BY ALL),
l AS (SELECT * FROM db_parameters WHERE scope = 'live'),
d AS (SELECT db_id, snap_date, list_sort(list(DISTINCT value)) AS destinations FROM l
      WHERE lower(name) LIKE 'log_archive_dest%' AND lower(name) NOT LIKE '%state%'
        AND value IS NOT NULL AND trim(value) <> '' GROUP BY ALL),
f AS (SELECT db_id, snap_date, max(value) FILTER (WHERE name = 'log_archive_format') AS fmt,
             max(value) FILTER (WHERE name = 'db_recovery_file_dest') AS fra FROM l GROUP BY ALL)
SELECT m.db_id, m.snap_date, m.log_mode,
       CASE WHEN m.log_mode = 'ARCHIVELOG' THEN 'OK' ELSE 'WARN' END AS mode_severity,
       coalesce(d.destinations, []) AS destinations, f.fmt AS format,
       CASE WHEN m.log_mode = 'ARCHIVELOG' AND d.destinations IS NULL THEN
              CASE WHEN f.fra IS NOT NULL AND trim(f.fra) <> '' THEN 'WARN' ELSE 'ALERT' END
            ELSE 'OK' END AS dest_severity
FROM m LEFT JOIN d USING (db_id, snap_date) LEFT JOIN f USING (db_id, snap_date)
"""


def software_inventory(registry: DataFrame) -> DataFrame:
    """Per audit: the patch history, the installed components and the enabled options."""
    kept = registry.filter(F.col("kind").isin("patch", "component") | ((F.col("kind") == "option") & F.col("enabled")))
    return kept.select(*K, "kind", "id", "name", "version", "status", "applied").distinct()
