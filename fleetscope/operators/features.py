"""Feature-usage and licence evidence.

Separately licensed options are judged from evidence in the landed data:
usage statistics, catalog entries, settings and storage.  Rules are rows of
data (``OPTION_RULES``), not code paths, so adding an option is adding a row.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import ALERT, NA, OK, WARN, is_app_owner, parse_number
from fleetscope.operators.common import K, audit_properties, instance_counts, settings

EXPORT = "Oracle Utility Datapump (Export)"
DATA_GUARD = "Data Guard"


def _version_key(col) -> F.Column:
    """A dotted version as an array of integers, so '19.10' sorts after '19.9'."""
    return F.transform(F.split(col, r"\."), lambda part: part.try_cast("int"))


def feature_latest_usage(feature_usage: DataFrame) -> DataFrame:
    """Features with detected use on the latest usage date recorded for their name."""
    fu = feature_usage.filter(~F.col("name").isin(EXPORT, DATA_GUARD))
    latest = fu.groupBy(*K, "name").agg(F.max("last_used").alias("latest"))
    out = fu.join(latest, K + ["name"]).filter(
        (F.col("detected") > 0) & (F.col("last_used") == F.col("latest")))
    return out.dropDuplicates(K + ["name", "version"]).select(
        *K, "name", "version", "detected", "in_use", "last_used")


FEATURE_LATEST_USAGE_SQL = """
SELECT DISTINCT ON (db_id, snap_date, name, version) db_id, snap_date, name, version, detected, in_use, last_used
FROM feature_usage f
WHERE name NOT IN ('Oracle Utility Datapump (Export)', 'Data Guard') AND detected > 0
  AND last_used = (SELECT max(g.last_used) FROM feature_usage g
                   WHERE g.db_id = f.db_id AND g.snap_date = f.snap_date AND g.name = f.name)
"""


def feature_text_evidence(feature_usage: DataFrame) -> DataFrame:
    """Whether usage notes show Data Guard network compression or export compression in use."""
    dg = feature_usage.filter(F.col("name") == DATA_GUARD)
    dg_latest = dg.groupBy(*K).agg(F.max("last_used").alias("latest"))
    dg_used = (dg.join(dg_latest, K).filter(F.col("last_used") == F.col("latest"))
               .groupBy(*K).agg(F.max(F.lower(F.col("info")).contains("compression used: true")
                                      .cast("int")).alias("u")))
    ex = feature_usage.filter(F.col("name") == EXPORT).withColumn("vk", _version_key(F.col("version")))
    top = ex.groupBy(*K).agg(F.max("vk").alias("top_vk"))
    ex = ex.join(top, K).filter(F.col("vk") == F.col("top_vk"))
    ex_latest = ex.groupBy(*K).agg(F.max("last_used").alias("latest"))
    count = F.regexp_extract(F.col("info"), r"(?i)compression used:\s*(\d+)", 1)
    ex_used = (ex.join(ex_latest, K)
               .filter(F.col("last_used").isNull() | (F.col("last_used") == F.col("latest")))
               .groupBy(*K).agg(F.max((count.try_cast("bigint") > 0).cast("int")).alias("u")))
    keys = feature_usage.select(*K).distinct()
    a = keys.join(dg_used, K, "left").select(*K, F.lit("dataguard_compression").alias("feature"),
                                             F.coalesce(F.col("u") == 1, F.lit(False)).alias("used"))
    b = keys.join(ex_used, K, "left").select(*K, F.lit("export_compression").alias("feature"),
                                             F.coalesce(F.col("u") == 1, F.lit(False)).alias("used"))
    return a.unionByName(b)


FEATURE_TEXT_EVIDENCE_SQL = """
WITH a AS (SELECT DISTINCT db_id, snap_date FROM feature_usage),
dg AS (SELECT * FROM feature_usage f WHERE name = 'Data Guard'
       AND last_used = (SELECT max(last_used) FROM feature_usage g WHERE g.db_id = f.db_id
                        AND g.snap_date = f.snap_date AND g.name = 'Data Guard')),
ex AS (SELECT *, list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS INTEGER)) AS vk
       FROM feature_usage WHERE name = 'Oracle Utility Datapump (Export)'),
ex2 AS (SELECT * FROM ex e WHERE vk = (SELECT max(vk) FROM ex x WHERE x.db_id = e.db_id AND x.snap_date = e.snap_date)),
ex3 AS (SELECT * FROM ex2 e WHERE last_used IS NULL
        OR last_used = (SELECT max(last_used) FROM ex2 x WHERE x.db_id = e.db_id AND x.snap_date = e.snap_date))
SELECT a.db_id, a.snap_date, 'dataguard_compression' AS feature,
       EXISTS (SELECT 1 FROM dg WHERE dg.db_id = a.db_id AND dg.snap_date = a.snap_date
               AND contains(lower(dg.info), 'compression used: true')) AS used
FROM a
UNION ALL
SELECT a.db_id, a.snap_date, 'export_compression',
       EXISTS (SELECT 1 FROM ex3 WHERE ex3.db_id = a.db_id AND ex3.snap_date = a.snap_date
               AND TRY_CAST(regexp_extract(ex3.info, '(?i)compression used:\\s*(\\d+)', 1) AS BIGINT) > 0)
FROM a
"""


def other_features_in_use(feature_usage: DataFrame) -> DataFrame:
    """Features in use now, apart from export and Data Guard; versions are not merged."""
    fu = feature_usage.filter((F.col("in_use") == F.lit(True)) & ~F.col("name").isin(EXPORT, DATA_GUARD))
    return fu.dropDuplicates(K + ["name", "version"]).select(
        *K, "name", "version", F.col("detected").alias("usages"))


OTHER_FEATURES_IN_USE_SQL = """
SELECT DISTINCT ON (db_id, snap_date, name, version) db_id, snap_date, name, version, detected AS usages
FROM feature_usage
WHERE in_use AND name NOT IN ('Oracle Utility Datapump (Export)', 'Data Guard')
"""


#: Features of the diagnostic and tuning packs: whole names, parts of names and beginnings of names.
PACK_NAMES = ("automatic workload repository", "sql access", "addm")
PACK_PARTS = ("awr report", "awr baseline", "sql tuning", "sql monit")
PACK_STARTS = ("sql perf", "em perf")


def management_pack_usage(parameters: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Pack access and DDL logging settings, and any diagnostic or tuning pack use.

    Every audit with a setting or a feature row counts; one without a matching
    feature has used neither pack.
    """
    live = settings(parameters, ["control_management_pack_access", "enable_ddl_logging"],
                    aliases={"control_management_pack_access": "pack",
                             "enable_ddl_logging": "ddl"})
    name = F.lower(F.col("name"))
    packs = (feature_usage.distinct()
             .filter(name.isin(*PACK_NAMES) | reduce(Column.__or__, map(name.contains, PACK_PARTS))
                     | reduce(Column.__or__, map(name.startswith, PACK_STARTS)))
             .groupBy(*K).agg(F.sum("detected").alias("uses")))
    keys = feature_usage.select(*K).unionByName(parameters.select(*K)).distinct()
    out = keys.join(live, K, "left").join(packs, K, "left")

    def squeeze(c):
        return F.upper(F.trim(F.col(c)))

    uses = F.coalesce(F.col("uses"), F.lit(0))
    rows = F.array(
        F.struct(F.lit("pack_access").alias("item"), F.col("pack").alias("value"),
                 F.when(squeeze("pack") == "NONE", OK).otherwise(WARN).alias("severity")),
        F.struct(F.lit("ddl_logging").alias("item"), F.col("ddl").alias("value"),
                 F.when(squeeze("ddl") == "FALSE", OK).otherwise(WARN).alias("severity")),
        F.struct(F.lit("pack_usage").alias("item"), uses.cast("string").alias("value"),
                 F.when(uses > 0, ALERT).otherwise(OK).alias("severity")))
    return out.select(*K, F.inline(rows))


MANAGEMENT_PACK_USAGE_SQL = """
WITH a AS (SELECT db_id, snap_date FROM feature_usage UNION SELECT db_id, snap_date FROM db_parameters),
l AS (SELECT db_id, snap_date,
             max(value) FILTER (WHERE name = 'control_management_pack_access') AS pack,
             max(value) FILTER (WHERE name = 'enable_ddl_logging') AS ddl
      FROM db_parameters WHERE scope = 'live' GROUP BY ALL),
u AS (SELECT db_id, snap_date, sum(detected) AS uses FROM (SELECT DISTINCT * FROM feature_usage)
      WHERE regexp_matches(lower(name),
        '^(automatic workload repository|sql access|addm)$|awr report|awr baseline|sql tuning|sql monit|^sql perf|^em perf')
      GROUP BY ALL)
SELECT a.db_id, a.snap_date, 'pack_access' AS item, l.pack AS value,
       CASE WHEN upper(trim(l.pack)) = 'NONE' THEN 'OK' ELSE 'WARN' END AS severity
FROM a LEFT JOIN l USING (db_id, snap_date)
UNION ALL
SELECT a.db_id, a.snap_date, 'ddl_logging', l.ddl,
       CASE WHEN upper(trim(l.ddl)) = 'FALSE' THEN 'OK' ELSE 'WARN' END
FROM a LEFT JOIN l USING (db_id, snap_date)
UNION ALL
SELECT a.db_id, a.snap_date, 'pack_usage', CAST(coalesce(u.uses, 0) AS VARCHAR),
       CASE WHEN coalesce(u.uses, 0) > 0 THEN 'ALERT' ELSE 'OK' END
FROM a LEFT JOIN u USING (db_id, snap_date)
"""

class OptionRule(NamedTuple):
    """A separately licensed option: what must hold for it to count, and what shows its use."""

    option: str
    evidence: tuple[str, ...]  # names of used features, or of the facts below
    min_version: int = 0
    product: str | None = None  # the product option that must not be off
    needs: str | None = None  # a fact that must hold


COMPRESSED_TABLES = "compressed application tables"
COMPRESSED_ARCHIVES = "compressed archive destinations"
PARTITIONED = "partitioned application segments"
ENCRYPTED = "encrypted tablespaces"
CONTAINER = "container database"
CLUSTERED = "clustered with several instances"
IN_MEMORY = "in-memory area sized"
#: Schemas that come with an option.
OPTION_SCHEMAS = ("MDSYS", "DVSYS")
ADVANCED_TABLE_COMPRESSION = ("FOR ALL OPERATIONS", "OLTP", "ADVANCED")

OPTION_RULES = (
    OptionRule("Advanced Compression: tables", (COMPRESSED_TABLES,), 11, "Advanced Compression"),
    OptionRule("Advanced Compression: LOBs", ("SecureFile Compression (user)", "SecureFile Deduplication (user)"),
               11, "Advanced Compression"),
    OptionRule("Advanced Compression: standby transport", ("dataguard_compression",), 11, "Advanced Compression"),
    OptionRule("Advanced Compression: archives", (COMPRESSED_ARCHIVES,), 11, "Advanced Compression"),
    OptionRule("Advanced Compression: exports", ("export_compression",), 11, "Advanced Compression"),
    OptionRule("Advanced Compression: flashback archive", ("Flashback Data Archive",), 11, "Advanced Compression"),
    OptionRule("Data Mining", ("Data Mining",), 11, "Data Mining"),
    OptionRule("Active Data Guard", ("Active Data Guard - Real-Time Query on Physical Standby",), 11,
               "Active Data Guard"),
    OptionRule("Real Application Clusters", (CLUSTERED,), 0, "Real Application Clusters"),
    OptionRule("Spatial", ("Spatial",), 0, "Spatial", "MDSYS"),
    OptionRule("Tuning Pack", ("Tuning Pack", "SQL Tuning Advisor", "SQL Access Advisor", "SQL Profile",
                               "SQL Tuning Set (user)")),
    OptionRule("Diagnostic Pack", ("Diagnostic Pack",)),
    OptionRule("Multitenant", (CONTAINER,), 12),
    OptionRule("Partitioning", (PARTITIONED,), 0, "Partitioning"),
    OptionRule("Advanced Security", (ENCRYPTED,), 11, None, ENCRYPTED),
    OptionRule("Database Vault", ("Database Vault",), 0, None, "DVSYS"),
    OptionRule("Label Security", ("Label Security",), 0, "Label Security"),
    OptionRule("OLAP", ("OLAP - Analytic Workspaces", "OLAP - Cubes"), 11, "OLAP"),
    OptionRule("In-Memory", ("In-Memory Column Store",), 12, None, IN_MEMORY),
)


def option_facts(feature_usage: DataFrame, schema_objects: DataFrame, parameters: DataFrame,
                 tablespaces: DataFrame, instances: DataFrame, segments: DataFrame,
                 registry: DataFrame) -> DataFrame:
    """Per audit, the set of facts that the option rules name: at most a few dozen short texts."""
    def fact(df: DataFrame, name) -> DataFrame:
        return df.select(*K, (F.lit(name) if isinstance(name, str) else name).alias("fact"))

    app = is_app_owner("owner")
    names = {e for rule in OPTION_RULES for e in rule.evidence}
    products = {rule.product for rule in OPTION_RULES if rule.product}
    live = parameters.filter(F.col("scope") == "live")
    several = (live.filter(F.col("name") == "cluster_database").select(*K).distinct()
               .join(instance_counts(instances), K).filter(F.col("n_instances") > 1))
    found = [
        fact(feature_usage.filter((F.col("detected") > 0) & F.col("name").isin(*names)), F.col("name")),
        fact(feature_text_evidence(feature_usage).filter("used"), F.col("feature")),
        fact(schema_objects.filter((F.col("kind") == "table") & app
                                   & F.upper("detail").isin(*ADVANCED_TABLE_COMPRESSION)), COMPRESSED_TABLES),
        fact(schema_objects.filter((F.col("kind") == "user") & F.col("owner").isin(*OPTION_SCHEMAS)), F.col("owner")),
        fact(live.filter(F.lower("name").contains("log_archive_dest")
                         & F.upper("value").contains("COMPRESSION=ENABLE")), COMPRESSED_ARCHIVES),
        fact(live.filter((F.col("name") == "inmemory_size") & (parse_number(F.col("value")) > 0)), IN_MEMORY),
        fact(segments.filter(app & F.col("type").contains("PARTITION")), PARTITIONED),
        fact(tablespaces.filter("encrypted"), ENCRYPTED),
        fact(instances.filter("is_container"), CONTAINER),
        fact(several, CLUSTERED),
        fact(registry.filter((F.col("kind") == "option") & F.col("id").isin(*products) & F.col("enabled").isNotNull()),
             F.concat(F.col("id"), F.when(F.col("enabled"), F.lit(" is on")).otherwise(F.lit(" is off")))),
    ]
    return reduce(DataFrame.unionByName, found).groupBy(*K).agg(F.collect_set("fact").alias("facts"))


def licensed_option_usage(feature_usage: DataFrame, schema_objects: DataFrame,
                          parameters: DataFrame, tablespaces: DataFrame, instances: DataFrame,
                          segments: DataFrame, registry: DataFrame) -> DataFrame:
    """Per audit and licensed option: whether it is installed, gated and used, with the evidence.

    ``installed`` is what the product registry says, NULL where it says
    nothing.  ``gated`` is true if the release is recent enough, the option
    is not known to be off and its precondition holds.  NA when it is false,
    ALERT when there is evidence of use, otherwise OK.
    """
    facts = option_facts(feature_usage, schema_objects, parameters, tablespaces, instances, segments, registry)
    audits = audit_properties(instances).select(*K, "major_version").join(facts, K, "left")
    audits = audits.withColumn("facts", F.coalesce("facts", F.array().cast("array<string>")))

    def holds(name: str) -> Column:
        return F.array_contains("facts", name)

    def judged(rule: OptionRule) -> Column:
        installed = F.lit(None).cast("boolean")
        if rule.product:
            installed = F.when(holds(f"{rule.product} is on"), True).when(holds(f"{rule.product} is off"), False)
        gated = (F.col("major_version") >= rule.min_version) & F.coalesce(installed, F.lit(True))
        if rule.needs:
            gated = gated & holds(rule.needs)
        evidence = F.array_sort(F.array_intersect("facts", F.array(*map(F.lit, rule.evidence))))
        return F.struct(F.lit(rule.option).alias("option"), installed.alias("installed"), gated.alias("gated"),
                        (F.size(evidence) > 0).alias("used"), evidence.alias("evidence"))

    rows = audits.select(*K, F.inline(F.array(*map(judged, OPTION_RULES))))
    return rows.withColumn("severity", F.when(~F.col("gated"), NA).when(F.col("used"), ALERT).otherwise(OK))
