"""Schema hygiene: invalid objects, index health, large segments, users and their objects.

All catalog entries land in one long table, ``schema_objects``, tagged by
``kind``; each check filters its kinds and joins on the audit key plus the
owner and name, so work is spread over many keys rather than per database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import EXCLUDED_OWNERS, is_app_owner, mib
from fleetscope.functions.owners import EXCLUDED_SQL
from fleetscope.operators.common import K, audit_properties

RECYCLED = "BIN$"


def _kind(objs: DataFrame, kind: str) -> DataFrame:
    return objs.filter(F.col("kind") == kind)


def invalid_objects(objects: DataFrame) -> DataFrame:
    """Objects of any owner whose status is not valid; recycle-bin names are skipped, missing names are not."""
    obj = _kind(objects, "object")
    status_ok = F.upper(F.trim(F.col("status"))) == "VALID"
    bad = obj.filter(~F.coalesce(status_ok, F.lit(False)) & ~F.coalesce(F.col("name").startswith(RECYCLED), F.lit(False)))
    return bad.select(*K, "owner", "name", "obj_type", "status").distinct()


INVALID_OBJECTS_SQL = """
SELECT DISTINCT db_id, snap_date, owner, name, obj_type, status FROM schema_objects
WHERE kind = 'object' AND (status IS NULL OR upper(trim(status)) <> 'VALID')
  AND (name IS NULL OR NOT starts_with(name, 'BIN$'))
"""


def unusable_indexes(objects: DataFrame) -> DataFrame:
    """Indexes whose status is neither VALID nor N/A (exact comparison), NULL included."""
    idx = _kind(objects, "index")
    bad = idx.filter(~F.coalesce(F.col("status").isin("VALID", "N/A"), F.lit(False)))
    return bad.select(*K, "owner", "name", F.col("ref_name").alias("table"), "status").distinct()


UNUSABLE_INDEXES_SQL = """
SELECT DISTINCT db_id, snap_date, owner, name, ref_name AS "table", status FROM schema_objects
WHERE kind = 'index' AND (status IS NULL OR status NOT IN ('VALID', 'N/A'))
"""


def unused_indexes(objects: DataFrame, segments: DataFrame, instances: DataFrame) -> DataFrame:
    """From release 19: application indexes with a segment and no recorded execution count."""
    recent = audit_properties(instances).filter(F.col("major_version") >= 19).select(*K)
    key = K + ["owner", "name"]
    idx = (_kind(objects, "index")
           .filter(is_app_owner("owner") & ~F.col("name").startswith(RECYCLED)
                   & ~F.col("name").startswith("SYS_IL"))
           .join(recent, K, "left_semi"))
    idx = idx.groupBy(*key).agg(F.max("ref_name").alias("table"),
                                F.max("detail").alias("constraint_kind"))
    counted = _kind(objects, "index_usage").filter(F.col("num_value").isNotNull()).select(*key)
    sizes = segments.distinct().groupBy(*key).agg(F.sum("bytes").alias("b"))
    out = idx.join(counted, key, "left_anti").join(sizes, key)
    return out.select(*K, "owner", "table", "name", "constraint_kind", mib("b").alias("mib"))


UNUSED_INDEXES_SQL = """
WITH v AS (SELECT db_id, snap_date FROM db_instances GROUP BY ALL HAVING max(major_version) >= 19),
i AS (SELECT db_id, snap_date, owner, name, max(ref_name) AS tbl, max(detail) AS ck FROM schema_objects
      WHERE kind = 'index' AND owner IS NOT NULL AND owner NOT IN ({excluded})
        AND NOT starts_with(name, 'BIN$') AND NOT starts_with(name, 'SYS_IL') GROUP BY ALL),
s AS (SELECT db_id, snap_date, owner, name, sum(bytes) AS b FROM (SELECT DISTINCT * FROM db_segments) GROUP BY ALL)
SELECT i.db_id, i.snap_date, i.owner, i.tbl AS "table", i.name, i.ck AS constraint_kind,
       CAST(round(s.b / 1048576.0, 2) AS DECIMAL(20,2)) AS mib
FROM i JOIN v USING (db_id, snap_date) JOIN s USING (db_id, snap_date, owner, name)
WHERE NOT EXISTS (SELECT 1 FROM schema_objects u WHERE u.kind = 'index_usage' AND u.num_value IS NOT NULL
                  AND u.db_id = i.db_id AND u.snap_date = i.snap_date AND u.owner = i.owner AND u.name = i.name)
""".replace("{excluded}", EXCLUDED_SQL)


def large_segments(segments: DataFrame, objects: DataFrame, limit_mib: int = 100) -> DataFrame:
    """Application table, index and LOB segments over ``limit_mib`` MiB, with an index's table."""
    key = K + ["owner", "name", "type"]
    app = segments.filter(is_app_owner("owner") & (
        F.col("type").startswith("TABLE") | F.col("type").startswith("INDEX")
        | F.col("type").startswith("LOB")))
    sized = app.distinct().groupBy(*key).agg(F.sum("bytes").alias("b")) \
        .filter(F.col("b") > limit_mib * 1048576)
    parents = (_kind(objects, "index").groupBy(*K, "owner", "name")
               .agg(F.max("ref_name").alias("idx_table")))
    out = sized.join(parents, K + ["owner", "name"], "left")
    parent = F.when(F.col("type").startswith("INDEX"), F.col("idx_table"))
    return out.select(*key, parent.alias("parent"),
                      F.round(F.col("b") / 1048576.0).cast("bigint").alias("mib"))


LARGE_SEGMENTS_SQL = """
WITH s AS (SELECT db_id, snap_date, owner, name, type, sum(bytes) AS b FROM (SELECT DISTINCT * FROM db_segments)
           WHERE owner IS NOT NULL AND owner NOT IN ({excluded})
             AND (type LIKE 'TABLE%' OR type LIKE 'INDEX%' OR type LIKE 'LOB%') GROUP BY ALL)
SELECT s.db_id, s.snap_date, s.owner, s.name, s.type,
       CASE WHEN s.type LIKE 'INDEX%' THEN (SELECT max(ref_name) FROM schema_objects o WHERE o.kind = 'index'
            AND o.db_id = s.db_id AND o.snap_date = s.snap_date AND o.owner = s.owner AND o.name = s.name) END AS parent,
       CAST(round(s.b / 1048576.0) AS BIGINT) AS mib
FROM s WHERE s.b > 100 * 1048576
""".replace("{excluded}", EXCLUDED_SQL)


def user_inventory(objects: DataFrame) -> DataFrame:
    """Every user with default and temporary tablespace, flagged when an application owner."""
    users = _kind(objects, "user").select(*K, F.col("owner").alias("username"),
                                          F.col("tablespace").alias("default_tablespace"),
                                          F.col("detail").alias("temp_tablespace")).distinct()
    return users.withColumn("is_app", ~F.col("username").isin(list(EXCLUDED_OWNERS)))


USER_INVENTORY_SQL = """
SELECT DISTINCT db_id, snap_date, owner AS username, tablespace AS default_tablespace,
       detail AS temp_tablespace, owner NOT IN ({excluded}) AS is_app
FROM schema_objects WHERE kind = 'user'
""".replace("{excluded}", EXCLUDED_SQL)


def objects_in_system_space(objects: DataFrame) -> DataFrame:
    """Application tables and indexes stored in the SYSTEM tablespace, counted by owner and kind."""
    rows = objects.filter(F.col("kind").isin("table", "index") & is_app_owner("owner")
                          & (F.col("tablespace") == "SYSTEM"))
    return rows.groupBy(*K, "owner", "kind").agg(F.countDistinct("name").alias("n"))


OBJECTS_IN_SYSTEM_SPACE_SQL = """
SELECT db_id, snap_date, owner, kind, count(DISTINCT name) AS n FROM schema_objects
WHERE kind IN ('table', 'index') AND owner IS NOT NULL AND owner NOT IN ({excluded}) AND tablespace = 'SYSTEM'
GROUP BY ALL
""".replace("{excluded}", EXCLUDED_SQL)


def colocated_indexes(objects: DataFrame) -> DataFrame:
    """Application indexes in the same tablespace as their table, by owner and tablespace."""
    idx = (_kind(objects, "index").filter(is_app_owner("owner"))
           .select(*K, "owner", "name", F.col("ref_owner").alias("t_owner"),
                   F.col("ref_name").alias("t_name"), "tablespace").distinct())
    tables = (_kind(objects, "table")
              .select(*K, F.col("owner").alias("t_owner"), F.col("name").alias("t_name"),
                      "tablespace").distinct())
    both = idx.join(tables, K + ["t_owner", "t_name", "tablespace"])
    return both.groupBy(*K, "owner", "tablespace").agg(F.countDistinct("name").alias("n"))


COLOCATED_INDEXES_SQL = """
SELECT i.db_id, i.snap_date, i.owner, i.tablespace, count(DISTINCT i.name) AS n
FROM schema_objects i JOIN schema_objects t
  ON t.kind = 'table' AND t.db_id = i.db_id AND t.snap_date = i.snap_date
 AND t.owner = i.ref_owner AND t.name = i.ref_name AND t.tablespace = i.tablespace
WHERE i.kind = 'index' AND i.owner IS NOT NULL AND i.owner NOT IN ({excluded})
GROUP BY ALL
""".replace("{excluded}", EXCLUDED_SQL)


def user_roles(objects: DataFrame) -> DataFrame:
    """Direct role grants of application users; a user without grants appears with a NULL role."""
    users = (_kind(objects, "user").filter(is_app_owner("owner"))
             .select(*K, F.col("owner").alias("username")).distinct())
    grants = (_kind(objects, "role_grant")
              .select(*K, F.col("owner").alias("username"), F.col("name").alias("role")).distinct())
    return users.join(grants, K + ["username"], "left").select(*K, "username", "role")


USER_ROLES_SQL = """
SELECT DISTINCT u.db_id, u.snap_date, u.owner AS username, g.name AS role
FROM schema_objects u LEFT JOIN schema_objects g
  ON g.kind = 'role_grant' AND g.db_id = u.db_id AND g.snap_date = u.snap_date AND g.owner = u.owner
WHERE u.kind = 'user' AND u.owner IS NOT NULL AND u.owner NOT IN ({excluded})
""".replace("{excluded}", EXCLUDED_SQL)


def empty_schemas(objects: DataFrame, segments: DataFrame) -> DataFrame:
    """Application users who own no segment at all (owning only views or code counts as empty)."""
    users = (_kind(objects, "user").filter(is_app_owner("owner"))
             .select(*K, F.col("owner").alias("username")).distinct())
    owners = segments.select(*K, F.col("owner").alias("username")).distinct()
    return users.join(owners, K + ["username"], "left_anti")


EMPTY_SCHEMAS_SQL = """
SELECT DISTINCT db_id, snap_date, owner AS username FROM schema_objects u
WHERE kind = 'user' AND owner IS NOT NULL AND owner NOT IN ({excluded})
  AND NOT EXISTS (SELECT 1 FROM db_segments s WHERE s.db_id = u.db_id AND s.snap_date = u.snap_date AND s.owner = u.owner)
""".replace("{excluded}", EXCLUDED_SQL)


def schema_footprint(segments: DataFrame) -> DataFrame:
    """Per application owner: segment counts and MiB in total, for tables, indexes and the rest."""
    app = segments.filter(is_app_owner("owner")).distinct()
    t, i = F.col("type") == "TABLE", F.col("type") == "INDEX"
    other = ~(t | i)
    agg = app.groupBy(*K, "owner").agg(
        F.count(F.lit(1)).alias("n_total"), F.sum("bytes").alias("b_total"),
        F.count(F.when(t, 1)).alias("n_tables"), F.sum(F.when(t, F.col("bytes"))).alias("b_tables"),
        F.count(F.when(i, 1)).alias("n_indexes"), F.sum(F.when(i, F.col("bytes"))).alias("b_indexes"),
        F.count(F.when(other, 1)).alias("n_others"),
        F.sum(F.when(other, F.col("bytes"))).alias("b_others"))
    zero = F.lit(0).cast("decimal(20,2)")
    return agg.select(
        *K, "owner", "n_total", mib("b_total").alias("mib_total"),
        "n_tables", F.coalesce(mib("b_tables"), zero).alias("mib_tables"),
        "n_indexes", F.coalesce(mib("b_indexes"), zero).alias("mib_indexes"),
        "n_others", F.coalesce(mib("b_others"), zero).alias("mib_others"))


SCHEMA_FOOTPRINT_SQL = """
SELECT db_id, snap_date, owner,
       count(*) AS n_total, CAST(round(sum(bytes) / 1048576.0, 2) AS DECIMAL(20,2)) AS mib_total,
       count(*) FILTER (WHERE type = 'TABLE') AS n_tables,
       CAST(round(coalesce(sum(bytes) FILTER (WHERE type = 'TABLE'), 0) / 1048576.0, 2) AS DECIMAL(20,2)) AS mib_tables,
       count(*) FILTER (WHERE type = 'INDEX') AS n_indexes,
       CAST(round(coalesce(sum(bytes) FILTER (WHERE type = 'INDEX'), 0) / 1048576.0, 2) AS DECIMAL(20,2)) AS mib_indexes,
       count(*) FILTER (WHERE type NOT IN ('TABLE', 'INDEX')) AS n_others,
       CAST(round(coalesce(sum(bytes) FILTER (WHERE type NOT IN ('TABLE', 'INDEX')), 0) / 1048576.0, 2) AS DECIMAL(20,2)) AS mib_others
FROM (SELECT DISTINCT * FROM db_segments) WHERE owner IS NOT NULL AND owner NOT IN ({excluded})
GROUP BY ALL
""".replace("{excluded}", EXCLUDED_SQL)


def database_links(objects: DataFrame) -> DataFrame:
    """Every outbound database link with its owner, remote user and host."""
    links = _kind(objects, "db_link").select(*K, "owner", "name", F.col("ref_owner").alias("remote_user"),
                                             F.col("detail").alias("host"))
    return links.distinct()


DATABASE_LINKS_SQL = """
SELECT DISTINCT db_id, snap_date, owner, name, ref_owner AS remote_user, detail AS host
FROM schema_objects WHERE kind = 'db_link'
"""


def app_synonyms(objects: DataFrame, cap: int = 5000) -> DataFrame:
    """Synonyms whose target has an application owner, the first ``cap`` per audit by name.

    The cap is a per-audit top-k: Spark limits each audit's rows in every
    partition before the shuffle, so a database with millions of synonyms
    sends at most ``cap`` rows per task.
    """
    syn = _kind(objects, "synonym").filter(is_app_owner("ref_owner")) \
        .select(*K, "owner", "name", F.col("ref_owner").alias("target_owner"),
                F.col("ref_name").alias("target")).distinct()
    w = Window.partitionBy(*K).orderBy("owner", "name", "target_owner", "target")
    return syn.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap).drop("_r")


APP_SYNONYMS_SQL = """
SELECT db_id, snap_date, owner, name, target_owner, target FROM (
  SELECT *, row_number() OVER (PARTITION BY db_id, snap_date ORDER BY owner, name, target_owner, target) AS r
  FROM (SELECT DISTINCT db_id, snap_date, owner, name, ref_owner AS target_owner, ref_name AS target
        FROM schema_objects WHERE kind = 'synonym' AND ref_owner IS NOT NULL AND ref_owner NOT IN ({excluded})))
WHERE r <= 5000
""".replace("{excluded}", EXCLUDED_SQL)


def app_owner_filter(segments: DataFrame, column: str = "owner") -> DataFrame:
    """Rows owned by application owners, unchanged; repeated rows are kept."""
    return segments.filter(is_app_owner(column))


APP_OWNER_FILTER_SQL = """
SELECT * FROM db_segments WHERE owner IS NOT NULL AND owner NOT IN ({excluded})
""".replace("{excluded}", EXCLUDED_SQL)


def compile_errors(code: DataFrame) -> DataFrame:
    """Each object's first compile error with its source line, where there is one.

    Texts are trimmed and cut to 240 characters; ``position`` counts from 0.
    Objects in the recycle bin are left out.
    """
    place = [*K, "owner", "name", "type", "line"]
    errors = (code.filter((F.col("kind") == "error") & (F.col("sequence") == 1) & ~F.col("name").startswith("BIN$"))
              .dropDuplicates([*K, "owner", "name", "type"]))
    source = (code.filter(F.col("kind") == "source").select(*place, F.substring(F.btrim("text", F.lit(" \t\r\n")), 1, 240)
                                                            .alias("source")).dropDuplicates(place))
    return errors.join(source, place, "left").select(
        *place, (F.col("position") - 1).alias("position"), "source",
        F.substring(F.btrim("text", F.lit(" \t\r\n")), 1, 240).alias("message"))
