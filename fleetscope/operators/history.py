"""Audit history: snapshots, the replace-the-day upsert and comparisons with the previous audit.

History rows are ``(db_id, snap_date, kind, object, total, used, value)``.
Kinds: VERS (product version), INIT (settings), TBS (tablespaces), FIL
(files), TAB / IND / AUT (application segment classes) and SGA (memory).
"Previous audit" is always the latest earlier audit day of the same database
for the rows being compared, found with a ``lag`` over distinct audit days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from fleetscope.functions import delta_severity, mib, mib_dec, parse_number
from fleetscope.functions.owners import EXCLUDED_SQL
from fleetscope.operators.common import K, audit_properties, with_previous
from fleetscope.operators.storage import TS, _segment_blocks, segment_class_sizes
from fleetscope.sources.schemas import AUDIT, _schema

HISTORY_COLUMNS = ["db_id", "snap_date", "kind", "object", "total", "used", "value"]
HISTORY_SCHEMA = _schema(*AUDIT, ("kind", StringType()), ("object", StringType()),
                         ("total", DecimalType(20, 2)), ("used", DecimalType(20, 2)),
                         ("value", StringType()))
SCOPE = K + ["kind"]


def _zero():
    return F.lit(0).cast("decimal(20,2)")


def _rows(df: DataFrame, kind: str, obj, total, used, value=None) -> DataFrame:
    return df.select(*K, F.lit(kind).alias("kind"), obj.alias("object"),
                     total.cast("decimal(20,2)").alias("total"),
                     used.cast("decimal(20,2)").alias("used"),
                     (value if value is not None else F.lit(None)).cast("string").alias("value"))


def previous_audit(instances: DataFrame) -> DataFrame:
    """Each audit with the latest earlier audit day of its database and a first-audit flag."""
    prev = with_previous(instances.select(*K))
    return prev.select(*K, "prev_date", F.col("prev_date").isNull().alias("is_first"))


PREVIOUS_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT db_id, snap_date FROM db_instances)
SELECT a.db_id, a.snap_date,
       (SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS prev_date,
       NOT EXISTS (SELECT 1 FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS is_first
FROM d a
"""


def snapshot_config(instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """VERS and INIT history rows: product version, non-default system settings, database locale."""
    vers = instances.groupBy(*K).agg(F.max("major_version").alias("v"))
    vers = _rows(vers, "VERS", F.lit("version"), _zero(), _zero(), F.col("v"))
    chosen = parameters.filter(
        ((F.col("scope") == "system") & (F.col("is_default") == F.lit(False)))
        | (F.col("scope") == "nls_database"))
    init = chosen.groupBy(*K, "name").agg(F.max("value").alias("value"))
    init = _rows(init, "INIT", F.col("name"), _zero(), _zero(), F.col("value"))
    return vers.unionByName(init)


SNAPSHOT_CONFIG_SQL = """
SELECT db_id, snap_date, 'VERS' AS kind, 'version' AS object, CAST(0 AS DECIMAL(20,2)) AS total,
       CAST(0 AS DECIMAL(20,2)) AS used, CAST(max(major_version) AS VARCHAR) AS value
FROM db_instances GROUP BY db_id, snap_date
UNION ALL
SELECT db_id, snap_date, 'INIT', name, CAST(0 AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2)), max(value)
FROM db_parameters
WHERE (scope = 'system' AND is_default = false) OR scope = 'nls_database'
GROUP BY db_id, snap_date, name
"""


def snapshot_storage(tablespaces: DataFrame, datafiles: DataFrame, segments: DataFrame,
                     instances: DataFrame) -> DataFrame:
    """TBS, FIL and segment-class history rows; undo tablespaces are not kept."""
    props = audit_properties(instances).select(*K, "block_size")
    kinds = tablespaces.filter(F.col("contents").isin("PERMANENT", "TEMPORARY")) \
        .select(*TS, "contents").distinct()
    files = datafiles.distinct().groupBy(*TS).agg(
        F.sum(F.when(~F.col("is_temp"), F.col("bytes"))).alias("data_bytes"),
        F.sum(F.when(F.col("is_temp"), F.col("bytes"))).alias("temp_bytes"))
    tbs = (kinds.join(files, TS, "left").join(_segment_blocks(segments), TS, "left")
           .join(props, K, "left"))
    permanent = F.col("contents") == "PERMANENT"
    total = F.when(permanent, mib("data_bytes")).otherwise(mib("temp_bytes"))
    used = F.when(permanent, F.coalesce(mib(F.col("seg_blocks") * F.col("block_size")), _zero())) \
        .otherwise(_zero())
    tbs = _rows(tbs, "TBS", F.col("tablespace"), total, used)
    fil = _rows(datafiles.select(*K, "path").distinct(), "FIL", F.col("path"), _zero(), _zero())
    classes = segment_class_sizes(segments, instances)
    cls = classes.select(*K, F.col("cls").alias("kind"), F.col("cls").alias("object"),
                         F.col("mib").alias("total"), _zero().alias("used"),
                         F.lit(None).cast("string").alias("value"))
    return tbs.unionByName(fil).unionByName(cls)


SNAPSHOT_STORAGE_SQL = """
WITH p AS (SELECT db_id, snap_date, max(block_size) AS bs FROM db_instances GROUP BY ALL),
seg AS (SELECT DISTINCT * FROM db_segments),
t AS (SELECT DISTINCT db_id, snap_date, tablespace, contents FROM db_tablespaces
      WHERE contents IN ('PERMANENT', 'TEMPORARY')),
f AS (SELECT DISTINCT * FROM db_datafiles)
SELECT t.db_id, t.snap_date, 'TBS' AS kind, t.tablespace AS object,
       CAST(round((SELECT sum(bytes) FROM f WHERE f.db_id = t.db_id AND f.snap_date = t.snap_date
                    AND f.tablespace = t.tablespace AND f.is_temp = (t.contents = 'TEMPORARY')) / 1048576.0, 2)
            AS DECIMAL(20,2)) AS total,
       CAST(CASE WHEN t.contents = 'TEMPORARY' THEN 0 ELSE
            coalesce(round((SELECT sum(blocks) FROM seg s WHERE s.db_id = t.db_id AND s.snap_date = t.snap_date
                            AND s.tablespace = t.tablespace)
                           * (SELECT bs FROM p WHERE p.db_id = t.db_id AND p.snap_date = t.snap_date) / 1048576.0, 2), 0)
            END AS DECIMAL(20,2)) AS used,
       CAST(NULL AS VARCHAR) AS value
FROM t
UNION ALL
SELECT DISTINCT db_id, snap_date, 'FIL', path, CAST(0 AS DECIMAL(20,2)), CAST(0 AS DECIMAL(20,2)), CAST(NULL AS VARCHAR)
FROM db_datafiles
UNION ALL
SELECT a.db_id, a.snap_date, c.cls, c.cls,
       CAST(coalesce(round((SELECT sum(bytes) FROM seg s WHERE s.db_id = a.db_id AND s.snap_date = a.snap_date
              AND s.owner IS NOT NULL AND s.owner NOT IN ({excluded})
              AND (CASE WHEN s.type LIKE 'TABLE%' THEN 'TAB' WHEN s.type LIKE 'INDEX%' THEN 'IND' ELSE 'AUT' END) = c.cls)
              / 1048576.0, 2), 0) AS DECIMAL(20,2)),
       CAST(0 AS DECIMAL(20,2)), CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT db_id, snap_date FROM db_instances) a, (VALUES ('TAB'), ('IND'), ('AUT')) c(cls)
""".replace("{excluded}", EXCLUDED_SQL)


def snapshot_memory(perf: DataFrame, parameters: DataFrame) -> DataFrame:
    """SGA history rows: whole SGA, shared pool and buffer cache, configured against used MiB."""
    sga_info = perf.filter((F.col("source") == "sgainfo") & (F.col("stat") == "bytes"))
    info = sga_info.distinct().groupBy(*K).agg(
        F.max(F.when(F.col("item") == "Maximum SGA Size", F.col("value"))).alias("sga_max"),
        F.sum(F.when(~F.col("item").isin("Maximum SGA Size", "Free SGA Memory Available"),
                     F.col("value"))).alias("sga_used"),
        F.max(F.when(F.col("item") == "Buffer Cache Size", F.col("value"))).alias("buffer_cache"))
    pool = (perf.filter((F.col("source") == "sgastat") & (F.col("stat") == "bytes")
                        & (F.col("qualifier") == "shared pool") & (F.col("item") != "free memory"))
            .distinct().groupBy(*K).agg(F.sum("value").alias("pool_used")))
    setting = (parameters.filter((F.col("scope") == "live") & (F.col("name") == "shared_pool_size"))
               .groupBy(*K).agg(F.max(parse_number(F.col("value"))).alias("pool_size")))
    keys = perf.select(*K).distinct()
    wide = keys.join(info, K, "left").join(pool, K, "left").join(setting, K, "left")
    return (_rows(wide, "SGA", F.lit("SGA"), mib("sga_max"), mib("sga_used"))
            .unionByName(_rows(wide, "SGA", F.lit("SHARED POOL"), mib("pool_size"), mib("pool_used")))
            .unionByName(_rows(wide, "SGA", F.lit("BUFFER CACHE"), mib("buffer_cache"), _zero())))


SNAPSHOT_MEMORY_SQL = """
WITH pc AS (SELECT DISTINCT * FROM perf_counters),
a AS (SELECT DISTINCT db_id, snap_date FROM perf_counters),
i AS (SELECT db_id, snap_date,
             max(value) FILTER (WHERE item = 'Maximum SGA Size') AS mx,
             sum(value) FILTER (WHERE item NOT IN ('Maximum SGA Size', 'Free SGA Memory Available')) AS us,
             max(value) FILTER (WHERE item = 'Buffer Cache Size') AS bc
      FROM pc WHERE source = 'sgainfo' AND stat = 'bytes' GROUP BY ALL),
sp AS (SELECT db_id, snap_date, sum(value) AS us FROM pc
       WHERE source = 'sgastat' AND stat = 'bytes' AND qualifier = 'shared pool' AND item <> 'free memory'
       GROUP BY ALL),
st AS (SELECT db_id, snap_date, max(TRY_CAST(trim(value) AS DOUBLE)) AS sz FROM db_parameters
       WHERE scope = 'live' AND name = 'shared_pool_size' GROUP BY ALL)
SELECT a.db_id, a.snap_date, 'SGA' AS kind, o.object,
       CAST(round(CASE o.object WHEN 'SGA' THEN i.mx WHEN 'SHARED POOL' THEN st.sz ELSE i.bc END / 1048576.0, 2) AS DECIMAL(20,2)) AS total,
       CAST(CASE o.object WHEN 'SGA' THEN round(i.us / 1048576.0, 2) WHEN 'SHARED POOL' THEN round(sp.us / 1048576.0, 2) ELSE 0 END AS DECIMAL(20,2)) AS used,
       CAST(NULL AS VARCHAR) AS value
FROM a CROSS JOIN (VALUES ('SGA'), ('SHARED POOL'), ('BUFFER CACHE')) o(object)
LEFT JOIN i USING (db_id, snap_date) LEFT JOIN sp USING (db_id, snap_date) LEFT JOIN st USING (db_id, snap_date)
"""


def history_upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The history after a batch: each ``(db_id, snap_date, kind)`` of the batch replaces
    that key's earlier rows; every other history row stays.  Idempotent."""
    batch = batch.select(*HISTORY_COLUMNS).distinct()
    scope = batch.select(*SCOPE).distinct()
    kept = history.select(*HISTORY_COLUMNS).join(scope, SCOPE, "left_anti")
    return kept.unionByName(batch)


def snapshot_batch(instances: DataFrame, parameters: DataFrame, tablespaces: DataFrame,
                   datafiles: DataFrame, segments: DataFrame, perf: DataFrame) -> DataFrame:
    """Every history row that one batch of landed audits produces."""
    return with_storage(snapshot_storage(tablespaces, datafiles, segments, instances), instances, parameters, perf)


def with_storage(storage: DataFrame, instances: DataFrame, parameters: DataFrame, perf: DataFrame) -> DataFrame:
    """The batch's history rows, of which those of ``snapshot_storage`` have been made already."""
    return (snapshot_config(instances, parameters).unionByName(storage)
            .unionByName(snapshot_memory(perf, parameters)))


def compare_with_previous(rows: DataFrame, days: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Each row beside the same object's row at the database's previous audit day.

    One window per object (``db_id`` plus ``keys``, ordered by day) carries the
    object's last earlier appearance; it is the previous audit's row only when
    that day is the database's previous audit day (from ``days``, one row per
    audit).  An object missing from the previous audit, or dropped and
    recreated since, therefore counts as new.  A window partition holds one
    object's audits, and ``rows`` is computed once.
    """
    w = Window.partitionBy("db_id", *keys).orderBy("snap_date")
    lagged = rows.select(*K, *keys, *cols, F.lag("snap_date").over(w).alias("_lag_date"),
                         *[F.lag(c).over(w).alias(f"old_{c}") for c in cols])
    prev = with_previous(days)
    out = lagged.join(prev, K, "left")
    present = F.col("_lag_date").isNotNull() & (F.col("_lag_date") == F.col("prev_date"))
    return out.select(*K, "prev_date", *keys, *cols, present.alias("was_present"),
                      *[F.when(present, F.col(f"old_{c}")).alias(f"old_{c}") for c in cols])


def tablespace_growth(history: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Change of allocated and used MiB of each tablespace since the previous audit.

    A tablespace new since then has NULL deltas.  A first audit is compared with
    itself: nothing has changed and no name is new.  One extra row per audit, with
    a NULL tablespace, sums the changes over names present in both audits,
    rounded to whole MiB.  ``days`` are the audits that have tablespace rows
    (derived from ``history`` when not given).
    """
    tbs = history.filter(F.col("kind") == "TBS").select(*K, "object", "total", "used")
    days = days if days is not None else tbs.select(*K).distinct()
    cmp = compare_with_previous(tbs, days, ["object"], ["total", "used"])
    first = F.col("prev_date").isNull()
    present = F.col("was_present") | first

    def change(col: str):
        return mib_dec(F.col(col) - F.when(first, F.col(col)).otherwise(F.col(f"old_{col}")))

    rows = cmp.select(*K, F.col("object").alias("tablespace"),
                      change("total").alias("d_allocated"), change("used").alias("d_used"),
                      (~present).alias("is_new"))
    totals = (rows.filter(~F.col("is_new")).groupBy(*K)
              .agg(F.sum("d_allocated").alias("a"), F.sum("d_used").alias("u")))
    totals = (days.select(*K).distinct().join(totals, K, "left")
              .select(*K, F.lit(None).cast("string").alias("tablespace"),
                      mib_dec(F.round("a", 0)).alias("d_allocated"),
                      mib_dec(F.round("u", 0)).alias("d_used"),
                      F.lit(False).alias("is_new")))
    out = rows.unionByName(totals)
    return out.select(*out.columns, delta_severity(F.col("d_allocated")).alias("allocated_severity"),
                      delta_severity(F.col("d_used")).alias("used_severity"))


def memory_growth(history: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Change of configured and used MiB of each memory area since the previous memory snapshot.

    ``days`` are the audits that have memory rows (derived from ``history``
    when not given); a first audit gives no rows.
    """
    sga = history.filter(F.col("kind") == "SGA").select(*K, "object", "total", "used")
    days = days if days is not None else sga.select(*K).distinct()
    cmp = compare_with_previous(sga, days, ["object"], ["total", "used"]).filter(F.col("was_present"))
    d_total = mib_dec(F.col("total") - F.col("old_total"))
    d_used = mib_dec(F.col("used") - F.col("old_used"))
    return cmp.select(*K, F.col("object").alias("area"), d_total.alias("d_total"),
                      d_used.alias("d_used"), delta_severity(d_total).alias("total_severity"),
                      delta_severity(d_used).alias("used_severity"))


def version_drift(instances: DataFrame) -> DataFrame:
    """ALERT when the product version differs from the one at the previous audit."""
    vers = instances.groupBy(*K).agg(F.max("major_version").alias("new_version"))
    prev = with_previous(vers)
    old = vers.select("db_id", F.col("snap_date").alias("prev_date"),
                      F.col("new_version").alias("old_version"))
    out = vers.join(prev, K).join(old, ["db_id", "prev_date"], "left")
    changed = F.col("old_version").isNotNull() & ~F.col("old_version").eqNullSafe(F.col("new_version"))
    return out.select(*K, "old_version", "new_version",
                      F.when(changed, "ALERT").otherwise("INFO").alias("severity"))


VERSION_DRIFT_SQL = """
WITH v AS (SELECT db_id, snap_date, max(major_version) AS ver FROM db_instances GROUP BY ALL),
o AS (SELECT v.*, (SELECT w.ver FROM v w WHERE w.db_id = v.db_id AND w.snap_date =
        (SELECT max(x.snap_date) FROM v x WHERE x.db_id = v.db_id AND x.snap_date < v.snap_date)) AS old
      FROM v)
SELECT db_id, snap_date, old AS old_version, ver AS new_version,
       CASE WHEN old IS NOT NULL AND old IS DISTINCT FROM ver THEN 'ALERT' ELSE 'INFO' END AS severity
FROM o
"""


def parameter_drift(history: DataFrame, instances: DataFrame) -> DataFrame:
    """Settings changed, added or reset to default since the previous audit (null-safe).

    One window per setting name carries its previous and next appearance.  A
    setting is added when its previous appearance is not the database's
    previous audit, changed when it is and the value differs, and reset at
    the next audit when its next appearance is not that audit.
    """
    init = history.filter(F.col("kind") == "INIT").select(*K, F.col("object").alias("name"), "value")
    w = Window.partitionBy("db_id", "name").orderBy("snap_date")
    marked = init.select(*K, "name", "value",
                         F.lag("snap_date").over(w).alias("lag_date"),
                         F.lag("value").over(w).alias("lag_value"),
                         F.lead("snap_date").over(w).alias("lead_date"))
    days = with_previous(instances.select(*K))
    nxt = days.select("db_id", F.col("prev_date").alias("snap_date"),
                      F.col("snap_date").alias("next_date")).filter(F.col("snap_date").isNotNull())
    out = marked.join(days, K, "left").join(nxt, K, "left")
    linked = F.col("lag_date").isNotNull() & (F.col("lag_date") == F.col("prev_date"))
    change = (F.when(~linked, "added")
              .when(~F.col("lag_value").eqNullSafe(F.col("value")), "changed"))
    now = out.select(*K, "name", change.alias("change"),
                     F.when(linked, F.col("lag_value")).alias("old_value"),
                     F.col("value").alias("new_value"))
    gone = F.col("next_date").isNotNull() & ~F.coalesce(F.col("lead_date") == F.col("next_date"),
                                                          F.lit(False))
    reset = out.filter(gone).select("db_id", F.col("next_date").alias("snap_date"), "name",
                                    F.lit("reset").alias("change"),
                                    F.col("value").alias("old_value"),
                                    F.lit(None).cast("string").alias("new_value"))
    return now.filter(F.col("change").isNotNull()).unionByName(reset)


PARAMETER_DRIFT_SQL = """
WITH init AS (
  SELECT db_id, snap_date, name, max(value) AS value FROM db_parameters
  WHERE (scope = 'system' AND is_default = false) OR scope = 'nls_database' GROUP BY ALL),
d AS (SELECT DISTINCT db_id, snap_date FROM db_instances),
pr AS (SELECT a.db_id, a.snap_date,
              (SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS prev
       FROM d a),
cur AS (SELECT pr.db_id, pr.snap_date, pr.prev, i.name, i.value FROM pr JOIN init i USING (db_id, snap_date)),
old AS (SELECT pr.db_id, pr.snap_date, i.name, i.value FROM pr JOIN init i ON i.db_id = pr.db_id AND i.snap_date = pr.prev)
SELECT db_id, snap_date, name, 'added' AS change, NULL AS old_value, c.value AS new_value
FROM cur c WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.db_id = c.db_id AND o.snap_date = c.snap_date AND o.name = c.name)
UNION ALL
SELECT db_id, snap_date, name, 'reset', o.value, NULL
FROM old o WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE o.db_id = c.db_id AND o.snap_date = c.snap_date AND o.name = c.name)
UNION ALL
SELECT c.db_id, c.snap_date, c.name, 'changed', o.value, c.value
FROM cur c JOIN old o ON o.db_id = c.db_id AND o.snap_date = c.snap_date AND o.name = c.name
WHERE o.value IS DISTINCT FROM c.value
"""


def history_consolidate(*legacy: DataFrame) -> DataFrame:
    """Bring history exports of older shapes to the current one and into one table.

    Older exports may lack ``value`` (added later), carry an obsolete column, or
    name the object ``name``; sizes are cast to the MiB type.  Where the same
    ``(db_id, snap_date, kind)`` comes from several exports, the later export
    in the argument list wins, as the replace-the-day rule would have it.
    """
    shaped = []
    for rank, df in enumerate(legacy):
        if "object" not in df.columns and "name" in df.columns:
            df = df.withColumnRenamed("name", "object")
        for col in ("total", "used", "value"):
            if col not in df.columns:
                df = df.withColumn(col, F.lit(None))
        shaped.append(df.select(
            F.col("db_id").cast("bigint"), F.col("snap_date").cast("date"),
            F.upper(F.trim(F.col("kind"))).alias("kind"), F.col("object").cast("string"),
            F.col("total").cast("decimal(20,2)"), F.col("used").cast("decimal(20,2)"),
            F.col("value").cast("string"), F.lit(rank).alias("_export")))
    allrows = shaped[0]
    for df in shaped[1:]:
        allrows = allrows.unionByName(df)
    latest = allrows.groupBy(*SCOPE).agg(F.max("_export").alias("_export"))
    return allrows.join(latest, SCOPE + ["_export"]).select(*HISTORY_COLUMNS).distinct()


AUDIT_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (SNAPSHOT_CONFIG_SQL, SNAPSHOT_STORAGE_SQL, SNAPSHOT_MEMORY_SQL))

TABLESPACE_GROWTH_SQL = """
WITH h AS ({storage}),
t AS (SELECT * FROM h WHERE kind = 'TBS'),
d AS (SELECT DISTINCT db_id, snap_date FROM t),
pr AS (SELECT a.db_id, a.snap_date,
              coalesce((SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date),
                       a.snap_date) AS prev
       FROM d a),
r AS (SELECT c.db_id, c.snap_date, c.object AS tablespace,
             CAST(c.total - o.total AS DECIMAL(20,2)) AS d_allocated,
             CAST(c.used - o.used AS DECIMAL(20,2)) AS d_used,
             o.object IS NULL AS is_new
      FROM t c JOIN pr USING (db_id, snap_date)
      LEFT JOIN t o ON o.db_id = c.db_id AND o.snap_date = pr.prev AND o.object = c.object),
tot AS (SELECT d.db_id, d.snap_date, CAST(NULL AS VARCHAR) AS tablespace,
               CAST(round(sum(r.d_allocated), 0) AS DECIMAL(20,2)) AS d_allocated,
               CAST(round(sum(r.d_used), 0) AS DECIMAL(20,2)) AS d_used, false AS is_new
        FROM d LEFT JOIN r ON r.db_id = d.db_id AND r.snap_date = d.snap_date AND NOT r.is_new
        GROUP BY d.db_id, d.snap_date),
a AS (SELECT * FROM r UNION ALL SELECT * FROM tot)
SELECT *,
  CASE WHEN d_allocated IS NULL THEN 'NA' WHEN d_allocated < 0 THEN 'OK' WHEN d_allocated = 0 THEN 'INFO' ELSE 'WARN' END AS allocated_severity,
  CASE WHEN d_used IS NULL THEN 'NA' WHEN d_used < 0 THEN 'OK' WHEN d_used = 0 THEN 'INFO' ELSE 'WARN' END AS used_severity
FROM a
""".replace("{storage}", SNAPSHOT_STORAGE_SQL)

MEMORY_GROWTH_SQL = """
WITH h AS ({memory}),
d AS (SELECT DISTINCT db_id, snap_date FROM h),
pr AS (SELECT a.db_id, a.snap_date,
              (SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS prev
       FROM d a),
r AS (SELECT c.db_id, c.snap_date, c.object AS area,
             CAST(c.total - o.total AS DECIMAL(20,2)) AS d_total,
             CAST(c.used - o.used AS DECIMAL(20,2)) AS d_used
      FROM h c JOIN pr USING (db_id, snap_date)
      JOIN h o ON o.db_id = c.db_id AND o.snap_date = pr.prev AND o.object = c.object)
SELECT *,
  CASE WHEN d_total IS NULL THEN 'NA' WHEN d_total < 0 THEN 'OK' WHEN d_total = 0 THEN 'INFO' ELSE 'WARN' END AS total_severity,
  CASE WHEN d_used IS NULL THEN 'NA' WHEN d_used < 0 THEN 'OK' WHEN d_used = 0 THEN 'INFO' ELSE 'WARN' END AS used_severity
FROM r
""".replace("{memory}", SNAPSHOT_MEMORY_SQL)
