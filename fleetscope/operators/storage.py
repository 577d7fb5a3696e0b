"""Storage capacity and growth.

Each side (files, segments) is aggregated to one row per audit and
tablespace *before* joining, so a tablespace with many files and many
segments never fans out into files x segments rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import ALERT, OK, WARN, hi, is_app_owner, mib, mib_dec
from fleetscope.functions.owners import EXCLUDED_SQL
from fleetscope.operators.common import K, audit_properties, with_previous

TS = K + ["tablespace"]


def _file_max(df: DataFrame):
    return F.when(F.col("max_bytes") == 0, F.col("bytes")).otherwise(F.col("max_bytes"))


def _file_sizes(datafiles: DataFrame, temp: bool) -> DataFrame:
    """Per audit and tablespace: summed maximum and allocated bytes, and any autoextending file."""
    return (datafiles.filter(F.col("is_temp") == F.lit(temp)).distinct()
            .groupBy(*TS)
            .agg(F.sum(_file_max(datafiles)).alias("max_bytes"),
                 F.sum("bytes").alias("alloc_bytes"),
                 F.max(F.col("autoextend").cast("int")).alias("any_autoextend")))


def _segment_blocks(segments: DataFrame) -> DataFrame:
    return segments.distinct().groupBy(*TS).agg(F.sum("blocks").alias("seg_blocks"))


def tablespace_capacity(tablespaces: DataFrame, datafiles: DataFrame, segments: DataFrame,
                        instances: DataFrame) -> DataFrame:
    """Per permanent tablespace: maximum, allocated, used and free MiB, graded near full."""
    props = audit_properties(instances).select(*K, "block_size", "default_tablespace")
    ts = tablespaces.filter(F.col("contents") == "PERMANENT").dropDuplicates(TS)
    out = (ts.join(_file_sizes(datafiles, temp=False), TS, "left")
           .join(_segment_blocks(segments), TS, "left")
           .join(props, K, "left"))
    used_bytes = F.col("seg_blocks") * F.col("block_size")
    out = out.select(
        *TS,
        mib("max_bytes").alias("max_mib"),
        mib("alloc_bytes").alias("allocated_mib"),
        F.when(F.col("seg_blocks").isNull(), F.lit(0)).otherwise(mib(used_bytes))
         .cast("decimal(20,2)").alias("used_mib"),
        F.col("seg_blocks"),
        "status", "default_tablespace", "bigfile", "encrypted")
    return out.select(
        *TS, "max_mib", "allocated_mib", "used_mib",
        mib_dec(F.col("max_mib") - F.col("used_mib")).alias("free_mib"),
        F.when(F.col("seg_blocks").isNull(), F.lit(OK))
         .otherwise(hi(F.col("used_mib"), F.col("max_mib") * Decimal("0.8"), F.col("max_mib") * Decimal("0.1")))
         .alias("severity"),
        "status",
        F.when(F.col("status") != "ONLINE", F.lit(ALERT)).otherwise(F.lit(OK))
         .alias("status_severity"),
        F.coalesce(F.col("tablespace") == F.col("default_tablespace"), F.lit(False))
         .alias("is_default"),
        "bigfile", "encrypted")


TABLESPACE_CAPACITY_SQL = """
WITH props AS (
  SELECT db_id, snap_date, max(block_size) AS block_size, max(default_tablespace) AS dflt
  FROM db_instances GROUP BY db_id, snap_date),
seg AS (
  SELECT db_id, snap_date, tablespace, sum(blocks) AS blocks
  FROM (SELECT DISTINCT * FROM db_segments) GROUP BY ALL),
fil AS (
  SELECT db_id, snap_date, tablespace,
         sum(CASE WHEN max_bytes = 0 THEN bytes ELSE max_bytes END) AS mx, sum(bytes) AS al
  FROM (SELECT DISTINCT * FROM db_datafiles) WHERE NOT is_temp GROUP BY ALL),
base AS (
  SELECT t.db_id, t.snap_date, t.tablespace, t.status, t.bigfile, t.encrypted,
         CAST(round(fil.mx / 1048576.0, 2) AS DECIMAL(20,2)) AS max_mib,
         CAST(round(fil.al / 1048576.0, 2) AS DECIMAL(20,2)) AS allocated_mib,
         CAST(coalesce(round(seg.blocks * p.block_size / 1048576.0, 2), 0) AS DECIMAL(20,2)) AS used_mib,
         seg.blocks IS NULL AS no_segments,
         coalesce(t.tablespace = p.dflt, false) AS is_default
  FROM (SELECT DISTINCT * FROM db_tablespaces WHERE contents = 'PERMANENT') t
  LEFT JOIN fil USING (db_id, snap_date, tablespace)
  LEFT JOIN seg USING (db_id, snap_date, tablespace)
  LEFT JOIN props p USING (db_id, snap_date))
SELECT db_id, snap_date, tablespace, max_mib, allocated_mib, used_mib,
       CAST(max_mib - used_mib AS DECIMAL(20,2)) AS free_mib,
       CASE WHEN no_segments THEN 'OK'
            WHEN used_mib < 0.8 * max_mib - 0.1 * max_mib THEN 'OK'
            WHEN used_mib > 0.8 * max_mib + 0.1 * max_mib THEN 'ALERT'
            ELSE 'WARN' END AS severity,
       status,
       CASE WHEN status <> 'ONLINE' THEN 'ALERT' ELSE 'OK' END AS status_severity,
       is_default, bigfile, encrypted
FROM base
"""


def undo_capacity(tablespaces: DataFrame, datafiles: DataFrame, segments: DataFrame,
                  instances: DataFrame) -> DataFrame:
    """Per undo tablespace: maximum, allocated, used and free MiB, ungraded.

    A tablespace with mixed fixed and autoextending files gives one row and is
    treated as autoextending.
    """
    props = audit_properties(instances).select(*K, "block_size")
    ts = tablespaces.filter(F.col("contents") == "UNDO").select(*TS).distinct()
    files = datafiles.distinct().groupBy(*TS).agg(
        F.sum(_file_max(datafiles)).alias("max_bytes"),
        F.sum("bytes").alias("alloc_bytes"),
        F.max(F.col("autoextend").cast("int")).alias("any_autoextend"))
    out = (ts.join(files, TS, "left").join(_segment_blocks(segments), TS, "left")
           .join(props, K, "left"))
    allocated = mib("alloc_bytes")
    used = mib(F.col("seg_blocks") * F.col("block_size"))
    maximum = F.when(F.col("any_autoextend") == 1, mib("max_bytes")).otherwise(allocated)
    out = out.select(*TS, maximum.alias("max_mib"), allocated.alias("allocated_mib"),
                     used.alias("used_mib"))
    return out.withColumn("free_mib", mib_dec(F.col("max_mib") - F.col("used_mib")))


UNDO_CAPACITY_SQL = """
WITH p AS (SELECT db_id, snap_date, max(block_size) AS bs FROM db_instances GROUP BY ALL),
f AS (SELECT db_id, snap_date, tablespace, sum(bytes) AS al,
             sum(CASE WHEN max_bytes = 0 THEN bytes ELSE max_bytes END) AS mx,
             bool_or(autoextend) AS ae
      FROM (SELECT DISTINCT * FROM db_datafiles) GROUP BY ALL),
s AS (SELECT db_id, snap_date, tablespace, sum(blocks) AS bl
      FROM (SELECT DISTINCT * FROM db_segments) GROUP BY ALL),
u AS (SELECT DISTINCT db_id, snap_date, tablespace FROM db_tablespaces WHERE contents = 'UNDO')
SELECT u.db_id, u.snap_date, u.tablespace,
       CAST(CASE WHEN f.ae THEN round(f.mx / 1048576.0, 2) ELSE round(f.al / 1048576.0, 2) END AS DECIMAL(20,2)) AS max_mib,
       CAST(round(f.al / 1048576.0, 2) AS DECIMAL(20,2)) AS allocated_mib,
       CAST(round(s.bl * p.bs / 1048576.0, 2) AS DECIMAL(20,2)) AS used_mib,
       CAST(CAST(CASE WHEN f.ae THEN round(f.mx / 1048576.0, 2) ELSE round(f.al / 1048576.0, 2) END AS DECIMAL(20,2))
            - CAST(round(s.bl * p.bs / 1048576.0, 2) AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS free_mib
FROM u LEFT JOIN f USING (db_id, snap_date, tablespace)
       LEFT JOIN s USING (db_id, snap_date, tablespace)
       LEFT JOIN p USING (db_id, snap_date)
"""


def temp_capacity(tablespaces: DataFrame, datafiles: DataFrame, instances: DataFrame) -> DataFrame:
    """Per temporary tablespace: maximum and allocated MiB; used is 0 and free equals allocated."""
    props = audit_properties(instances).select(*K, "default_temp_tablespace")
    ts = tablespaces.filter(F.col("contents") == "TEMPORARY").select(*TS).distinct()
    out = ts.join(_file_sizes(datafiles, temp=True), TS, "left").join(props, K, "left")
    return out.select(
        *TS, mib("max_bytes").alias("max_mib"), mib("alloc_bytes").alias("allocated_mib"),
        F.lit(0).cast("decimal(20,2)").alias("used_mib"),
        mib("alloc_bytes").alias("free_mib"),
        F.coalesce(F.col("tablespace") == F.col("default_temp_tablespace"), F.lit(False))
         .alias("is_default"))


TEMP_CAPACITY_SQL = """
SELECT t.db_id, t.snap_date, t.tablespace,
       CAST(round(sum(CASE WHEN f.max_bytes = 0 THEN f.bytes ELSE f.max_bytes END) / 1048576.0, 2) AS DECIMAL(20,2)) AS max_mib,
       CAST(round(sum(f.bytes) / 1048576.0, 2) AS DECIMAL(20,2)) AS allocated_mib,
       CAST(0 AS DECIMAL(20,2)) AS used_mib,
       CAST(round(sum(f.bytes) / 1048576.0, 2) AS DECIMAL(20,2)) AS free_mib,
       coalesce(t.tablespace = any_value(p.dflt), false) AS is_default
FROM (SELECT DISTINCT db_id, snap_date, tablespace FROM db_tablespaces WHERE contents = 'TEMPORARY') t
LEFT JOIN (SELECT DISTINCT * FROM db_datafiles WHERE is_temp) f USING (db_id, snap_date, tablespace)
LEFT JOIN (SELECT db_id, snap_date, max(default_temp_tablespace) AS dflt FROM db_instances GROUP BY ALL) p
  USING (db_id, snap_date)
GROUP BY t.db_id, t.snap_date, t.tablespace
"""


def storage_totals(tablespaces: DataFrame, datafiles: DataFrame, segments: DataFrame,
                   instances: DataFrame) -> DataFrame:
    """Whole-database maximum, allocated, used and free MiB, undo and temp included."""
    props = audit_properties(instances).select(*K, "block_size")
    permanent = tablespaces.filter(F.col("contents") == "PERMANENT").select(*TS).distinct() \
        .withColumn("is_permanent", F.lit(True))
    files = datafiles.distinct().join(permanent, TS, "left")
    file_max = _file_max(datafiles)
    files = files.groupBy(*K).agg(
        F.sum("bytes").alias("alloc_bytes"),
        F.sum(file_max).alias("max_bytes"),
        F.sum(F.when(~F.col("is_temp") & F.col("is_permanent").isNotNull(), file_max)
              .otherwise(0)).alias("data_max"),
        F.sum(F.when(F.col("is_temp"), F.col("bytes")).otherwise(0)).alias("temp_alloc"))
    segs = segments.distinct().groupBy(*K).agg(F.sum("blocks").alias("seg_blocks"))
    used_bytes = F.col("seg_blocks") * F.col("block_size")
    out = props.join(files, K, "left").join(segs, K, "left")
    return out.select(
        *K, mib("max_bytes").alias("max_mib"), mib("alloc_bytes").alias("allocated_mib"),
        mib(used_bytes).alias("used_mib"),
        mib(F.col("data_max") + F.col("temp_alloc") - used_bytes).alias("free_mib"))


STORAGE_TOTALS_SQL = """
WITH p AS (SELECT db_id, snap_date, max(block_size) AS bs FROM db_instances GROUP BY ALL),
perm AS (SELECT DISTINCT db_id, snap_date, tablespace FROM db_tablespaces WHERE contents = 'PERMANENT'),
f AS (SELECT d.db_id, d.snap_date,
             sum(d.bytes) AS al,
             sum(CASE WHEN d.max_bytes = 0 THEN d.bytes ELSE d.max_bytes END) AS mx,
             sum(CASE WHEN NOT d.is_temp AND EXISTS (SELECT 1 FROM perm
                        WHERE perm.db_id = d.db_id AND perm.snap_date = d.snap_date
                          AND perm.tablespace = d.tablespace)
                      THEN (CASE WHEN d.max_bytes = 0 THEN d.bytes ELSE d.max_bytes END) ELSE 0 END) AS data_max,
             sum(CASE WHEN d.is_temp THEN d.bytes ELSE 0 END) AS temp_al
      FROM (SELECT DISTINCT * FROM db_datafiles) d GROUP BY ALL),
s AS (SELECT db_id, snap_date, sum(blocks) AS bl FROM (SELECT DISTINCT * FROM db_segments) GROUP BY ALL)
SELECT p.db_id, p.snap_date,
       CAST(round(f.mx / 1048576.0, 2) AS DECIMAL(20,2)) AS max_mib,
       CAST(round(f.al / 1048576.0, 2) AS DECIMAL(20,2)) AS allocated_mib,
       CAST(round(s.bl * p.bs / 1048576.0, 2) AS DECIMAL(20,2)) AS used_mib,
       CAST(round((f.data_max + f.temp_al - s.bl * p.bs) / 1048576.0, 2) AS DECIMAL(20,2)) AS free_mib
FROM p LEFT JOIN f USING (db_id, snap_date) LEFT JOIN s USING (db_id, snap_date)
"""


def dropped_tablespaces(tablespaces: DataFrame) -> DataFrame:
    """Tablespaces of the previous audit that are gone from the catalog now; each a warning."""
    names = tablespaces.select(*TS).distinct()
    prev = with_previous(names).filter(F.col("prev_date").isNotNull())
    was = (prev.select("db_id", "snap_date", "prev_date")
           .join(names.withColumnRenamed("snap_date", "prev_date"), ["db_id", "prev_date"]))
    gone = was.join(names, TS, "left_anti")
    return gone.select(*TS, F.lit(WARN).alias("severity"))


DROPPED_TABLESPACES_SQL = """
WITH n AS (SELECT DISTINCT db_id, snap_date, tablespace FROM db_tablespaces),
d AS (SELECT DISTINCT db_id, snap_date FROM n),
pr AS (SELECT a.db_id, a.snap_date,
              (SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS prev
       FROM d a)
SELECT pr.db_id, pr.snap_date, o.tablespace, 'WARN' AS severity
FROM pr JOIN n o ON o.db_id = pr.db_id AND o.snap_date = pr.prev
WHERE NOT EXISTS (SELECT 1 FROM n c WHERE c.db_id = pr.db_id AND c.snap_date = pr.snap_date
                  AND c.tablespace = o.tablespace)
"""


def datafile_capacity(datafiles: DataFrame, tablespaces: DataFrame, instances: DataFrame) -> DataFrame:
    """Per data or temp file: size, increment and maximum MiB, graded near the maximum.

    ``is_new`` marks a path absent at the database's previous audit; it is
    false on a first audit.
    """
    props = audit_properties(instances).select(*K, "block_size")
    undo = (tablespaces.filter(F.col("contents") == "UNDO").select(*TS).distinct()
            .withColumn("is_undo", F.lit(True)))
    files = datafiles.distinct()
    prev = with_previous(instances.select(*K))
    earlier = (files.select("db_id", F.col("snap_date").alias("prev_date"), "path").distinct()
               .withColumn("was_there", F.lit(True)))
    out = (files.join(props, K, "left").join(undo, TS, "left").join(prev, K, "left")
           .join(earlier, ["db_id", "prev_date", "path"], "left"))
    size = mib("bytes")
    maxm = mib("max_bytes")
    graded = F.col("autoextend") & ~F.col("is_temp") & F.col("is_undo").isNull()
    used = mib(F.col("blocks") * F.col("block_size"))
    return out.select(
        *K, "file_id", "path", "tablespace",
        size.alias("size_mib"),
        mib(F.col("increment_blocks") * F.col("block_size")).alias("next_mib"),
        F.when(F.col("is_temp") & (F.col("max_bytes") == 0), size).otherwise(maxm).alias("max_mib"),
        F.when(graded, hi(used, maxm * Decimal("0.8"), maxm * Decimal("0.08"))).otherwise(F.lit(OK)).alias("severity"),
        F.when(~F.col("autoextend"), F.lit(WARN)).otherwise(F.lit(OK)).alias("autoextend_severity"),
        (F.col("prev_date").isNotNull() & F.col("was_there").isNull()).alias("is_new"))


DATAFILE_CAPACITY_SQL = """
WITH p AS (SELECT db_id, snap_date, max(block_size) AS bs FROM db_instances GROUP BY ALL),
d AS (SELECT DISTINCT db_id, snap_date FROM db_instances),
pr AS (SELECT a.db_id, a.snap_date,
              (SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS prev
       FROM d a),
undo AS (SELECT DISTINCT db_id, snap_date, tablespace FROM db_tablespaces WHERE contents = 'UNDO'),
f AS (SELECT DISTINCT * FROM db_datafiles)
SELECT f.db_id, f.snap_date, f.file_id, f.path, f.tablespace,
  CAST(round(f.bytes / 1048576.0, 2) AS DECIMAL(20,2)) AS size_mib,
  CAST(round(f.increment_blocks * p.bs / 1048576.0, 2) AS DECIMAL(20,2)) AS next_mib,
  CAST(CASE WHEN f.is_temp AND f.max_bytes = 0 THEN round(f.bytes / 1048576.0, 2)
            ELSE round(f.max_bytes / 1048576.0, 2) END AS DECIMAL(20,2)) AS max_mib,
  CASE WHEN f.autoextend AND NOT f.is_temp AND u.tablespace IS NULL THEN
         CASE WHEN CAST(round(f.blocks * p.bs / 1048576.0, 2) AS DECIMAL(20,2))
                   < 0.72 * CAST(round(f.max_bytes / 1048576.0, 2) AS DECIMAL(20,2)) THEN 'OK'
              WHEN CAST(round(f.blocks * p.bs / 1048576.0, 2) AS DECIMAL(20,2))
                   > 0.88 * CAST(round(f.max_bytes / 1048576.0, 2) AS DECIMAL(20,2)) THEN 'ALERT'
              ELSE 'WARN' END
       ELSE 'OK' END AS severity,
  CASE WHEN NOT f.autoextend THEN 'WARN' ELSE 'OK' END AS autoextend_severity,
  CASE WHEN pr.prev IS NULL THEN false
       ELSE NOT EXISTS (SELECT 1 FROM f g WHERE g.db_id = f.db_id AND g.snap_date = pr.prev
                        AND g.path = f.path) END AS is_new
FROM f LEFT JOIN p USING (db_id, snap_date)
       LEFT JOIN pr USING (db_id, snap_date)
       LEFT JOIN undo u ON u.db_id = f.db_id AND u.snap_date = f.snap_date AND u.tablespace = f.tablespace
"""


def _segment_class(type_col) -> F.Column:
    return (F.when(type_col.startswith("TABLE"), "TAB")
            .when(type_col.startswith("INDEX"), "IND").otherwise("AUT"))


CLASSES = ("TAB", "IND", "AUT")


def segment_class_sizes(segments: DataFrame, instances: DataFrame | None = None) -> DataFrame:
    """Application segment MiB per class (TAB, IND, AUT), 0 for an empty class.

    Audits come from ``instances`` when given, otherwise from the segments;
    each audit gets all three classes by exploding a literal array.
    """
    app = segments.filter(is_app_owner("owner")).distinct()
    sizes = app.groupBy(*K, _segment_class(F.col("type")).alias("cls")).agg(
        F.sum("bytes").alias("cls_bytes"))
    keys = (instances if instances is not None else segments).select(*K).distinct()
    grid = keys.withColumn("cls", F.explode(F.array(*[F.lit(c) for c in CLASSES])))
    out = grid.join(sizes, K + ["cls"], "left")
    return out.select(*K, "cls", F.coalesce(mib("cls_bytes"), F.lit(0).cast("decimal(20,2)"))
                      .alias("mib"))


def segment_class_growth(segments: DataFrame) -> DataFrame:
    """Application MiB per class and its change since the previous audit (NULL on a first audit)."""
    from fleetscope.operators.history import compare_with_previous
    days = segments.select(*K).distinct()
    sizes = segment_class_sizes(segments, days)
    cmp = compare_with_previous(sizes, days, ["cls"], ["mib"])
    delta = F.when(F.col("prev_date").isNotNull(), F.col("mib") - F.coalesce(F.col("old_mib"), F.lit(0)))
    return cmp.select(*K, "cls", "mib", mib_dec(delta).alias("delta"))


SEGMENT_CLASS_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT db_id, snap_date FROM db_segments),
c AS (SELECT * FROM (VALUES ('TAB'), ('IND'), ('AUT')) v(cls)),
s AS (SELECT db_id, snap_date,
             CASE WHEN type LIKE 'TABLE%' THEN 'TAB' WHEN type LIKE 'INDEX%' THEN 'IND' ELSE 'AUT' END AS cls,
             sum(bytes) AS b
      FROM (SELECT DISTINCT * FROM db_segments)
      WHERE owner IS NOT NULL AND owner NOT IN ({excluded})
      GROUP BY ALL),
m AS (SELECT a.db_id, a.snap_date, c.cls, CAST(coalesce(round(s.b / 1048576.0, 2), 0) AS DECIMAL(20,2)) AS mib
      FROM a CROSS JOIN c LEFT JOIN s USING (db_id, snap_date, cls))
SELECT m.db_id, m.snap_date, m.cls, m.mib,
       CAST(m.mib - (SELECT o.mib FROM m o WHERE o.db_id = m.db_id AND o.cls = m.cls
                     AND o.snap_date = (SELECT max(x.snap_date) FROM a x
                                        WHERE x.db_id = m.db_id AND x.snap_date < m.snap_date)) AS DECIMAL(20,2)) AS delta
FROM m
""".replace("{excluded}", EXCLUDED_SQL)
