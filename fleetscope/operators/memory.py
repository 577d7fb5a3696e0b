"""SGA, pools, sizing settings and sizing advice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import INFO, hi, mib, parse_number
from fleetscope.operators.common import K, audit_properties, settings

POOLS = ("shared pool", "large pool", "java pool")
SIZING = ("sga_max_size", "sga_target", "memory_target", "pga_aggregate_target",
          "shared_pool_size", "large_pool_size", "java_pool_size", "db_cache_size")
#: The allocation that no session can use while it changes hands between areas.
NO_ACCESS = "KGH: NO ACCESS"


def pool_usage(perf: DataFrame, parameters: DataFrame) -> DataFrame:
    """Total, used and free MiB of the shared, large and Java pools."""
    rows = perf.filter((F.col("source") == "sgastat") & (F.col("stat") == "bytes")
                       & F.col("qualifier").isin(*POOLS)).distinct()
    use = rows.groupBy(*K, F.col("qualifier").alias("pool")).agg(
        F.sum(F.when(F.col("item") == "free memory", F.col("value"))).alias("free_b"),
        F.sum(F.when(F.col("item") != "free memory", F.col("value"))).alias("used_b"))
    sizes = settings(parameters, ["large_pool_size", "java_pool_size"])
    grid = perf.select(*K).distinct().withColumn("pool", F.explode(F.array(*[F.lit(p) for p in POOLS])))
    out = grid.join(use, K + ["pool"], "left").join(sizes, K, "left")
    total = (F.when(F.col("pool") == "shared pool", F.col("used_b") + F.col("free_b"))
             .when(F.col("pool") == "large pool", parse_number(F.col("large_pool_size")))
             .otherwise(parse_number(F.col("java_pool_size"))))
    return out.select(*K, "pool", mib(total).alias("total_mib"), mib("used_b").alias("used_mib"),
                      mib("free_b").alias("free_mib"))


POOL_USAGE_SQL = """
WITH s AS (SELECT db_id, snap_date, qualifier AS pool,
                  sum(value) FILTER (WHERE item = 'free memory') AS fr,
                  sum(value) FILTER (WHERE item <> 'free memory') AS us
           FROM (SELECT DISTINCT * FROM perf_counters WHERE source = 'sgastat' AND stat = 'bytes'
                 AND qualifier IN ('shared pool', 'large pool', 'java pool')) GROUP BY ALL),
p AS (SELECT db_id, snap_date,
             TRY_CAST(trim(max(value) FILTER (WHERE name = 'large_pool_size')) AS DOUBLE) AS lp,
             TRY_CAST(trim(max(value) FILTER (WHERE name = 'java_pool_size')) AS DOUBLE) AS jp
      FROM db_parameters WHERE scope = 'live' GROUP BY ALL),
g AS (SELECT DISTINCT db_id, snap_date, pool FROM perf_counters,
      (VALUES ('shared pool'), ('large pool'), ('java pool')) v(pool))
SELECT g.db_id, g.snap_date, g.pool,
       CAST(round(CASE g.pool WHEN 'shared pool' THEN s.us + s.fr WHEN 'large pool' THEN p.lp ELSE p.jp END / 1048576.0, 2) AS DECIMAL(20,2)) AS total_mib,
       CAST(round(s.us / 1048576.0, 2) AS DECIMAL(20,2)) AS used_mib,
       CAST(round(s.fr / 1048576.0, 2) AS DECIMAL(20,2)) AS free_mib
FROM g LEFT JOIN s USING (db_id, snap_date, pool) LEFT JOIN p USING (db_id, snap_date)
"""


def memory_summary(perf: DataFrame, parameters: DataFrame) -> DataFrame:
    """Memory figures per audit as rows ``(section, item, mib, severity)``.

    The SGA total over all allocations, the part that is locked while memory
    moves between areas (graded: it grows when memory is short), every SGA
    area, the sizing settings both as stored in the parameter file and live,
    the log buffer and the sort area.  Ungraded figures are INFO.
    """
    info = perf.filter((F.col("source") == "sgainfo") & (F.col("stat") == "bytes")).distinct()
    areas = info.groupBy(*K, "item").agg(F.max("value").alias("b"))
    area_rows = areas.select(*K, F.lit("area").alias("section"), F.col("item"), mib("b").alias("mib"))
    allocations = perf.filter((F.col("source") == "sgastat") & (F.col("stat") == "bytes")).distinct()
    locked = F.col("item") == NO_ACCESS
    totals = allocations.groupBy(*K).agg(F.sum(F.when(~locked, F.col("value"))).alias("total"),
                                         F.coalesce(F.sum(F.when(locked, F.col("value"))), F.lit(0.0)).alias("locked"))
    total_rows = totals.select(*K, F.lit("sga").alias("section"), F.inline(F.array(
        F.struct(F.lit("SGA total").alias("item"), mib("total").alias("mib"), F.lit(INFO).alias("severity")),
        F.struct(F.lit("SGA without access").alias("item"), mib("locked").alias("mib"),
                 hi(mib("locked"), 60, 10).alias("severity")))))
    names = list(SIZING) + ["log_buffer", "sort_area_size"]
    chosen = parameters.filter(F.col("scope").isin("live", "stored") & F.col("name").isin(names))
    setting_rows = chosen.groupBy(*K, "scope", "name").agg(
        F.max(parse_number(F.col("value"))).alias("b"))
    setting_rows = setting_rows.select(
        *K, F.concat(F.lit("setting "), F.col("scope")).alias("section"),
        F.col("name").alias("item"), mib("b").alias("mib"))
    return total_rows.unionByName(area_rows.unionByName(setting_rows).withColumn("severity", F.lit(INFO)))
