"""What changed across the fleet: spreading errors, missing patches, counter activity, slower statements, catalog drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.common import K, with_previous
from fleetscope.operators.logs import LOG_TIMESTAMP_FILL_SQL

COUNTER = ["source", "item", "stat"]


def fleet_error_trend(messages: DataFrame) -> DataFrame:
    """Per error code and day: lines, databases, and databases that log it for the first time."""
    code = F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit("((?:ORA|TNS)-[0-9]+)"), F.lit(1)), _padded)))
    per_day = (messages.filter(F.col("text").rlike("(ORA|TNS)-[0-9]"))
               .select("db_id", F.to_date("ts").alias("day"), code.alias("code"))
               .groupBy("code", "day", "db_id").agg(F.count(F.lit(1)).alias("n")))
    first = F.min("day").over(Window.partitionBy("code", "db_id"))
    return per_day.withColumn("is_new", (F.col("day") == first).cast("long")).groupBy("code", "day").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_databases"), F.sum("is_new").alias("new_databases"))


def _padded(code):
    """The prefix and the number with at least five digits."""
    number = F.regexp_replace(F.substr(code, F.lit(5)), "^0+", "")
    return F.concat(F.substr(code, F.lit(1), F.lit(4)), F.lpad(number, F.greatest(F.length(number), F.lit(5)), F.lit("0")))


FLEET_ERROR_TREND_SQL = f"""
WITH m AS ({LOG_TIMESTAMP_FILL_SQL}),
c AS (SELECT db_id, CAST(ts AS DATE) AS day,
        unnest(list_distinct(list_transform(regexp_extract_all(text, '(ORA|TNS)-[0-9]+'),
          lambda x: x[1:4] || CASE WHEN length(ltrim(x[5:], '0')) < 5 THEN lpad(ltrim(x[5:], '0'), 5, '0')
                              ELSE ltrim(x[5:], '0') END))) AS code FROM m),
f AS (SELECT code, db_id, min(day) AS first FROM c GROUP BY ALL)
SELECT code, day, count(*) AS n_lines, count(DISTINCT db_id) AS n_databases,
       count(DISTINCT CASE WHEN day = first THEN db_id END) AS new_databases
FROM c JOIN f USING (code, db_id) GROUP BY code, day
"""


def fleet_patch_gap(registry: DataFrame, instances: DataFrame) -> DataFrame:
    """Patches that a database lacks at its latest audit although others of its release have them in place."""
    last = instances.groupBy("db_id").agg(F.max(F.struct("snap_date", "major_version")).alias("x")).select("db_id", "x.*")
    sizes = last.groupBy("major_version").agg(F.count(F.lit(1)).alias("n_release"))
    rows = registry.filter((F.col("kind") == "patch") & F.col("applied").isNotNull()).select(
        *K, F.col("id").alias("patch_id"), F.upper("status").alias("action"), "applied")
    rows = rows.filter(F.col("action").isin("APPLY", "ROLLBACK")).join(last, K)
    # Of the actions at the last time, a rollback outweighs an application.
    state = rows.groupBy("db_id", "major_version", "patch_id").agg(
        F.max(F.struct("applied", F.col("action") == "ROLLBACK"))["col2"].alias("is_back"),
        F.max(F.col("action") == "ROLLBACK").alias("rolled_back"))
    here = state.filter(~F.col("is_back"))
    known = here.groupBy("major_version", "patch_id").agg(F.count(F.lit(1)).alias("n_databases"))
    gaps = last.join(known, "major_version").join(here, ["db_id", "patch_id"], "left_anti")
    back = state.filter("rolled_back").select("db_id", "patch_id", "rolled_back")
    return gaps.join(back, ["db_id", "patch_id"], "left").join(sizes, "major_version").select(
        "db_id", "snap_date", "major_version", "patch_id", "n_databases",
        (F.col("n_databases") / F.col("n_release")).alias("share"),
        F.coalesce("rolled_back", F.lit(False)).alias("rolled_back"))


FLEET_PATCH_GAP_SQL = """
WITH l AS (SELECT db_id, max(snap_date) AS snap_date FROM db_instances GROUP BY db_id),
d AS (SELECT db_id, snap_date, max(major_version) AS major_version FROM l JOIN db_instances USING (db_id, snap_date) GROUP BY ALL),
r AS (SELECT db_id, major_version, id AS patch_id, upper(status) AS action, applied FROM registry JOIN d USING (db_id, snap_date)
      WHERE kind = 'patch' AND applied IS NOT NULL AND upper(status) IN ('APPLY', 'ROLLBACK')),
p AS (SELECT db_id, major_version, patch_id FROM r a
      WHERE applied = (SELECT max(applied) FROM r b WHERE b.db_id = a.db_id AND b.patch_id = a.patch_id)
      GROUP BY ALL HAVING NOT bool_or(action = 'ROLLBACK')),
k AS (SELECT major_version, patch_id, count(*) AS n_databases FROM p GROUP BY ALL)
SELECT d.db_id, d.snap_date, major_version, patch_id, n_databases,
  n_databases / (SELECT count(*) FROM d x WHERE x.major_version = d.major_version) AS share,
  EXISTS (SELECT 1 FROM r WHERE r.db_id = d.db_id AND r.patch_id = k.patch_id AND action = 'ROLLBACK') AS rolled_back
FROM d JOIN k USING (major_version)
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.db_id = d.db_id AND p.patch_id = k.patch_id)
"""

CUMULATIVE = """source IN ('sysstat', 'waitstat', 'rowcache', 'latch', 'buffer_pool')
  OR source = 'librarycache' AND stat IN ('gets', 'pins', 'reloads')
  OR source = 'system_event' AND stat IN ('waits', 'timeouts')"""


def counter_activity(counters: DataFrame, instances: DataFrame) -> DataFrame:
    """Per audit and cumulative counter, how much it rose since the previous audit; after a restart, its value."""
    value = counters.filter(CUMULATIVE).groupBy(*K, *COUNTER).agg(F.max("value").alias("value"))
    started = instances.groupBy(*K).agg(F.max("started").alias("started"))
    days = with_previous(instances).filter("prev_date IS NOT NULL").join(started, K)
    before = value.withColumnsRenamed({"snap_date": "prev_date", "value": "before"})
    reset = (F.to_date("started") > F.col("prev_date")) | F.coalesce(F.col("value") < F.col("before"), F.lit(False))
    return value.join(days, K).join(before, ["db_id", "prev_date", *COUNTER], "left").select(
        *K, *COUNTER, "prev_date", F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("before")).alias("activity"),
        reset.alias("is_reset"))


COUNTER_ACTIVITY_SQL = f"""
WITH c AS (SELECT db_id, snap_date, source, item, stat, max(value) AS v FROM perf_counters WHERE {CUMULATIVE} GROUP BY ALL),
a AS (SELECT db_id, snap_date, max(started) AS started FROM db_instances GROUP BY ALL),
p AS (SELECT *, lag(snap_date) OVER (PARTITION BY db_id ORDER BY snap_date) AS prev_date FROM a)
SELECT c.db_id, c.snap_date, c.source, c.item, c.stat, p.prev_date,
  CASE WHEN CAST(started AS DATE) > p.prev_date OR c.v < b.v THEN c.v ELSE c.v - b.v END AS activity,
  CAST(started AS DATE) > p.prev_date OR coalesce(c.v < b.v, false) AS is_reset
FROM c JOIN p ON p.db_id = c.db_id AND p.snap_date = c.snap_date AND p.prev_date IS NOT NULL
LEFT JOIN c b ON b.db_id = c.db_id AND b.snap_date = p.prev_date AND b.source = c.source AND b.item = c.item AND b.stat = c.stat
"""


def statement_regressions(statements: DataFrame, least: int = 50) -> DataFrame:
    """Statements with more than ``least`` executions now and at the previous audit that take longer each than then."""
    sums = (statements.filter(F.col("command_type").isin(2, 3, 6, 7)).distinct().groupBy(*K, "text")
            .agg(F.sum("executions").alias("executions"), F.sum("elapsed_us").alias("elapsed"))
            .filter(F.col("executions") > least)
            .select(*K, "text", "executions", (F.col("elapsed") / F.col("executions")).alias("us_per_exec")))
    days = with_previous(statements).filter("prev_date IS NOT NULL")
    before = sums.select("db_id", F.col("snap_date").alias("prev_date"), "text", F.col("us_per_exec").alias("prev_us_per_exec"))
    now, then = F.col("us_per_exec"), F.col("prev_us_per_exec")
    return sums.join(days, K).join(before, ["db_id", "prev_date", "text"]).filter(now > then).select(
        *K, "text", "executions", "us_per_exec", "prev_us_per_exec", F.try_divide(now, then).alias("ratio"))


STATEMENT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT db_id, snap_date FROM sql_areas),
p AS (SELECT *, lag(snap_date) OVER (PARTITION BY db_id ORDER BY snap_date) AS prev_date FROM d),
s AS (SELECT db_id, snap_date, text, CAST(sum(executions) AS BIGINT) AS executions, sum(elapsed_us) / sum(executions) AS us
      FROM (SELECT DISTINCT * FROM sql_areas) WHERE command_type IN (2, 3, 6, 7) GROUP BY ALL HAVING sum(executions) > 50)
SELECT s.db_id, s.snap_date, s.text, s.executions, s.us AS us_per_exec, b.us AS prev_us_per_exec, s.us / nullif(b.us, 0) AS ratio
FROM s JOIN p USING (db_id, snap_date) JOIN s b ON b.db_id = s.db_id AND b.snap_date = p.prev_date AND b.text = s.text
WHERE s.us > b.us
"""


def schema_drift(objects: DataFrame) -> DataFrame:
    """Catalog entries that only the audit or only the previous one has."""
    entry = ["kind", "owner", "name", "obj_type"]
    kept = objects.filter((F.col("kind") != "index_usage") & ~F.coalesce(F.col("name").startswith("BIN$"), F.lit(False)))
    now = kept.select(*K, *entry).distinct()
    days = with_previous(objects).filter("prev_date IS NOT NULL")
    before = now.withColumnRenamed("snap_date", "prev_date").join(days, ["db_id", "prev_date"])
    # An entry of both audits sums to 0; grouping takes null as equal to null.
    both = now.join(days, K).select(*K, *entry, F.lit(1).alias("n")).unionByName(before.select(*K, *entry, F.lit(-1).alias("n")))
    return both.groupBy(*K, *entry).agg(F.sum("n").alias("n")).filter("n <> 0").select(
        *K, *entry, F.when(F.col("n") > 0, "added").otherwise("dropped").alias("change"))


SCHEMA_DRIFT_SQL = """
WITH e AS (SELECT DISTINCT db_id, snap_date, kind, owner, name, obj_type FROM schema_objects
           WHERE kind <> 'index_usage' AND coalesce(name NOT LIKE 'BIN$%', true)),
d AS (SELECT DISTINCT db_id, snap_date FROM schema_objects),
p AS (SELECT *, lag(snap_date) OVER (PARTITION BY db_id ORDER BY snap_date) AS prev_date FROM d),
n AS (SELECT e.* FROM e JOIN p USING (db_id, snap_date) WHERE prev_date IS NOT NULL),
b AS (SELECT e.db_id, p.snap_date, kind, owner, name, obj_type FROM e JOIN p ON p.db_id = e.db_id AND p.prev_date = e.snap_date)
SELECT *, 'added' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM b)
UNION ALL SELECT *, 'dropped' FROM (SELECT * FROM b EXCEPT SELECT * FROM n)
"""
