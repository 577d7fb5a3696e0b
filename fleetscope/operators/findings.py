"""Grading as data, the findings table and fleet summaries.

Findings rows are ``(db_id, snap_date, section, check, subject, value,
severity)``.  Every check of every audit appears: a check with nothing to
report gets one NA row, found with an anti-join of audits x checks against
the checks that produced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import NA, grade
from fleetscope.operators.common import K

FINDING_COLUMNS = K + ["section", "check", "subject", "value", "severity"]
SECTIONS = ("information", "cpu", "storage", "instance", "log", "schemas")
SEVERITIES = ("ALERT", "WARN", "OK", "INFO", "NA")


def grade_metrics(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Grade metric values against a rules table ``(metric, limit, margin, direction)``.

    Rows without a rule are dropped.  The rules table is configuration (a
    row per graded metric); adaptive execution broadcasts it by its measured
    size.
    """
    m = metrics.select(*K, "metric", F.col("value").cast("double")).distinct()
    out = m.join(rules, "metric")
    return out.select(*K, "metric", "value",
                      grade(F.col("value"), F.col("limit"), F.col("margin"), F.col("direction"))
                      .alias("severity"))


def finding_rows(df: DataFrame, section: str, check: str, subject, value, severity) -> DataFrame:
    """Shape one check's result as findings rows."""
    def col(x):
        return F.col(x) if isinstance(x, str) else x
    shaped = df.select(*K, F.lit(section).alias("section"), F.lit(check).alias("check"),
                       col(subject).cast("string").alias("subject"),
                       col(value).cast("string").alias("value"),
                       col(severity).cast("string").alias("severity"))
    return shaped


def audit_findings(audit_keys: DataFrame, results: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Unite shaped check results ``(section, check, rows)``; a check with no row for an
    audit gets one NA row."""
    frames = [df.select(*FINDING_COLUMNS) for _, _, df in results]
    return with_placeholders(union_all(frames), audit_keys, [(s, c) for s, c, _ in results])


def union_all(frames: list[DataFrame]) -> DataFrame:
    """One n-ary ``UNION ALL`` of frames with the same columns in the same order.

    A chain of pairwise unions re-checks the growing plan at every step;
    the statement is analysed once however many checks there are.
    """
    if len(frames) == 1:
        return frames[0]
    args = {f"part{i}": df for i, df in enumerate(frames)}
    statement = " UNION ALL ".join(f"SELECT * FROM {{{name}}}" for name in args)
    return frames[0].sparkSession.sql(statement, **args)


def with_placeholders(allrows: DataFrame, audit_keys: DataFrame,
                      checks: list[tuple[str, str]]) -> DataFrame:
    """Add one NA row per audit for each listed check that produced no row for it.

    Which checks have rows is found by counting, so the rows themselves are
    neither shuffled nor sorted.  They are read twice: rows that are costly to
    make should have been written.
    """
    listed = F.array(*[F.struct(F.lit(s).alias("section"), F.lit(c).alias("check")) for s, c in checks])
    made = K + ["section", "check"]
    grid = audit_keys.select(*K).distinct().select(*K, F.inline(listed), F.lit(0).alias("found"))
    missing = grid.unionByName(allrows.select(*made, F.lit(1).alias("found"))).groupBy(*made).agg(
        F.max("found").alias("found")).filter(F.col("found") == 0)
    na = missing.select(*made, F.lit(None).cast("string").alias("subject"),
                        F.lit(None).cast("string").alias("value"), F.lit(NA).alias("severity"))
    return allrows.select(*FINDING_COLUMNS).unionByName(na)


def fleet_severity_rollup(findings: DataFrame) -> DataFrame:
    """Per audit and section, the number of findings of each severity."""
    counts = [F.count(F.when(F.col("severity") == s, 1)).alias(s.lower()) for s in SEVERITIES]
    return findings.groupBy(*K, "section").agg(*counts, F.count(F.lit(1)).alias("total"))


def fleet_growth_watch(capacity: DataFrame, growth: DataFrame) -> DataFrame:
    """Data tablespaces whose used MiB grew since the previous audit and now exceed 80 % of max."""
    g = growth.filter(F.col("tablespace").isNotNull()).select(*K, "tablespace", "d_used")
    both = capacity.select(*K, "tablespace", "used_mib", "max_mib", "severity").join(
        g, K + ["tablespace"])
    hot = both.filter((F.col("d_used") > 0) & (F.col("used_mib") > F.col("max_mib") * 0.8))
    return hot.select(*K, "tablespace", "used_mib", "max_mib", "d_used", "severity")


def _fleet_growth_watch_sql() -> str:
    from fleetscope.operators.history import TABLESPACE_GROWTH_SQL
    from fleetscope.operators.storage import TABLESPACE_CAPACITY_SQL
    return f"""
WITH c AS ({TABLESPACE_CAPACITY_SQL}),
g AS ({TABLESPACE_GROWTH_SQL})
SELECT c.db_id, c.snap_date, c.tablespace, c.used_mib, c.max_mib, g.d_used, c.severity
FROM c JOIN g ON g.db_id = c.db_id AND g.snap_date = c.snap_date AND g.tablespace = c.tablespace
WHERE g.d_used > 0 AND c.used_mib > 0.8 * c.max_mib
"""


FLEET_GROWTH_WATCH_SQL = _fleet_growth_watch_sql()


def tablespace_forecast(capacity: DataFrame, growth: DataFrame, days: DataFrame,
                        warn_days: int = 90, alert_days: int = 30) -> DataFrame:
    """Days until each data tablespace is full at its growth rate since the previous audit.

    The rate is the used MiB gained per day between the two audits.  Full in
    under ``alert_days`` days is ALERT, under ``warn_days`` WARN; a tablespace
    that did not grow is OK; one that is new, or was never audited before, is NA.
    """
    from fleetscope.operators.common import with_previous
    prev = with_previous(days)
    g = growth.filter(F.col("tablespace").isNotNull()).select(*K, "tablespace", "d_used", "is_new")
    both = (capacity.select(*K, "tablespace", "used_mib", "max_mib", "free_mib")
            .join(g, K + ["tablespace"]).join(prev, K, "left"))
    elapsed = F.datediff(F.col("snap_date"), F.col("prev_date"))
    rate = F.try_divide(F.col("d_used").cast("double"), elapsed.cast("double"))
    to_full = (F.when(F.col("free_mib") <= 0, F.lit(0))
               .when(rate > 0, F.floor(F.col("free_mib").cast("double") / rate)))
    severity = (F.when(F.col("is_new") | elapsed.isNull(), NA)
                .when(to_full.isNull(), "OK")
                .when(to_full < alert_days, "ALERT")
                .when(to_full < warn_days, "WARN")
                .otherwise("OK"))
    return both.select(*K, "tablespace", "used_mib", "max_mib", "free_mib",
                       elapsed.alias("days_between"), F.round(rate, 2).alias("mib_per_day"),
                       to_full.cast("bigint").alias("days_to_full"), severity.alias("severity"))


def _tablespace_forecast_sql() -> str:
    from fleetscope.operators.history import TABLESPACE_GROWTH_SQL
    from fleetscope.operators.storage import TABLESPACE_CAPACITY_SQL
    return f"""
WITH c AS ({TABLESPACE_CAPACITY_SQL}),
g AS ({TABLESPACE_GROWTH_SQL}),
d AS (SELECT DISTINCT db_id, snap_date FROM db_tablespaces WHERE contents IN ('PERMANENT', 'TEMPORARY')),
p AS (SELECT a.db_id, a.snap_date,
             (SELECT max(b.snap_date) FROM d b WHERE b.db_id = a.db_id AND b.snap_date < a.snap_date) AS prev
      FROM d a),
j AS (SELECT c.db_id, c.snap_date, c.tablespace, c.used_mib, c.max_mib, c.free_mib, g.d_used, g.is_new,
             date_diff('day', p.prev, c.snap_date) AS days_between,
             g.d_used / nullif(date_diff('day', p.prev, c.snap_date), 0) AS rate
      FROM c JOIN g ON g.db_id = c.db_id AND g.snap_date = c.snap_date AND g.tablespace = c.tablespace
      LEFT JOIN p ON p.db_id = c.db_id AND p.snap_date = c.snap_date),
k AS (SELECT *, CAST(CASE WHEN free_mib <= 0 THEN 0 WHEN rate > 0 THEN floor(free_mib / rate) END AS BIGINT) AS days_to_full FROM j)
SELECT db_id, snap_date, tablespace, used_mib, max_mib, free_mib, days_between, round(rate, 2) AS mib_per_day,
       days_to_full,
       CASE WHEN is_new OR days_between IS NULL THEN 'NA' WHEN days_to_full IS NULL THEN 'OK' WHEN days_to_full < 30 THEN 'ALERT'
            WHEN days_to_full < 90 THEN 'WARN' ELSE 'OK' END AS severity
FROM k
"""


TABLESPACE_FORECAST_SQL = _tablespace_forecast_sql()
