"""CPU, waits, sessions, costly statements and scheduler jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import ALERT, INFO, NA, OK, WARN, hi, mib
from fleetscope.operators.common import K, counters, period_start, settings

CPU_RATIO = "Database CPU Time Ratio"
WAIT_RATIO = "Database Wait Time Ratio"
HOST_CPU = "Host CPU Utilization (%)"


def _instant(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime.combine(as_of, _dt.time())
    return F.lit(as_of.isoformat()).cast("timestamp_ntz")


def cpu_health(perf: DataFrame) -> DataFrame:
    """CPU-time ratio per CPU, wait-time ratio and host CPU, at the audit's longest interval."""
    metrics = perf.filter(F.col("source") == "metric").withColumn(
        "interval", F.trim(F.col("stat")).try_cast("double"))
    longest = metrics.groupBy(*K).agg(F.max("interval").alias("longest"))
    chosen = (metrics.join(longest, K)
              .filter((F.col("interval") == F.col("longest"))
                      & F.col("item").isin(CPU_RATIO, WAIT_RATIO, HOST_CPU))
              .groupBy(*K, F.col("item").alias("metric")).agg(F.max("value").alias("raw")))
    cpus = counters(perf, "osstat", ["NUM_CPUS"], aliases={"NUM_CPUS": "cpus"})
    out = chosen.join(cpus, K, "left")
    value = F.round(F.when(F.col("metric") == CPU_RATIO, F.try_divide(F.col("raw"), F.col("cpus")))
                    .otherwise(F.col("raw")), 2)
    limit = F.when(F.col("metric") == WAIT_RATIO, 30).otherwise(80)
    return out.select(*K, "metric", value.alias("value"), hi(value, limit, 10).alias("severity"))


CPU_HEALTH_SQL = """
WITH m AS (SELECT *, TRY_CAST(trim(stat) AS DOUBLE) AS iv FROM perf_counters WHERE source = 'metric'),
c AS (SELECT db_id, snap_date, item AS metric, max(value) AS raw FROM m
      WHERE iv = (SELECT max(iv) FROM m m2 WHERE m2.db_id = m.db_id AND m2.snap_date = m.snap_date)
        AND item IN ('Database CPU Time Ratio', 'Database Wait Time Ratio', 'Host CPU Utilization (%)')
      GROUP BY ALL),
n AS (SELECT db_id, snap_date, max(value) AS cpus FROM perf_counters
      WHERE source = 'osstat' AND stat = 'value' AND item = 'NUM_CPUS' GROUP BY ALL),
v AS (SELECT c.db_id, c.snap_date, c.metric,
             round(CASE WHEN c.metric = 'Database CPU Time Ratio' THEN c.raw / nullif(n.cpus, 0) ELSE c.raw END, 2) AS value
      FROM c LEFT JOIN n USING (db_id, snap_date))
SELECT *, CASE WHEN value < (CASE WHEN metric = 'Database Wait Time Ratio' THEN 20 ELSE 70 END) THEN 'OK'
               WHEN value > (CASE WHEN metric = 'Database Wait Time Ratio' THEN 40 ELSE 90 END) THEN 'ALERT'
               ELSE 'WARN' END AS severity
FROM v
"""

SECONDS_METRICS = ("SQL Service Response Time", "Response Time Per Txn")


def metric_summary(perf: DataFrame) -> DataFrame:
    """Minimum, maximum and average of the summary metrics; two response times in seconds."""
    rows = perf.filter((F.col("source") == "metric_summary") & F.col("stat").isin("min", "max", "avg"))
    wide = rows.groupBy(*K, F.col("item").alias("metric")).agg(*[
        F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s) for s in ("min", "max", "avg")])
    scale = F.when(F.col("metric").isin(*SECONDS_METRICS), 100.0).otherwise(1.0)
    return wide.select(*K, "metric", *[F.round(F.col(s) / scale, 2).alias(s)
                                       for s in ("min", "max", "avg")])


METRIC_SUMMARY_SQL = """
SELECT db_id, snap_date, item AS metric,
       round(max(value) FILTER (WHERE stat = 'min') / CASE WHEN item IN ('SQL Service Response Time', 'Response Time Per Txn') THEN 100 ELSE 1 END, 2) AS min,
       round(max(value) FILTER (WHERE stat = 'max') / CASE WHEN item IN ('SQL Service Response Time', 'Response Time Per Txn') THEN 100 ELSE 1 END, 2) AS max,
       round(max(value) FILTER (WHERE stat = 'avg') / CASE WHEN item IN ('SQL Service Response Time', 'Response Time Per Txn') THEN 100 ELSE 1 END, 2) AS avg
FROM perf_counters WHERE source = 'metric_summary' AND stat IN ('min', 'max', 'avg')
GROUP BY db_id, snap_date, item
"""


def block_contention(perf: DataFrame) -> DataFrame:
    """Waits per block class; only counts under 10,000 are OK."""
    rows = perf.filter((F.col("source") == "waitstat") & (F.col("stat") == "count"))
    n = rows.groupBy(*K, F.col("item").alias("wait_class")).agg(
        F.max("value").cast("bigint").alias("n"))
    return n.select("*", hi(F.col("n"), 10000000, 9990000).alias("severity"))


BLOCK_CONTENTION_SQL = """
SELECT db_id, snap_date, item AS wait_class, CAST(max(value) AS BIGINT) AS n,
       CASE WHEN CAST(max(value) AS BIGINT) < 10000 THEN 'OK'
            WHEN CAST(max(value) AS BIGINT) > 19990000 THEN 'ALERT' ELSE 'WARN' END AS severity
FROM perf_counters WHERE source = 'waitstat' AND stat = 'count'
GROUP BY db_id, snap_date, item
"""


def io_wait_events(perf: DataFrame) -> DataFrame:
    """Redo-log and data-file wait events, graded by timeouts."""
    rows = perf.filter((F.col("source") == "system_event")
                       & (F.col("item").startswith("log") | F.col("item").startswith("db file")))
    wide = rows.groupBy(*K, F.col("item").alias("event")).agg(*[
        F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s)
        for s in ("waits", "timeouts", "avg_wait_ms")])
    return wide.select("*", F.when(F.col("timeouts") == 0, INFO).otherwise(WARN).alias("severity"))


IO_WAIT_EVENTS_SQL = """
SELECT db_id, snap_date, item AS event,
       max(value) FILTER (WHERE stat = 'waits') AS waits,
       max(value) FILTER (WHERE stat = 'timeouts') AS timeouts,
       max(value) FILTER (WHERE stat = 'avg_wait_ms') AS avg_wait_ms,
       CASE WHEN max(value) FILTER (WHERE stat = 'timeouts') = 0 THEN 'INFO' ELSE 'WARN' END AS severity
FROM perf_counters
WHERE source = 'system_event' AND (starts_with(item, 'log') OR starts_with(item, 'db file'))
GROUP BY db_id, snap_date, item
"""

SESSION_STATS = ("parse count (hard)", "parse count (total)", "session pga memory",
                 "session pga memory max", "session uga memory", "session uga memory max")


def sessions(perf: DataFrame, stats=SESSION_STATS) -> DataFrame:
    """One row per audit and session: user and the chosen session statistics (greatest value)."""
    rows = perf.filter((F.col("source") == "session_stat") & F.col("stat").isin(*stats))
    return rows.groupBy(*K, F.col("item").alias("sid_text")).agg(
        F.max("qualifier").alias("username"),
        *[F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s) for s in stats])


def top_hard_parse_sessions(perf: DataFrame, instances: DataFrame, k: int = 10) -> DataFrame:
    """The user sessions with most hard parses per audit, with their share of all parses graded.

    Sessions of the users who made the audit are left out.
    """
    s = sessions(perf, ("parse count (hard)", "parse count (total)"))
    s = s.select(*K, F.col("sid_text").try_cast("bigint").alias("sid"), "username",
                 F.col("parse count (hard)").cast("bigint").alias("hard"),
                 F.col("parse count (total)").cast("bigint").alias("total"))
    auditors = instances.select(*K, F.col("audit_user").alias("username")).distinct()
    cand = (s.filter(F.col("username").isNotNull() & (F.col("total") > 0))
            .join(auditors, [*K, "username"], "left_anti"))
    w = Window.partitionBy(*K).orderBy(F.col("hard").desc_nulls_last(), F.col("sid").asc_nulls_last())
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    share = F.col("hard") * 100.0 / F.col("total")
    sev = F.when(share <= 10, OK).when(share >= 20, ALERT).otherwise(WARN)
    return ranked.select(*K, F.col("rank").cast("int"), "sid", "username", "hard", "total",
                         F.round(share, 2).alias("pct"), sev.alias("severity"))


TOP_HARD_PARSE_SESSIONS_SQL = """
WITH s AS (SELECT db_id, snap_date, TRY_CAST(item AS BIGINT) AS sid, max(qualifier) AS username,
                  CAST(max(value) FILTER (WHERE stat = 'parse count (hard)') AS BIGINT) AS hard,
                  CAST(max(value) FILTER (WHERE stat = 'parse count (total)') AS BIGINT) AS total
           FROM perf_counters WHERE source = 'session_stat'
             AND stat IN ('parse count (hard)', 'parse count (total)') GROUP BY db_id, snap_date, item),
c AS (SELECT *, row_number() OVER (PARTITION BY db_id, snap_date ORDER BY hard DESC NULLS LAST, sid ASC NULLS LAST) AS rank
      FROM s WHERE username IS NOT NULL AND total > 0
        AND NOT EXISTS (SELECT 1 FROM db_instances i WHERE i.db_id = s.db_id AND i.snap_date = s.snap_date
                        AND i.audit_user = s.username))
SELECT db_id, snap_date, CAST(rank AS INTEGER) AS rank, sid, username, hard, total,
       round(hard * 100.0 / total, 2) AS pct,
       CASE WHEN hard * 100.0 / total <= 10 THEN 'OK' WHEN hard * 100.0 / total >= 20 THEN 'ALERT' ELSE 'WARN' END AS severity
FROM c WHERE rank <= 10
"""


def top_costly_statements(statements: DataFrame, k: int = 20) -> DataFrame:
    """The costliest cached statements by elapsed time per execution, with per-execution averages."""
    def per(c: str) -> Column:
        return F.col(c) / F.col("executions")

    eligible = statements.filter((F.col("executions") > 50) & (F.col("elapsed_us") > 1000)
                         & F.col("command_type").isin(2, 3, 6, 7)
                         & (per("buffer_gets") > 100)).dropDuplicates(K + ["address"])
    shaped = eligible.select(
        *K, "address", "text", "executions",
        F.round(per("elapsed_us")).cast("bigint").alias("elapsed_per_exec"),
        F.round(per("buffer_gets")).cast("bigint").alias("gets_per_exec"),
        F.round(per("disk_reads")).cast("bigint").alias("reads_per_exec"),
        F.round(per("sorts")).cast("bigint").alias("sorts_per_exec"),
        F.round(per("parse_calls") * 100, 2).alias("parse_pct"))
    w = Window.partitionBy(*K).orderBy(F.col("elapsed_per_exec").desc(), F.col("address").asc())
    ranked = shaped.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*K, "rank", "address", "text", "executions", "elapsed_per_exec",
                         "gets_per_exec", "reads_per_exec", "sorts_per_exec", "parse_pct")


TOP_COSTLY_STATEMENTS_SQL = """
WITH s AS (SELECT DISTINCT ON (db_id, snap_date, address) * FROM sql_areas),
e AS (SELECT db_id, snap_date, address, text, executions,
             CAST(round(elapsed_us / executions) AS BIGINT) AS elapsed_per_exec,
             CAST(round(buffer_gets / executions) AS BIGINT) AS gets_per_exec,
             CAST(round(disk_reads / executions) AS BIGINT) AS reads_per_exec,
             CAST(round(sorts / executions) AS BIGINT) AS sorts_per_exec,
             round(100.0 * parse_calls / executions, 2) AS parse_pct
      FROM s WHERE executions > 50 AND elapsed_us > 1000 AND command_type IN (2, 3, 6, 7)
        AND buffer_gets / executions > 100),
r AS (SELECT *, row_number() OVER (PARTITION BY db_id, snap_date ORDER BY elapsed_per_exec DESC, address) AS rank FROM e)
SELECT db_id, snap_date, CAST(rank AS INTEGER) AS rank, address, text, executions, elapsed_per_exec,
       gets_per_exec, reads_per_exec, sorts_per_exec, parse_pct
FROM r WHERE rank <= 20
"""


def sessions_by_user(perf: DataFrame) -> DataFrame:
    """Named user sessions per user and in total, beside the licensed session peak and limit."""
    pga = perf.filter((F.col("source") == "session_stat") & (F.col("stat") == "session pga memory")
                      & F.col("qualifier").isNotNull())
    named = pga.select(*K, F.col("qualifier").alias("username"), F.col("item").alias("sid")).distinct()
    per_user = named.groupBy(*K, "username").agg(F.count(F.lit(1)).alias("n"))
    total = named.groupBy(*K).agg(F.countDistinct("sid").alias("n")) \
        .withColumn("username", F.lit(None).cast("string"))
    lic = counters(perf, "license", ["sessions_highwater", "sessions_max"],
                   aliases={"sessions_highwater": "peak", "sessions_max": "session_limit"})
    out = per_user.unionByName(total).join(lic, K, "left")
    return out.select(*K, "username", "n", F.col("peak").cast("bigint"),
                      F.col("session_limit").cast("bigint"))


SESSIONS_BY_USER_SQL = """
WITH n AS (SELECT DISTINCT db_id, snap_date, qualifier AS username, item AS sid FROM perf_counters
           WHERE source = 'session_stat' AND stat = 'session pga memory' AND qualifier IS NOT NULL),
g AS (SELECT db_id, snap_date, username, count(DISTINCT sid) AS n FROM n
      GROUP BY GROUPING SETS ((db_id, snap_date, username), (db_id, snap_date))),
l AS (SELECT db_id, snap_date, max(value) FILTER (WHERE item = 'sessions_highwater') AS peak,
             max(value) FILTER (WHERE item = 'sessions_max') AS lim
      FROM perf_counters WHERE source = 'license' AND stat = 'value' GROUP BY ALL)
SELECT g.db_id, g.snap_date, g.username, g.n, CAST(l.peak AS BIGINT) AS peak, CAST(l.lim AS BIGINT) AS session_limit
FROM g LEFT JOIN l USING (db_id, snap_date)
"""

MEMORY_STATS = {"session pga memory": "pga", "session pga memory max": "pga_max",
                "session uga memory": "uga", "session uga memory max": "uga_max"}


def process_memory(perf: DataFrame, parameters: DataFrame) -> DataFrame:
    """Summed current and peak PGA beside the PGA target, and summed current and peak UGA."""
    rows = perf.filter((F.col("source") == "session_stat")
                       & F.col("stat").isin(*MEMORY_STATS)).distinct()
    sums = rows.groupBy(*K).agg(*[F.sum(F.when(F.col("stat") == s, F.col("value"))).alias(a)
                                  for s, a in MEMORY_STATS.items()])
    target = settings(parameters, ["pga_aggregate_target"], aliases={"pga_aggregate_target": "t"})
    out = sums.join(target, K, "left")
    return out.select(*K, mib("pga").alias("pga_mib"), mib("pga_max").alias("pga_max_mib"),
                      mib(F.regexp_replace(F.col("t"), r"\s", "").try_cast("double"))
                      .alias("pga_target_mib"),
                      mib("uga").alias("uga_mib"), mib("uga_max").alias("uga_max_mib"))


PROCESS_MEMORY_SQL = """
WITH s AS (SELECT db_id, snap_date,
                  sum(value) FILTER (WHERE stat = 'session pga memory') AS pga,
                  sum(value) FILTER (WHERE stat = 'session pga memory max') AS pga_max,
                  sum(value) FILTER (WHERE stat = 'session uga memory') AS uga,
                  sum(value) FILTER (WHERE stat = 'session uga memory max') AS uga_max
           FROM (SELECT DISTINCT * FROM perf_counters WHERE source = 'session_stat'
                 AND stat IN ('session pga memory', 'session pga memory max', 'session uga memory', 'session uga memory max'))
           GROUP BY ALL),
t AS (SELECT db_id, snap_date, max(value) AS t FROM db_parameters
      WHERE scope = 'live' AND name = 'pga_aggregate_target' GROUP BY ALL)
SELECT s.db_id, s.snap_date,
       CAST(round(pga / 1048576.0, 2) AS DECIMAL(20,2)) AS pga_mib,
       CAST(round(pga_max / 1048576.0, 2) AS DECIMAL(20,2)) AS pga_max_mib,
       CAST(round(TRY_CAST(regexp_replace(t.t, '\\s', '', 'g') AS DOUBLE) / 1048576.0, 2) AS DECIMAL(20,2)) AS pga_target_mib,
       CAST(round(uga / 1048576.0, 2) AS DECIMAL(20,2)) AS uga_mib,
       CAST(round(uga_max / 1048576.0, 2) AS DECIMAL(20,2)) AS uga_max_mib
FROM s LEFT JOIN t USING (db_id, snap_date)
"""

FAILED_STATES = ("FAILED", "BROKEN")
JOB = ["db_id", "owner", "job_name"]


def job_failure_history(job_runs: DataFrame) -> DataFrame:
    """Runs and failed runs per database, job and day, over the whole run log."""
    runs = job_runs.distinct()
    failed = F.upper(F.col("status")).isin(*FAILED_STATES)
    return runs.groupBy("db_id", "owner", "job_name", F.to_date("logged").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(failed, F.lit(1))).alias("failed"))


JOB_FAILURE_HISTORY_SQL = """
SELECT db_id, owner, job_name, CAST(logged AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE upper(status) IN ('FAILED', 'BROKEN')) AS failed
FROM (SELECT DISTINCT * FROM job_runs)
GROUP BY ALL
"""


def job_last_status(job_runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Each job with its latest run of the last ``days`` days before ``as_of``; NA without one.

    The latest run is found with a grouped ``max`` and an equi-join back to the
    runs, which keeps every tie and needs no per-job sort.
    """
    end = _instant(as_of)
    jobs = job_runs.select(*JOB).distinct()
    recent = job_runs.filter((F.col("logged") > end - F.expr(f"INTERVAL {int(days)} DAYS"))
                             & (F.col("logged") <= end)).select(*JOB, "logged", "status").distinct()
    latest = recent.groupBy(*JOB).agg(F.max("logged").alias("logged"))
    last = latest.join(recent, JOB + ["logged"])
    out = jobs.join(last, JOB, "left")
    return out.select(*JOB, F.col("logged").alias("last_run"), F.col("status").alias("last_status"),
                      run_severity().alias("severity"))


def run_severity() -> Column:
    return (F.when(F.col("logged").isNull(), NA)
            .when(F.upper(F.col("status")).isin(*FAILED_STATES), WARN).otherwise(OK))


def last_runs_of_days(job_runs: DataFrame) -> DataFrame:
    """Of each job and day, the last run of every status: all the runs that a job's latest status can come from.

    Any run logged together with the last one of its day is among them.
    """
    return job_runs.groupBy(*JOB, F.to_date("logged").alias("day"), "status").agg(
        F.max("logged").alias("logged")).select(*JOB, "logged", "status")


def audited_job_status(job_runs: DataFrame, periods: DataFrame, days: int = 7) -> DataFrame:
    """Per audit, each job with its latest run since the previous audit, or of the last ``days`` days if that is longer.

    A job without such a run is NA; runs logged at the same time all stay.
    """
    latest = latest_by_audit(job_runs, periods.withColumn("from_day", period_start(days)), F.col("logged"))
    recent = F.when(F.to_date("carried") >= F.col("from_day"), F.col("carried"))
    status = job_runs.select(*JOB, "logged", "status").distinct()
    out = latest.withColumn("logged", recent).join(status, [*JOB, "logged"], "left")
    return out.select("db_id", "snap_date", "owner", "job_name", F.col("logged").alias("last_run"),
                      F.col("status").alias("last_status"), run_severity().alias("severity"))


def latest_by_audit(runs: DataFrame, periods: DataFrame, value: Column) -> DataFrame:
    """Every audit of every job's database with the job's greatest ``value`` up to the audit's ``end_day``, or NULL, as ``carried``.

    ``value`` has to grow with the time of the run.  Runs are reduced to one
    row per job and day; then the audits take their places among these days
    and the latest value is carried forward.  Work grows with runs and audits
    together, and a job's history in one task with its days.
    """
    daily = runs.groupBy(*JOB, F.to_date("logged").alias("day")).agg(F.max(value).alias("carried"))
    audits = runs.select(*JOB).distinct().join(periods, "db_id").withColumn("day", F.col("end_day"))
    # On an audit's last day its runs come first.
    so_far = Window.partitionBy(*JOB).orderBy("day", F.col("snap_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = daily.unionByName(audits, allowMissingColumns=True)
    return both.withColumn("carried", F.last("carried", ignorenulls=True).over(so_far)).filter(F.col("snap_date").isNotNull())


JOB_LAST_STATUS_SQL = """
WITH r AS (SELECT DISTINCT db_id, owner, job_name, logged, status FROM job_runs
           WHERE logged > {as_of} - INTERVAL 7 DAY AND logged <= {as_of}),
j AS (SELECT DISTINCT db_id, owner, job_name FROM job_runs)
SELECT j.db_id, j.owner, j.job_name, r.logged AS last_run, r.status AS last_status,
       CASE WHEN r.logged IS NULL THEN 'NA' WHEN upper(r.status) IN ('FAILED', 'BROKEN') THEN 'WARN' ELSE 'OK' END AS severity
FROM j LEFT JOIN r ON r.db_id = j.db_id AND r.owner = j.owner AND r.job_name = j.job_name
 AND r.logged = (SELECT max(x.logged) FROM r x WHERE x.db_id = j.db_id AND x.owner = j.owner AND x.job_name = j.job_name)
"""

STATS_JOBS = ("GATHER_STATS_JOB", "BSLN_MAINTAIN_STATS_JOB", "AUTO_SPACE_ADVISOR_JOB")


def stats_job_status(job_runs: DataFrame, instances: DataFrame, jobs=STATS_JOBS) -> DataFrame:
    """Per audit, the statistics and maintenance jobs with their latest run up to the end of the audit day.

    Jobs are those owned by the system whose name is listed or contains
    ``STATS``; a job that had not run yet is NA.
    """
    runs = job_runs.filter((F.col("owner") == "SYS") & (F.col("job_name").isin(*jobs)
                                                        | F.upper(F.col("job_name")).contains("STATS")))
    audits = instances.select(*K, F.col("snap_date").alias("end_day")).distinct()
    out = latest_by_audit(runs, audits, F.struct("logged", "status"))
    severity = (F.when(F.col("carried").isNull(), NA)
                .when(F.upper(F.col("carried.status")).isin(*FAILED_STATES), WARN).otherwise(OK))
    return out.select(*K, "owner", "job_name", F.col("carried.logged").alias("last_run"),
                      F.col("carried.status").alias("last_status"), severity.alias("severity"))
