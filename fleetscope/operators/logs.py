"""Server log mining: load, noise filter, timestamp fill, daily digest and incidents.

Log lines carry an explicit ``line_no`` (order within a database), so no
step depends on file order or on one task reading a whole file.  The
timestamp fill is a segmented scan: lines are cut into blocks of
``block_lines`` consecutive numbers, each block is filled with a window of
bounded size, and the last stamp of every block is carried into the next
blocks through a small per-block summary.  A database that writes a third
of the fleet's lines is therefore spread over many tasks.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import OK, WARN, mib
from fleetscope.operators.common import covered_days, with_previous

MAX_LINE = 2000
BLOCK_LINES = 1 << 16

ISO_STAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
ENGLISH_STAMP = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
                 r" +\d{1,2} \d{2}:\d{2}:\d{2} \d{4}\s*$")

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
WEEKDAYS = ("Mon ", "Tue ", "Wed ", "Thu ", "Fri ", "Sat ", "Sun ")

# Routine messages that are not worth reporting, as SQL LIKE patterns ('%' any text,
# '_' any one character).  Case-sensitive unless marked; these values must stay
# exactly as listed to drop the same lines as the established audit.
NOISE_PATTERNS = (
    ("%offlining%", False),
    ("ARC_:%", False),
    ("%Thread 1 advanced to log sequence%", False),
    ("%Current log#%seq#%mem#%", False),
    ("Archived Log entry%", False),
    ("Private strand flush not complete%", False),
    ("alter system archive log%", True),
    ("%Undo Segment%lined%", False),
    ("%alter tablespace%back%", False),
    ("%Log actively being archived by another process%", False),
    ("%Committing creation of archivelog%", False),
    ("%Private_strands%", False),
    ("%Created Undo Segment%", False),
    ("%started with pid%", False),
    ("%ORA-12012%", False),
    ("%ORA-06512%", False),
    ("%ORA-02097%", False),
    ("%ORA-00439%", False),
    ("%coalesce%", False),
    ("%Beginning log switch checkpoint up to RBA%", False),
    ("%Completed checkpoint up to RBA%", False),
    ("%specifies an obsolete parameter%", False),
    ("%begin backup%", True),
    ("%end backup%", True),
    ("alter database backup controlfile%", True),
    ("%starting%", True),
    ("%autobackup%", False),
    ("%handle%", False),
    ("%created oracle managed file%", True),
    ("ORA-21780 encountered when generating server alert SMG-3503%", False),
    ("Completed:%", False),
    ("ORA-INFO::%", False),
    ("KGL object name :SELECT%", False),
    ("LGWR slave%", False),
)
# The redo log allocation message, dropped from messages too.
LOG_ALLOCATION_PATTERN = "Thread _ cannot allocate new log, sequence%"


def prepare_lines(alert_lines: DataFrame, max_line: int = MAX_LINE) -> DataFrame:
    """Log lines as read: leading spaces trimmed, over-long lines dropped, repeats not yet removed."""
    kept = alert_lines.filter(F.length("text") <= max_line)
    return kept.select("db_id", "line_no", F.nullif(F.ltrim(F.col("text")), F.lit("")).alias("text"))


def log_lines_load(alert_lines: DataFrame, max_line: int = MAX_LINE) -> DataFrame:
    """Ordered log lines: exact repeats once, leading spaces trimmed, over-long lines dropped.

    A line longer than ``max_line`` characters is left out silently, as a
    fixed-width log reader would; an emptied line becomes NULL.
    """
    return prepare_lines(alert_lines, max_line).distinct()


def _iso_like(text: Column) -> Column:
    return F.substring(text, 11, 1) == "T"


def _english_like(text: Column) -> Column:
    return F.substring(text, 1, 4).isin(*WEEKDAYS)


def parse_stamp(text) -> F.Column:
    """The time of a timestamp line (to the second, zone dropped), else NULL.

    Log times are local to their server, so they never pass through the session's time zone.
    Most messages differ from a stamp in a few characters, so only lines that
    pass a comparison of these reach a regular expression.
    """
    text = F.col(text) if isinstance(text, str) else text
    month = ((F.instr(F.lit(MONTHS), F.substring(text, 5, 3)) + 2) / 3).cast("int").cast("string")
    # From here on every place is known once the day's digits are: "2 10:15:00 2026".
    rest = F.ltrim(F.substring(text, 8, 2**31 - 1))
    day = F.substring_index(rest, " ", 1)
    time, year = [F.substring(rest, F.length(day) + at, F.lit(n)) for at, n in ((2, 8), (11, 4))]
    english = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit("T"), time)
    return (F.when(_iso_like(text) & text.rlike(ISO_STAMP), F.substring(text, 1, 19).try_cast("timestamp_ntz"))
            .when(_english_like(text) & text.rlike(ENGLISH_STAMP), english.try_cast("timestamp_ntz")))


def _literal_piece(pattern: str) -> str:
    """The longest run of plain characters in a LIKE pattern (every match contains it)."""
    return max(re.split(r"[%_]", pattern), key=len)


def _like(text, pattern: str) -> F.Column:
    """``text LIKE pattern``, cheap first where the pattern needs a regular expression.

    Spark turns ``abc%``, ``%abc`` and ``%abc%`` into byte comparisons, but a
    pattern with ``_`` or several inner ``%`` is run as a regular expression.
    Such a pattern is preceded by a ``contains`` of its longest literal piece,
    which every matching line has, so most lines never reach the expression.
    """
    plain = "_" not in pattern and "%" not in pattern.strip("%")
    return text.like(pattern) if plain else text.contains(_literal_piece(pattern)) & text.like(pattern)


def is_noise(text) -> F.Column:
    """True for a routine message: one of the listed patterns or the log-allocation message.

    Each pattern is its own ``LIKE`` (lower-cased on both sides where the
    case is ignored), which keeps every test inside generated code and lets
    the common shapes run as plain substring checks.
    """
    text = F.col(text) if isinstance(text, str) else text
    lower = F.lower(text)
    tests = [_like(lower, p.lower()) if ignore_case else _like(text, p)
             for p, ignore_case in NOISE_PATTERNS]
    tests.append(_like(text, LOG_ALLOCATION_PATTERN))
    return reduce(lambda a, b: a | b, tests)


def own_names(instances: DataFrame) -> DataFrame:
    """Per database, its instance names in parentheses: a few short texts."""
    return instances.groupBy("db_id").agg(
        F.collect_set(F.concat(F.lit("("), F.col("instance_name"), F.lit(")"))).alias("own_names"))


def is_own_name() -> Column:
    """True for a line that is just an instance name of its database in parentheses."""
    return F.coalesce(F.exists("own_names", lambda name: F.like(F.trim("text"), name)), F.lit(False))


def drop_own_instance_lines(lines: DataFrame, instances: DataFrame) -> DataFrame:
    """Drop lines that are just an instance name of their database in parentheses.

    Only lines shaped like ``(name)`` are joined with the instance names; all
    others pass by, so the log itself is never shuffled for this check.
    """
    shaped = F.coalesce(F.trim("text").rlike(r"^\(.*\)$"), F.lit(False))
    others = lines.filter(shaped).join(own_names(instances), "db_id", "left").filter(~is_own_name())
    return lines.filter(~shaped).unionByName(others.select(*lines.columns))


def log_noise_filter(lines: DataFrame, instances: DataFrame | None = None) -> DataFrame:
    """Drop blank lines, routine messages and the log-allocation message.

    With ``instances`` given, a line that is just an instance name of that
    database in parentheses is dropped too.
    """
    kept = lines.filter(F.col("text").isNotNull() & ~is_noise("text"))
    return kept if instances is None else drop_own_instance_lines(kept, instances)


def log_timestamp_fill(lines: DataFrame, block_lines: int = BLOCK_LINES,
                       per_database: DataFrame | None = None) -> DataFrame:
    """Give each message line the nearest timestamp line above it in the same database.

    ``lines`` are prepared or loaded lines (exact repeats are removed here).
    Lines before the first timestamp of their database are left out; so are
    blank and stamp lines.  The lines are shuffled once, by database and
    block; within a block one window finds repeats, which are neighbours in
    its order, and carries the last stamp forward.  Each block's last stamp
    comes from an aggregate of the same shuffled lines (already partitioned
    by block, so the shuffle is reused and the lines are read once) and
    reaches later blocks through a window over that summary, one row per
    block.

    ``per_database`` has one row per ``db_id``; its other columns are added to
    the messages by way of that summary, which saves a shuffle of the log by
    database.  Messages of databases that it lacks are left out.
    """
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    stamped = lines.select("db_id", "line_no", "text", parse_stamp("text").alias("stamp"), block)
    # A stamp line's text is not needed any more.
    stamped = stamped.withColumn("text", F.when(F.col("stamp").isNull(), F.col("text")))
    if per_database is not None:
        # Spark would ask this of one use of the shuffled lines only, and then read and shuffle the log twice.
        stamped = stamped.filter(F.col("db_id").isNotNull() & F.col("block").isNotNull())
    dealt = stamped.repartition("db_id", "block")
    inside = Window.partitionBy("db_id", "block").orderBy("line_no", "text")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dealt.select(
        "*", F.last("stamp", ignorenulls=True).over(so_far).alias("inner_ts"),
        F.lag("line_no").over(inside).alias("_line_above"), F.lag("text").over(inside).alias("_text_above"))
    copy = F.col("_line_above").eqNullSafe(F.col("line_no")) & F.col("_text_above").eqNullSafe(F.col("text"))
    blocks = dealt.groupBy("db_id", "block").agg(
        F.max_by("stamp", F.when(F.col("stamp").isNotNull(), F.col("line_no"))).alias("last"),
        F.count("text").alias("messages"))
    earlier = Window.partitionBy("db_id").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("db_id", "block", "messages", F.last("last", ignorenulls=True).over(earlier).alias("carry"))
    carry = carry.filter(F.col("messages") > 0).drop("messages")
    added = []
    if per_database is not None:
        carry = carry.join(per_database, "db_id")
        added = [c for c in per_database.columns if c != "db_id"]
    out = (filled.filter(F.col("text").isNotNull() & ~copy)
           .join(carry, ["db_id", "block"], "left" if per_database is None else "inner"))
    ts = F.coalesce(F.col("inner_ts"), F.col("carry"))
    return out.select("db_id", "line_no", ts.alias("ts"), "text", *added).filter(F.col("ts").isNotNull())


def digest_start(instances: DataFrame) -> DataFrame:
    """Per database, the first day whose messages are kept: the audit day before its latest
    audit, or 1 January of the latest audit's year when it has only one audit."""
    days = with_previous(instances.select("db_id", "snap_date"))
    latest = days.groupBy("db_id").agg(F.max(F.struct("snap_date", "prev_date")).alias("l"))
    start = F.coalesce(F.col("l.prev_date"), F.make_date(F.year("l.snap_date"), F.lit(1), F.lit(1)))
    return latest.select("db_id", start.alias("start_day"))


def log_daily_digest(messages: DataFrame) -> DataFrame:
    """One row per database, day and exact message since the previous audit day.

    ``messages`` carry their database's ``start_day`` (see ``digest_start``).
    """
    kept = messages.filter(F.col("ts") >= F.col("start_day").cast("timestamp_ntz"))
    return kept.groupBy("db_id", F.to_date("ts").alias("day"), "text").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))


def is_incident(text) -> F.Column:
    text = F.col(text) if isinstance(text, str) else text
    lower = F.lower(text)
    return (text.contains("ORA-") | text.contains("TNS-")
            | lower.contains("checkpoint not complete") | lower.contains("create")
            | lower.contains("drop") | lower.contains("alter")
            | lower.startswith("shutting down") | lower.startswith("instance terminated"))


def log_incidents(digest: DataFrame) -> DataFrame:
    """Errors, incomplete checkpoints, structural changes and shutdowns from the digest."""
    return digest.filter(is_incident("text"))


def alert_log_incident_digest(alert_lines: DataFrame, instances: DataFrame,
                              block_lines: int = BLOCK_LINES, start: DataFrame | None = None) -> DataFrame:
    """The whole log pipeline: load, drop routine noise, timestamp, keep messages since the
    previous audit and list the incidents per day with their counts.

    Only messages that can be incidents and lines that can be timestamps go
    into the fill, so every incident gets the stamp it has in the full log
    while the fill handles fewer lines.  The dozens of noise patterns are
    then tried on these few messages instead of the whole log.  Start days
    and instance names reach the messages with the fill's block summary, so
    the log's lines are shuffled by database and block only.  ``start``
    gives other start days than ``digest_start``.
    """
    text = F.ltrim("text")
    lines = prepare_lines(alert_lines.filter(_iso_like(text) | _english_like(text) | is_incident(text)))
    known = (digest_start(instances) if start is None else start).join(own_names(instances), "db_id")
    messages = log_timestamp_fill(lines, block_lines, known).filter(~is_noise("text") & ~is_own_name())
    return log_incidents(log_daily_digest(messages))


def audited_incidents(alert_lines: DataFrame, instances: DataFrame, periods: DataFrame) -> DataFrame:
    """Per audit, the incidents since the previous audit day, or since 1 January for a database's first audit.

    The latest audit also has those that came after it.
    """
    periods = periods.withColumn("start_day", F.coalesce("start_day", F.make_date(F.year("snap_date"), F.lit(1), F.lit(1))))
    start = periods.groupBy("db_id").agg(F.min("start_day").alias("start_day"))
    found = alert_log_incident_digest(alert_lines, instances, start=start)
    # What came after the latest audit's last day is counted there.
    last = periods.filter("latest").select("db_id", F.col("end_day").alias("last_day"))
    placed = found.withColumnRenamed("day", "logged_day").join(last, "db_id").withColumn(
        "day", F.least("logged_day", "last_day"))
    return placed.join(covered_days(periods, F.col("start_day")), ["db_id", "day"]).drop("day").withColumnRenamed(
        "logged_day", "day").select("snap_date", *found.columns)


def audited_log_size(alert_lines: DataFrame, periods: DataFrame, warn_mib: int = 100) -> DataFrame:
    """``log_size_check`` per audit: the log up to the first line stamped after the audit day, for the latest audit all of it.

    Lines are added up by block of line numbers; only blocks in which an
    audit's part of the log ends are split there.  The running sums of a
    database then go over its blocks, not its lines.
    """
    stamps = prepare_lines(alert_lines).select("db_id", "line_no", F.to_date(parse_stamp("text")).alias("day"))
    # Lines without a stamp gather in a row without a day, which comes after all audits.
    days = stamps.groupBy("db_id", "day").agg(F.min("line_no").alias("line_no"))
    marks = days.withColumn("audit", F.lit(None).cast("date")).unionByName(
        periods.filter(~F.col("latest")).select("db_id", F.col("end_day").alias("day"), F.lit(None).cast("long").alias("line_no"),
                                                F.col("snap_date").alias("audit")))
    later = Window.partitionBy("db_id").orderBy(F.desc("day"), F.col("audit").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = marks.withColumn("end", F.min("line_no").over(later)).filter(F.col("audit").isNotNull() & F.col("end").isNotNull())
    ends = periods.select("db_id", "snap_date").join(
        found.select("db_id", F.col("audit").alias("snap_date"), "end"), ["db_id", "snap_date"], "left").withColumn(
        "end", F.coalesce("end", F.lit(2**63 - 1)))

    borders = ends.groupBy("db_id", F.floor(F.col("end") / BLOCK_LINES).alias("block")).agg(F.collect_set("end").alias("ends"))
    # Dealt out by block, lines need no further shuffle to drop repeats, meet the borders and be added up.
    numbered = F.coalesce("line_no", F.lit(0))
    lines = line_lengths(alert_lines).withColumn("block", F.floor(numbered / BLOCK_LINES)).repartition(
        "db_id", "block").distinct().withColumn("line_no", numbered)
    part = F.coalesce(F.size(F.filter("ends", lambda end: end <= F.col("line_no"))), F.lit(0))
    blocks = lines.join(borders, ["db_id", "block"], "left").groupBy(
        "db_id", "block", part.alias("part")).agg(
        F.min("line_no").alias("at"), F.count(F.lit(1)).alias("lines"), F.sum(F.col("len") + 1).alias("bytes"))
    # A part of the log that ends at a line doesn't hold it.
    before = Window.partitionBy("db_id").orderBy("at", F.col("snap_date").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = blocks.select("db_id", "at", "lines", "bytes").unionByName(
        ends.withColumnRenamed("end", "at"), allowMissingColumns=True)
    size = both.select("db_id", "snap_date", F.sum("lines").over(before).alias("lines"), F.sum("bytes").over(before).alias("bytes"))
    return graded_size(size.filter(F.col("snap_date").isNotNull() & (F.col("lines") > 0)), warn_mib)


def line_lengths(alert_lines: DataFrame) -> DataFrame:
    """Each line as its number, byte length and a hash."""
    return alert_lines.select("db_id", "line_no", F.octet_length("text").alias("len"), F.xxhash64("text").alias("h"))


def graded_size(size: DataFrame, warn_mib: int) -> DataFrame:
    return size.select("*", mib("bytes").alias("mib"),
                       F.when(F.col("bytes") >= warn_mib * 1048576, WARN).otherwise(OK).alias("severity"))


def log_size_check(alert_lines: DataFrame, warn_mib: int = 100) -> DataFrame:
    """Size of each database's landed server log; ``warn_mib`` MiB or more is WARN.

    The size is the UTF-8 length of its distinct lines plus one newline each,
    which is the size of the log file they were read from.  Repeated rows of a
    line number are copies, so lines are told apart by line number, byte
    length and a 64-bit hash of the text: the shuffle that removes copies
    carries four numbers per line instead of its text.
    """
    size = line_lengths(alert_lines).distinct().groupBy("db_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("len") + 1).alias("bytes"))
    return graded_size(size, warn_mib)


def log_file_sizes(spark, path_glob: str, warn_mib: int = 100) -> DataFrame:
    """Sizes of server log files themselves, read with the ``binaryFile`` source.

    Only ``path`` and ``length`` are selected, so file contents are never read.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "length")
    return files.select("path", F.col("length").alias("bytes"), mib("length").alias("mib"),
                        F.when(F.col("length") >= warn_mib * 1048576, WARN).otherwise(OK)
                        .alias("severity"))


_STAMP_SQL = """CASE WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(substr(text, 1, 19), '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_matches(text, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}\\s*$')
       THEN try_strptime(regexp_replace(trim(substr(text, 5, 64)), ' +', ' ', 'g'), '%b %d %H:%M:%S %Y') END"""

LOG_LINES_LOAD_SQL = """
SELECT db_id, line_no, nullif(regexp_replace(text, '^ +', ''), '') AS text
FROM (SELECT DISTINCT * FROM alert_lines) WHERE length(text) <= 2000
"""

LOG_TIMESTAMP_FILL_SQL = """
WITH l AS (SELECT db_id, line_no, nullif(regexp_replace(text, '^ +', ''), '') AS text
           FROM (SELECT DISTINCT * FROM alert_lines) WHERE length(text) <= 2000),
s AS (SELECT *, {stamp} AS stamp FROM l),
f AS (SELECT db_id, line_no, text, stamp,
             max(CASE WHEN stamp IS NOT NULL THEN line_no END)
               OVER (PARTITION BY db_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stamp_line
      FROM s)
SELECT f.db_id, f.line_no, CAST(t.stamp AS TIMESTAMP) AS ts, f.text
FROM f JOIN s t ON t.db_id = f.db_id AND t.line_no = f.stamp_line
WHERE f.stamp IS NULL AND f.text IS NOT NULL
""".replace("{stamp}", _STAMP_SQL)

LOG_DAILY_DIGEST_SQL = """
WITH m AS ({fill}),
d AS (SELECT DISTINCT db_id, snap_date FROM db_instances),
st AS (SELECT db_id, coalesce((SELECT max(snap_date) FROM d x WHERE x.db_id = d.db_id AND x.snap_date < max(d.snap_date)),
                              make_date(year(max(d.snap_date)), 1, 1)) AS start_day
       FROM d GROUP BY db_id)
SELECT m.db_id, CAST(m.ts AS DATE) AS day, m.text, min(m.ts) AS first_ts, count(*) AS n
FROM m JOIN st ON st.db_id = m.db_id AND m.ts >= CAST(st.start_day AS TIMESTAMP)
GROUP BY ALL
""".replace("{fill}", LOG_TIMESTAMP_FILL_SQL)

LOG_INCIDENTS_SQL = """
SELECT * FROM ({digest})
WHERE contains(text, 'ORA-') OR contains(text, 'TNS-') OR contains(lower(text), 'checkpoint not complete')
   OR contains(lower(text), 'create') OR contains(lower(text), 'drop') OR contains(lower(text), 'alter')
   OR starts_with(lower(text), 'shutting down') OR starts_with(lower(text), 'instance terminated')
""".replace("{digest}", LOG_DAILY_DIGEST_SQL)
