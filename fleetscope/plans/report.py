"""Report documents: the findings of each audit as numbered HTML pages.

An audit may have a handful of findings or millions, and no task or row
should hold them all.  The lines of all reports are therefore sorted across
the cluster and written; each piece of that sorted table knows from a small
table of sums how many bytes of its audit stand before it, and so on which
page each of its lines belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.common import K
from fleetscope.operators.findings import FINDING_COLUMNS, SECTIONS
from fleetscope.session import work_dir

#: Bytes of table lines on one page; a single line is far shorter.
PAGE_BYTES = 1 << 20
#: What the lines of a report are ordered by.
ORDER = ["place", "check", "subject", "value", "severity"]


def escaped(text: Column) -> Column:
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def decimal_comma(text: Column) -> Column:
    return F.regexp_replace(text, r"^(-?\d+)\.(\d+)$", "$1,$2")


def report_lines(findings: DataFrame) -> DataFrame:
    """Each finding as a table line, sorted by audit and report order, with the ``piece`` it was written in."""
    shown = findings.withColumns({
        "place": F.array_position(F.array(*map(F.lit, SECTIONS)), F.col("section")),
        **{c: F.coalesce(c, F.lit("")) for c in ("subject", "value", "severity")}})
    # Sorted before the lines are made, as that takes two passes.
    dealt = shown.select(*FINDING_COLUMNS, "place").repartitionByRange(*K, *ORDER)
    cells = [escaped(F.col("section")), escaped(F.col("check")), escaped(F.col("subject")),
             escaped(decimal_comma(F.col("value"))), F.col("severity")]
    line = F.concat(F.lit('<tr class="'), F.lower("severity"), F.lit('"><td>'),
                    F.concat_ws("</td><td>", *cells), F.lit("</td></tr>"))
    lines = dealt.select(*K, *ORDER, line.alias("line"), F.spark_partition_id().alias("piece"))
    # Written, so that every later step sees the same pieces.
    path = f"{work_dir(findings.sparkSession, 'report')}/lines"
    lines.write.parquet(path)
    return findings.sparkSession.read.schema(lines.schema).parquet(path)


def paged(lines: DataFrame, page_bytes: int) -> DataFrame:
    """``lines`` with their ``page``, from 1."""
    size = F.octet_length("line")
    pieces = lines.groupBy(*K, "piece").agg(F.sum(size).alias("bytes"))
    earlier = Window.partitionBy(*K).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(*K, "piece", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    above = Window.partitionBy(*K, "piece").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("above", F.coalesce(F.sum(size).over(above), F.lit(0))).join(starts, [*K, "piece"])
    return placed.withColumn("page", (F.floor((F.col("start") + F.col("above")) / page_bytes) + 1).cast("int"))


def report_documents(findings: DataFrame, instances: DataFrame, prefix: str = "audit",
                     page_bytes: int = PAGE_BYTES) -> DataFrame:
    """The report of each audit as HTML pages, sections in audit order.

    The first page is named prefix_db_host_ddMMyy, later ones have their
    number added.  Every value is escaped and numbers use a decimal comma.
    """
    names = instances.groupBy(*K).agg(F.max("db_name").alias("db_name"), F.max("host").alias("host"))
    pages = paged(report_lines(findings), page_bytes).groupBy(*K, "page").agg(
        F.array_sort(F.collect_list(F.struct(*ORDER, "line"))).alias("lines")).join(names, K, "left")
    later = F.col("page") > 1
    name = F.concat_ws("_", F.lit(prefix), F.col("db_name"), F.lower(F.col("host")), F.date_format("snap_date", "ddMMyy"),
                       F.when(later, F.col("page")))
    title = escaped(F.concat_ws(" ", F.lit("Audit"), F.col("db_name"), F.col("host"), F.date_format("snap_date", "yyyy-MM-dd"),
                                F.when(later, F.concat(F.lit("page "), F.col("page")))))
    html = F.concat(F.lit('<html><head><meta charset="utf-8"><title>'), title, F.lit("</title></head><body><h1>"), title,
                    F.lit("</h1><table><tr><th>section</th><th>check</th><th>subject</th><th>value</th><th>severity</th></tr>"),
                    F.array_join("lines.line", ""), F.lit("</table></body></html>"))
    return pages.select(*K, "page", name.alias("name"), F.size("lines").alias("findings"), html.alias("html"))
