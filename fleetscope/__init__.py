"""fleetscope: fleet-wide database health audits on Spark.

Landed catalog snapshots, performance counters, redo history, scheduler logs and
server logs of many databases go in; typed, graded DataFrames come out.  Every
analysis is keyed by the audit ``(db_id, snap_date)`` (or ``db_id`` for event
tables), so one Spark job covers the whole fleet and every audit day at once.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
