"""Readers for landed telemetry.

``Fleet`` binds a session to one landing folder that holds one Parquet
dataset per entity (``<root>/<entity>.parquet``, a file or a partitioned
folder).  Every reader is lazy: it only declares a scan, and Catalyst later
prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.files import exists
from fleetscope.sources.schemas import SCHEMAS


def table_path(root: str, entity: str) -> str:
    return os.path.join(root, f"{entity}.parquet")


def read_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Scan one landed entity with its declared schema.

    Releases differ in the views they have, so an entity that no database
    exported is an empty table.  Only the list of audited instances must exist.
    """
    path = table_path(root, entity)
    if entity != "db_instances" and not exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[entity])
    return spark.read.schema(SCHEMAS[entity]).parquet(path)


class Fleet:
    """The landed tables of one fleet export, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, entity: str) -> DataFrame:
        return read_table(self.spark, self.root, entity)

    @cached_property
    def instances(self) -> DataFrame:
        return self.table("db_instances")

    @cached_property
    def parameters(self) -> DataFrame:
        return self.table("db_parameters")

    @cached_property
    def tablespaces(self) -> DataFrame:
        return self.table("db_tablespaces")

    @cached_property
    def datafiles(self) -> DataFrame:
        return self.table("db_datafiles")

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("db_segments")

    @cached_property
    def redo_switches(self) -> DataFrame:
        return self.table("redo_switches")

    @cached_property
    def alert_lines(self) -> DataFrame:
        return self.table("alert_lines")

    @cached_property
    def sql_areas(self) -> DataFrame:
        return self.table("sql_areas")

    @cached_property
    def perf_counters(self) -> DataFrame:
        return self.table("perf_counters")

    @cached_property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")

    @cached_property
    def feature_usage(self) -> DataFrame:
        return self.table("feature_usage")

    @cached_property
    def schema_objects(self) -> DataFrame:
        return self.table("schema_objects")

    @cached_property
    def redo_members(self) -> DataFrame:
        return self.table("redo_members")

    @cached_property
    def audit_readings(self) -> DataFrame:
        return self.table("audit_readings")

    @cached_property
    def code_lines(self) -> DataFrame:
        return self.table("code_lines")

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("registry")
