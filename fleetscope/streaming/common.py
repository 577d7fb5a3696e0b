"""Shared pieces of the streaming jobs: file sources and run-to-completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.files import is_file
from fleetscope.sources.schemas import SCHEMAS
from fleetscope.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, entity: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a landed entity: a folder of Parquet files, or one file.

    New files landing in the folder become new micro-batches; the stream's
    checkpoint records which files were processed, so a restart resumes.
    """
    path = table_path(root, entity)
    reader = spark.readStream.schema(SCHEMAS[entity])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def run_available(query_builder, checkpoint: str):
    """Start a query on everything available now, wait for it and return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
