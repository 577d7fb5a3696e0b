"""Validated loads of landed exports.

Exports arrive as Parquet or as text (CSV), sometimes with empty strings
where a value is missing, flags as 'TRUE' / 'y' / '1' text and numbers as
text.  A fleet of mixed releases also sends files that differ in their
columns and types.  ``telemetry_load`` groups an entity's files by what they
hold, reads each group as it is, turns empty strings into NULL, casts each
column with ``try_cast`` and splits the rows into those that fit the declared
schema and those that do not.  Nothing is collected: both outputs are
DataFrames to write or count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

from fleetscope.sources.files import data_files, is_file, parquet_columns
from fleetscope.sources.schemas import REQUIRED, SCHEMAS
from fleetscope.sources.tables import table_path

TRUE_TEXT = ("TRUE", "T", "Y", "YES", "1")
FALSE_TEXT = ("FALSE", "F", "N", "NO", "0")
#: Files whose columns are looked up at the same time.
LOOK_UPS = 32


def _as_flag(col: Column) -> Column:
    text = F.upper(F.trim(col.cast("string")))
    return (F.when(text.isin(*TRUE_TEXT), F.lit(True))
            .when(text.isin(*FALSE_TEXT), F.lit(False)))


def _as_type(col: Column, found: DataType, wanted: DataType) -> Column:
    """``col`` as the declared type, NULL where it can't be."""
    if isinstance(wanted, BooleanType):
        return _as_flag(col)
    days = (DateType, TimestampType, TimestampNTZType)
    if isinstance(wanted, days) and not isinstance(found, (*days, StringType)):
        col = col.cast("string")  # a number is no day, but may be text that is one
    return col.try_cast(wanted)


def checked(raw: DataFrame, entity: str) -> DataFrame:
    """The rows of ``raw`` in the entity's schema, with the ``reason`` why a row does not fit, or NULL.

    Columns are matched by name, whatever their case; missing ones are NULL
    and unknown ones left out.
    """
    names = {c.lower(): c for c in raw.columns}
    cols, bad = [], []
    for field in SCHEMAS[entity].fields:
        name = names.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.nullif(F.col(f"`{name}`").cast("string"), F.lit(""))
        if not isinstance(field.dataType, StringType):
            src = F.when(F.trim(F.col(f"`{name}`").cast("string")) != "", F.col(f"`{name}`"))
            cast = _as_type(src, raw.schema[name].dataType, field.dataType)
            bad.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"bad {field.name}")))
            src = cast
        cols.append(src.alias(field.name))
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED[entity]]
    typed = raw.select(*cols, F.nullif(F.concat_ws("; ", *bad), F.lit("")).alias("_bad"))
    return typed.withColumn("reason", F.nullif(F.concat_ws("; ", "_bad", *missing), F.lit(""))).drop("_bad")


def conform(raw: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Cast ``raw`` to the entity's schema; return (rows that fit, rejected rows with a reason)."""
    return _split(checked(raw, entity))


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("reason").isNull()).drop("reason"), rows.filter(F.col("reason").isNotNull())


def alike_files(spark: SparkSession, path: str, fmt: str) -> list[list[str]]:
    """The files of an export, grouped by their columns and types (Parquet) or by their header line (text)."""
    def shape(file: str) -> str:
        if fmt == "parquet":
            return parquet_columns(spark, file)
        header = spark.read.text(file).first()
        return header.value if header else ""

    groups: dict[str, list[str]] = {}
    files = data_files(spark, path)
    with ThreadPoolExecutor(LOOK_UPS) as pool:
        for file, found in zip(files, pool.map(shape, files)):
            groups.setdefault(found, []).append(file)
    return list(groups.values())


def _read_groups(spark: SparkSession, path: str, fmt: str, options: dict | None) -> Iterator[DataFrame]:
    for files in alike_files(spark, path, fmt):
        reader = spark.read.format(fmt).options(**({"header": True} if fmt == "csv" else {}) | (options or {}))
        if not is_file(spark, path):
            reader = reader.option("basePath", path)  # keeps columns that are folder names
        yield reader.load(files)


def checked_export(spark: SparkSession, path: str, entity: str, fmt: str = "parquet",
                   options: dict | None = None) -> tuple[DataFrame, int]:
    """All rows of an export (see ``checked``), and in how many shapes its files came: none if it is absent."""
    parts = [checked(raw, entity) for raw in _read_groups(spark, path, fmt, options)]
    if not parts:
        return spark.createDataFrame([], StructType([*SCHEMAS[entity].fields, StructField("reason", StringType())])), 0
    return reduce(DataFrame.unionAll, parts), len(parts)


def telemetry_load(spark: SparkSession, root: str, entity: str, fmt: str = "parquet",
                   options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Read one landed entity (Parquet below ``root``, or text with a header at ``root``) and conform it.

    An export that is absent gives two empty tables.
    """
    path = table_path(root, entity) if fmt == "parquet" else root
    return _split(checked_export(spark, path, entity, fmt, options)[0])


def load_summary(spark: SparkSession, root: str, entities=None) -> DataFrame:
    """Per landed entity, its status, the shapes its files came in, rows kept and rejected, and the commonest reason.

    The status is 'absent', 'loaded', or 'reconciled' where files differed.
    """
    parts = []
    for entity in entities or SCHEMAS:
        rows, shapes = checked_export(spark, table_path(root, entity), entity)
        status = "absent" if not shapes else "loaded" if shapes == 1 else "reconciled"
        parts.append(rows.agg(
            F.lit(entity).alias("entity"), F.lit(status).alias("status"), F.lit(shapes).alias("shapes"),
            F.count_if(F.col("reason").isNull()).alias("kept"), F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.mode("reason").alias("top_reason")))
    return reduce(DataFrame.unionAll, parts)


def land_exports(spark: SparkSession, root: str, out: str, entities=None) -> DataFrame:
    """Write the conformed tables of a landing folder to ``out``, for audits to read, and rejected rows beside them.

    Returns the load summary.  Absent exports are not written; audits read
    them as empty tables.
    """
    for entity in entities or SCHEMAS:
        rows, shapes = checked_export(spark, table_path(root, entity), entity)
        if shapes:
            good, rejected = _split(rows)
            good.write.mode("overwrite").parquet(table_path(out, entity))
            rejected.write.mode("overwrite").parquet(table_path(os.path.join(out, "rejected"), entity))
    return load_summary(spark, root, entities)
