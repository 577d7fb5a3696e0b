"""File checks through Hadoop's file systems, so that a path means the same here as in Spark's readers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return fs.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isFile()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, oldest first; none where the folder is missing."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return []
    found = sorted(fs.listStatus(where), key=lambda s: (s.getModificationTime(), s.getPath().getName()))
    return [s.getPath().getName() for s in found]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, where = _located(spark, path)
    fs.create(where, True).close()


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, where = _located(spark, path)
    fs.delete(where, True)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All data files at or below a path, in order; none where it is missing."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return []
    found, files = fs.listFiles(where, True), []
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files.append(file.getPath().toString())
    return sorted(files)


def parquet_columns(spark: SparkSession, path: str) -> str:
    """Names and types of a Parquet file's columns, as its footer states them."""
    _, where = _located(spark, path)
    footer = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark.sparkContext._jsc.hadoopConfiguration(), where)
    return footer.getFileMetaData().getSchema().toString().partition("\n")[2]
