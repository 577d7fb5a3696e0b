"""What the text operators share: word limits, slices of Arrow batches, staged tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import work_dir

#: ASCII white space, which parts words: in Spark's regular expressions and as plain characters.
SPACE_PATTERN = "[\\x20\\x09-\\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
#: Stands for a missing id wherever ids are ordered, so that such rows come first.
NO_ID = -(2**63)


def slices(batches: Iterable[pa.RecordBatch], limit: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage (a lost executor costs one task, not the whole
    chain) and gives the planner the table's measured size.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``docs`` as (doc, crc, text): a never-null id, a checksum that tells rows of one id apart, UTF-8 bytes.

    ``more`` names columns to keep beside them.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.crc32(text).alias("crc"), text.alias("text"), *more)


def plain_id(column: str = "doc"):
    """The id as it was before ``keyed``."""
    return F.when(F.col(column) != F.lit(NO_ID), F.col(column))
