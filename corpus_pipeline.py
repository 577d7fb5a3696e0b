"""From raw documents to token ids, in five stages over a table of documents.

Each stage takes all that the one before kept, and its result is written as
Parquet in the cluster's shared folder before the next one reads it, so a run
survives lost executors.  ``run`` applies them to ``<root>/documents.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import phrase_index, quality_rules, repeated_passages, simhash_groups, word_table_bpe
from fleetscope.llm.queries import tokenizer_file
from fleetscope.llm.texts import SPACE_CHARS, staged, table


def with_words_cut(docs: DataFrame, cut: Callable[[DataFrame], DataFrame], changed: Column) -> DataFrame:
    """``docs`` after ``cut`` took words from texts; those of which nothing is left go, and n_chars is counted anew.

    ``changed`` tells from what ``cut`` adds whether a text lost words.  Other
    columns pass under names that no operator uses, so they may have any name
    and type.
    """
    plain = {c: c if c in ("doc_id", "text") else f"passed_{i}" for i, c in enumerate(docs.columns)}
    done = cut(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in plain.items()]))
    left = done.where(~changed | (F.btrim("text", F.lit(SPACE_CHARS)) != ""))
    left = left.select(*[F.col(name).alias(c) for c, name in plain.items()])
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash_groups.keep_one_per_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return with_words_cut(docs, repeated_passages.remove_repeats, F.col("removed.n_removed") > 0)


def benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    benchmark = table(spark, root, "benchmark")
    return with_words_cut(docs, lambda texts: phrase_index.find_passages(texts, benchmark, keep_text=True),
                          F.size("hits.spans") > 0)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return word_table_bpe.encode_decode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_text),
    ("benchmark passages", benchmark_text),
    ("token ids", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; the result of the last one."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
