"""The corpus operators applied to the tables of a landing folder, with production parameters.

Each function takes (spark, root) and returns one row per document or page of
``<root>/documents.parquet`` or ``<root>/pages.parquet``.  Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (byte_cnn, collocations, compression_language, histogram_shards,
                            phrase_index, piece_counts, quality_rules, repeated_passages, simhash_groups,
                            site_style_tree, token_files, word_table_bpe)
from fleetscope.llm.texts import table
from fleetscope.session import work_dir

MAX_TOKENS = 4096
SHARDS = 40
#: One labelled document in so many is held out of the quality classifier's training, and of the language dictionaries.
FOLDS = 5
LANGUAGE_FOLDS = 3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and divergence measures of every document, and whether the rules keep it."""
    return quality_rules.quality_verdicts(table(spark, root, "documents")).drop("crc")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = site_style_tree.main_text(table(spark, root, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def word_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    done = word_table_bpe.encode_decode(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return done.select("doc_id", "n_tokens", text_digest(F.col("ids")).alias("ids_sha256"),
                       text_digest(F.col("decoded")).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    done = repeated_passages.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    kept = repeated_passages.normal_spaces("text")
    return done.select("doc_id", "removed.n_words", "removed.n_removed", text_digest(kept).alias("kept_sha256"))


def token_file_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where every document stands in the corpus's token files, with a checksum of the ids read back."""
    path = f"{work_dir(spark, 'tokens')}/files"
    token_files.write_tokens(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    ids = F.col("ids")
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32(ids).alias("ids_crc32"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    counts = piece_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and which items they come from."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    hits = phrase_index.find_passages(docs, table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda a, s: a + s["stop"] - s["start"])
    return hits.select("doc_id", F.col("hits.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("hits.items").cast("long").alias("n_items"),
                       text_digest(F.array_join("hits.items", ",")).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash_groups.near_duplicate_groups(table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fold(folds: int) -> Column:
    """Which of ``folds`` equal parts a document's id falls in."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a classifier that never saw the held-out ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")

    texts, marks = byte_cnn.training_sample(docs, labels.where(fold(FOLDS) != 0), "quality")
    scores = byte_cnn.scored(docs, byte_cnn.train(texts, marks))
    return scores.select("doc_id", (fold(FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def stored_bytes() -> Column:
    """Bytes that a document takes in a shard: its text and 16 for the rest."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, whole, with its shard and slot; shards have near-equal bytes."""
    return histogram_shards.histogram_shards(table(spark, root, "documents"), SHARDS, size=stored_bytes())


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of the text that arrived there."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharded_documents(spark, root).select(
        F.col("doc_id").cast("long"), stored_bytes().alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by dictionaries that hold none of the held-out ones."""
    docs = table(spark, root, "documents")
    held_out = fold(LANGUAGE_FOLDS) == 1
    found = compression_language.predict(docs, compression_language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, root, "documents"))
