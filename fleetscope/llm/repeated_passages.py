"""Passages that repeat across a corpus, found by doubling a window's length.

Windows are compared at half the wanted length first.  Of those, only anchors
are looked up: in every full window the half window with the smallest hash.
Two equal full windows have equal anchors, so a full window whose anchor
occurs nowhere else repeats nowhere.  Where an anchor does repeat, its windows
are extended to twice the length and compared again; each hash at the longer
length is made of two at the shorter.  Longer windows take more levels, each
over what the one before left.

Every task first settles what repeats within its own slice of the corpus and
sends one row for each different window on, so a passage that a large part of
the corpus shares is a few rows in the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.phrase_index import cut_words, merged
from fleetscope.llm.texts import SPACE_CHARS, SPACE_PATTERN, keyed, plain_id, slices

SLICE_BYTES = 4 << 20
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
FOUND = "hash long, doc long, at long, n int, sure boolean"
#: The low half of a packed pair of numbers.
LOW = 2**31 - 1


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two in a row; all steps are modulo 2**64."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ahead(x: np.ndarray, by: int) -> np.ndarray:
    """``x`` from ``by`` places on, with as many rows as before."""
    return np.concatenate([x[by:], np.zeros(min(by, len(x)), x.dtype)])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """At each word, the hash of ``length`` words from there on, made of two halves."""
    if length == 1:
        return words
    half = length // 2
    part = window_hashes(words, half)
    out = mixed(part, ahead(part, half))
    return mixed(out, ahead(words, length - 1)) if length % 2 else out


def sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """At each place, the least or greatest of ``width`` values from there on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = pick(x, ahead(x, step)), done + step
    return x


def levels(window: int, first: int) -> list[int]:
    """Window lengths from about ``first`` up to ``window``, each twice the one before."""
    out = [window]
    while out[0] >= 2 * first:
        out.insert(0, out[0] // 2)
    return out


def windows_of(part: pa.RecordBatch, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a slice to compare at this length: hash, row and word number.

    ``near`` of a row, where it has one, holds the word numbers of repeated
    anchors of the level before; only windows that hold one are compared.
    """
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    hashes: list[int] = []
    counts = []
    for text in part.column("text").to_pylist():
        words = text.split()
        counts.append(len(words))
        hashes += map(digest, words)
    counts = np.array(counts, np.int64)
    ends = np.cumsum(counts)
    starts = ends - counts
    row = np.repeat(np.arange(len(counts)), counts)
    word = np.arange(len(row)) - starts[row]
    whole = word + window <= counts[row]
    if "near" in part.schema.names:
        near = part.column("near")
        lists = near.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.diff(near.offsets.to_numpy()) if len(near) else np.zeros(0, np.int64)
        anchors = np.zeros(len(row) + 1, np.int8)
        anchors[np.repeat(starts, sizes) + lists] = 1
        # The half length that the anchors had decides how far back a window may start.
        whole &= sliding(anchors[:-1], window - length_before(length) + 1, np.maximum) == 1
    x = window_hashes(np.array(hashes, np.uint64), length)
    if length < window:
        least = np.where(whole, sliding(x, window - length + 1, np.minimum), np.uint64(0))
        back = sliding(least[::-1], window - length + 1, np.maximum)[::-1]
        chosen = (back == x) & (word + length <= counts[row])
    else:
        chosen = whole
    at = np.flatnonzero(chosen)
    return x[at].view(np.int64), row[at], word[at]


def length_before(length: int) -> int:
    return length // 2


def repeats(docs: DataFrame, length: int, window: int) -> DataFrame:
    """Runs (doc, at, n) of windows that repeat; at the full length, only those that also start earlier.

    ``at`` packs a text's checksum and the word number, so it orders the
    windows of a document.
    """
    last = length == window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            hashes, row, word = windows_of(part, length, window)
            doc = part.column("doc").to_numpy(zero_copy_only=False)[row]
            at = (part.column("crc").to_numpy(zero_copy_only=False)[row] << 31) | word
            order = np.lexsort((at, doc, hashes))
            # Rows with the same id and text are one document: a window counts once, however often it was landed.
            copy = np.zeros(len(order), bool)
            copy[1:] = (np.diff(hashes[order]) == 0) & (np.diff(doc[order]) == 0) & (np.diff(at[order]) == 0)
            order = order[~copy]
            new = np.ones(len(order), bool)
            new[1:] = np.diff(hashes[order]) != 0
            counts = np.diff(np.append(np.flatnonzero(new), len(order)))
            lead = order[new]
            # What a slice shows to repeat needs no further look; it goes on as runs of windows.
            sure = np.sort(order[~new] if last else order[np.repeat(counts > 1, counts)])
            same = np.ones(len(sure), bool)
            same[1:] = (np.diff(sure) != 1) | (np.diff(at[sure]) != 1) | (np.diff(doc[sure]) != 0)
            runs = np.diff(np.append(np.flatnonzero(same), len(sure)))
            sure = sure[same]
            lead_order = np.argsort(lead)
            lead, counts = lead[lead_order], counts[lead_order]
            both = np.concatenate([lead, sure])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([hashes[lead], at[sure] ^ doc[sure]])), pa.array(doc[both]), pa.array(at[both]),
                pa.array(np.concatenate([np.minimum(counts, 2), runs]).astype(np.int32)),
                pa.array(np.arange(len(both)) >= len(lead)),
            ], names=["hash", "doc", "at", "n", "sure"])

    found = docs.mapInArrow(run, FOUND)
    same = Window.partitionBy("hash", "sure")
    if last:
        place = F.struct("doc", "at")
        kept = found.withColumn("first", F.min(place).over(same)).where(F.col("sure") | (F.col("first") < place))
        return kept.select("doc", "at", F.when(F.col("sure"), F.col("n")).otherwise(1).alias("n"))
    kept = found.withColumn("seen", F.sum("n").over(same)).where(F.col("sure") | (F.col("seen") > F.col("n")))
    return kept.select("doc", "at", F.when(F.col("sure"), F.col("n")).otherwise(1).alias("n"))


def by_text(runs: DataFrame) -> DataFrame:
    """Runs gathered per text: (doc, crc, runs), each run packed as first word << 31 | number of windows."""
    run = F.shiftleft(F.col("at").bitwiseAND(F.lit(LOW)), 31).bitwiseOR(F.col("n").cast("long"))
    return runs.groupBy("doc", F.shiftright("at", 31).alias("crc")).agg(F.collect_list(run).alias("runs"))


def remove_repeats(docs: DataFrame, window: int = 20, first: int = 10) -> DataFrame:
    """Per row of ``docs``: its columns, ``text`` without repeated passages, and a struct ``removed``.

    A word goes if it lies in a window of ``window`` words that also starts
    earlier in the corpus: in a document with a smaller doc_id, or earlier in
    the same one.  Windows are judged on the texts as they come.  Words are
    parted by ASCII white space and compared as they are.  What stands
    between removed words goes with them.  ``removed`` has n_words (before)
    and n_removed.  Null texts have no words and become empty.  A null doc_id
    comes before all others.  Rows with the same id and text count as one
    document, and each gets its result.  Columns of ``docs`` named
    ``removed``, ``doc``, ``crc`` or ``runs`` are replaced or dropped.
    """
    docs = docs.drop("removed", "doc", "crc", "runs")
    texts = keyed(docs)
    runs = None
    for length in levels(window, first):
        source = texts
        if runs is not None:
            near = F.flatten(F.transform("runs", lambda r: F.sequence(
                F.shiftright(r, 31), F.shiftright(r, 31) + r.bitwiseAND(F.lit(LOW)) - 1)))
            source = texts.join(by_text(runs), ["doc", "crc"]).select("doc", "crc", "text", near.alias("near"))
        runs = repeats(source, length, window)

    # With no columns but these two, the texts are dealt out by document once, for all joins.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    marked = keyed(docs, *others).join(by_text(runs), ["doc", "crc"], "left").drop("crc")
    marked = marked.withColumn("removed", F.lit(None).cast("struct<n_words:long,n_removed:long>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            texts, removed = [], []
            for text, found in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                spans = merged([(r >> 31, (r >> 31) + (r & LOW) - 1 + window) for r in found or []])
                removed.append((len(text.split()), sum(b - a for a, b in spans)))
                texts.append(cut_words(text, spans, WORD) if spans else text)
            names = part.schema.names
            part = part.set_column(names.index("text"), part.schema.field("text"), pa.array(texts, pa.binary()))
            field = part.schema.field("removed")
            values = [dict(zip(("n_words", "n_removed"), x)) for x in removed]
            yield part.set_column(names.index("removed"), field, pa.array(values, field.type))

    done = marked.mapInArrow(cut, marked.schema)
    return done.select(plain_id().alias("doc_id"), F.col("text").cast("string").alias("text"), *others, "removed").select(
        *docs.columns, "removed")


def normal_spaces(text: str):
    """A text's words joined by one space."""
    return F.regexp_replace(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE_CHARS)), SPACE_PATTERN, " ")
