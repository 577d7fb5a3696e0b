"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most k bits differ in at most k of
their eight bytes, so they agree in at least 8 - k (position, byte) entries.
The inverted index is keyed by small sets of such entries, chosen so that any
two fingerprints with enough entries in common meet under at least one key.
Pairs that meet are tallied: those with fewer common bytes than guaranteed
are dropped, the rest are verified by their bit distance.  Equal fingerprints
are indexed once, so copies never multiply pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.llm.texts import slices, staged

SLICE_BYTES = 2 << 20
#: Entries in a key of the index; three bytes keep the lists short at billions of fingerprints.
KEY_ENTRIES = 3


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text: see ``fingerprints``."""
    import xxhash

    words = (text or b"").lower().split()
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64, len(grams))
    return int(majority(hashes, np.array([0]), np.array([len(grams)]))[0]) if grams else 0


def majority(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits set in more than half of them."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id and fingerprint (long).

    A-Z are lower-cased, words are parted by ASCII white space, and every
    ``shingle`` words in a row (a shorter text: all its words) give one XXH64
    with seed 42.  A bit of the fingerprint is set if more than half of the
    hashes have it.  Null and blank texts have the fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        digest = xxhash.xxh64_intdigest
        for part in slices(batches, SLICE_BYTES):
            hashes: list[int] = []
            counts = np.zeros(part.num_rows, np.int64)
            for row, text in enumerate(part.column("text").to_pylist()):
                words = (text or b"").lower().split()
                if words:
                    before = len(hashes)
                    rest = [words[i:] for i in range(min(shingle, len(words)))]
                    hashes += [digest(b" ".join(gram), 42) for gram in zip(*rest)]
                    counts[row] = len(hashes) - before
            out = np.zeros(part.num_rows, np.uint64)
            full = np.flatnonzero(counts)
            if len(full):
                starts = np.cumsum(counts[full]) - counts[full]
                out[full] = majority(np.array(hashes, np.uint64), starts, counts[full])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(out.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def key_positions(common: int, entries: int = KEY_ENTRIES) -> list[tuple[int, ...]]:
    """Byte positions for the keys: any ``common`` of the eight positions hold all positions of some key."""
    entries = min(entries, common)
    open_sets = [set(c) for c in combinations(range(8), common)]
    keys = []
    while open_sets:
        best = max(combinations(range(8), entries), key=lambda k: sum(s.issuperset(k) for s in open_sets))
        keys.append(best)
        open_sets = [s for s in open_sets if not s.issuperset(best)]
    return keys


def linked(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has each ``fingerprint`` once.  Every pair comes once.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("at most 7 differing bits leave a byte in common")
    keys = key_positions(8 - max_bits)
    masks = [sum(0xFF << 8 * p for p in key) for key in keys]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]

    fp = F.col("fingerprint")
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("key"), fp.bitwiseAND(F.lit(m)).alias("bytes"))
                                  for i, m in enumerate(signed)]))
    index = distinct.select(fp, entries.alias("e")).select(fp, "e.key", "e.bytes")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    tally = sum((F.when(differ.bitwiseAND(F.lit(0xFF << 8 * p if p < 7 else -(1 << 56))) == 0, 1).otherwise(0)
                 for p in range(8)), F.lit(0))
    # A pair counts under the first key it shares, so it comes once.
    first = F.lit(len(keys))
    for i in reversed(range(len(keys))):
        first = F.when(differ.bitwiseAND(F.lit(signed[i])) == 0, i).otherwise(first)
    meets = ((F.col("a.key") == F.col("b.key")) & (F.col("a.bytes") == F.col("b.bytes"))
             & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (tally >= 8 - max_bits)
             & (F.bit_count(differ) <= max_bits) & (first == F.col("a.key")))
    return a.join(b, meets).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that can be reached over
    links, the row's own included.  Blank texts share the fingerprint 0 and
    are linked like any other.  Repeated rows stay; a null doc_id never names
    a component, so a component of such rows alone has a null component_id.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(linked(distinct.select("fingerprint"), max_bits))
    member = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    member = staged(member, "members")
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs``, of each group of near duplicates only the document with the smallest id.

    Rows that share an id count as one document.  Rows without an id stay
    where no row with one is in their group.
    """
    first = near_duplicate_groups(docs, shingle, max_bits).select("component_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["component_id"]), "left_semi")
