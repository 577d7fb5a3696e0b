"""Phrase collocations from count streams kept in prefix and suffix order.

Phrases are counted length by length.  A frequent phrase has only frequent
parts, so an occurrence is counted only if its parts pass a filter of fixed
size built from the length before; what passes by mistake costs a row and
changes no count.  Each length's counts then meet those of the next shorter
one twice, sorted by prefix and sorted by suffix: both merge joins walk two
sorted streams in step and bring the counts of all left and right parts, and
whether a longer phrase makes a shorter one redundant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.texts import slices, staged

SLICE_BYTES = 8 << 20
#: Bits of the filter of frequent phrases: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
UNKNOWN = "und"
#: The best phrases of a language are chosen in so many parts first.
RANKED_APART = 256
#: A-Z become a-z, tabs become spaces, and what ends a piece becomes a line end.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
COUNTS = "lang string, phrase string, f long"


def words_of(texts: list[bytes]) -> pa.DictionaryArray:
    """All words of some texts in order, as ``word + space``; a line end stands between pieces."""
    data = b"\n".join(texts).translate(CHARACTERS).replace(b"\n", b" \n ") + b" "
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    data = data.lstrip(b" ")
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    offsets = np.concatenate(([0], ends)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
                                 ).dictionary_encode()


def word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    import xxhash

    seed = crc32(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their first, second and further words."""
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = (total ^ word) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase of (lang, phrase)."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [phrase_hashes([word_hashes([w.encode()], lang) for w in phrase.split(" ")])
                      for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
            at = (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)) % np.uint64(FILTER_BITS)
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))],
                                             names=["slot", "bits"])

    found = (phrases.select("lang", "phrase").mapInArrow(bits, "slot long, bits long")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return filled.view(np.uint64)


def occurrences(texts: list[bytes], lang: str, lengths: tuple[int, ...], known: np.ndarray | None,
                part: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct phrases of ``lengths`` in some texts with their counts, if all their parts of ``part`` words are known."""
    words = words_of(texts)
    index, distinct = words.indices.to_numpy(), pc.binary_slice(words.dictionary, 0, -1)
    plain = distinct.to_pylist()
    whole = np.fromiter((w != b"\n" for w in plain), bool, len(plain))[index]
    hashes = word_hashes(plain, lang)[index] if known is not None else None

    def runs(mask: np.ndarray, n: int) -> np.ndarray:
        """Where ``n`` true values begin."""
        size = max(len(mask) - n + 1, 0)
        return np.logical_and.reduce([mask[i:i + size] for i in range(n)])

    passed = runs(whole, part)
    if known is not None:
        at = phrase_hashes([hashes[i:i + len(passed)] for i in range(part)]) % np.uint64(FILTER_BITS)
        passed &= (known[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    for n in lengths:
        starts = np.flatnonzero(runs(passed, n - part + 1))
        code = index[starts].astype(np.int64)
        for i in range(1, n):
            code = code * len(plain) + index[starts + i]
            if i < n - 1:
                code = np.unique(code, return_inverse=True)[1]
        _, first, count = np.unique(code, return_index=True, return_counts=True)
        columns = [distinct.take(pa.array(index[starts[first] + i])) for i in range(n)]
        yield pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())), count


def phrase_counts(docs: DataFrame, lengths: tuple[int, ...], known: np.ndarray | None = None, part: int = 1) -> DataFrame:
    """How often each phrase of ``lengths`` words occurs per language, among those whose parts are known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, SLICE_BYTES):
            langs = rows.column("lang")
            for lang in langs.unique().to_pylist():
                texts = rows.column("text").filter(pc.equal(langs, lang)).to_pylist()
                for phrases, f in occurrences(texts, lang, lengths, known, part):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(f)), phrases.cast(pa.binary()).cast(pa.string()), pa.array(f, pa.int64())],
                        names=["lang", "phrase", "f"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def with_parts(longer: DataFrame, shorter: DataFrame, n: int) -> DataFrame:
    """Counts of the parts on either side of each cut of phrases of ``n`` words, from those one word shorter.

    One merge join finds each phrase's beginning, in prefix order, and one its
    ending, in suffix order.
    """
    def named(side: str, counts: str) -> DataFrame:
        return shorter.select("lang", F.col("phrase").alias(side), F.col("f").alias(f"f_{side}"),
                              F.col(counts).alias(f"{side}_{counts}")).hint("merge")

    phrases = longer.select("lang", "phrase", "f", F.substring_index("phrase", " ", n - 1).alias("start"),
                            F.substring_index("phrase", " ", 1 - n).alias("end"))
    both = phrases.join(named("start", "lefts"), ["lang", "start"]).join(named("end", "rights"), ["lang", "end"])
    return both.select("lang", "phrase", "f", "start", "end", "f_start", "f_end",
                       F.concat("start_lefts", F.array("f_start")).alias("lefts"),
                       F.concat(F.array("f_end"), "end_rights").alias("rights"))


#: The lowest score over the cuts of a phrase, in whole numbers that 64 bits need not hold.
LOWEST_CUT = """array_min(transform(sequence(1, size(lefts)), k -> named_struct(
    'score', CAST(2000000 AS DECIMAL(18,0)) * f div (lefts[k - 1] + rights[k - 1]),
    'cut', k, 'l', lefts[k - 1], 'r', rights[k - 1])))"""


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together most exclusively.

    Texts are lower-cased (A-Z), parted at punctuation and line ends, and parted
    into words at spaces and tabs.  Phrases of 2 to ``longest`` words that occur
    at least ``least`` times are candidates.  Cutting one in two scores it by
    floor(2000000 a / (l + r)), its count over those of the parts; the lowest
    score counts, and of equal ones the first cut.  A candidate goes if a longer
    one that holds it occurs at least ``covered`` per cent as often.  The best
    ``top`` of each language are returned as (lang, rank, phrase, a, l, r, n,
    score), n being all words of the language; ties go to the more frequent
    phrase, then to the first in byte order.

    A null text is empty, a null language ``und``.  Repeated rows count each
    time; other columns are ignored.
    """
    def frequent(counts: DataFrame) -> DataFrame:
        return counts.where(F.col("f") >= least)

    words = staged(phrase_counts(docs, (1,)), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    nothing = F.array().cast("array<long>")
    level = frequent(words).select("*", nothing.alias("lefts"), nothing.alias("rights"))
    pairs = staged(frequent(phrase_counts(docs, (2,), phrase_filter(frequent(words)))), "pair-counts")
    longer = staged(frequent(phrase_counts(docs, tuple(range(3, longest + 1)), phrase_filter(pairs), part=2)), "phrase-counts")

    levels, held = [], []
    for n in range(2, longest + 1):
        counts = pairs if n == 2 else longer.where(F.size(F.split("phrase", " ")) == n)
        level = staged(with_parts(counts, level, n), f"phrases-{n}")
        levels.append(level)
        if n > 2:
            # A phrase held by a much longer one is also held by one a word longer that is as frequent.
            held += [level.where(F.col("f") * 100 >= F.col(f"f_{side}") * covered)
                     .select("lang", F.col(side).alias("phrase")) for side in ("start", "end")]
    candidates = reduce(DataFrame.unionByName, levels)
    if held:
        candidates = candidates.join(reduce(DataFrame.unionByName, held).hint("merge"), ["lang", "phrase"], "left_anti")
    scored = candidates.select("lang", "phrase", F.col("f").alias("a"), F.expr(LOWEST_CUT).alias("least"))
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("least.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l",
                                            "least.r", "n", "least.score")
