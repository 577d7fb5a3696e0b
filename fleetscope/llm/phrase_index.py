"""Benchmark passages in training texts, found through an FM-index per shard.

A shard is the run of texts that a task holds at a time.  Its words become
symbols: only words of the test phrases have their own, and a stretch of other
words, or of too few known ones to hold a phrase, becomes one separator, since
no phrase can lie across it.  Over the symbols stands an FM-index: a suffix
array, of which every 16th text position is kept, and the Burrows-Wheeler
transform as a wavelet matrix.  All phrases are searched backwards at once;
occurrences are located by walking to a kept position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import slices

WINDOW = 10
SLICE_BYTES = 4 << 20
#: Test texts are searched in blocks of at most so many bytes, each sent to every task.
BLOCK_BYTES = 8 << 20
SAMPLE_EVERY = 16

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Lower-cases A-Z, keeps 0-9, a-z and all bytes of non-ASCII characters, makes the rest spaces.
FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
             for b in range(256))


class BitRanks:
    """A bit vector with the number of set bits before each position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bits.dtype)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class Wavelet:
    """Symbols by bit planes, the highest first; each plane sorts the next one by its bit."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.planes = []
        for level in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> level & 1).astype(bool)
            self.planes.append((level, BitRanks(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many times each symbol stands before each position."""
        start = np.zeros_like(at)
        for level, bits, zeros in self.planes:
            one = (symbol >> level & 1).astype(bool)
            a, s = bits.ones(at), bits.ones(start)
            at, start = np.where(one, zeros + a, at - a), np.where(one, zeros + s, start - s)
        return at - start

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for level, bits, zeros in self.planes:
            one, a = bits[at], bits.ones(at)
            symbol |= one << level
            at = np.where(one == 1, zeros + a, at - a)
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    rank, step, n = symbols.astype(np.int64), 1, len(symbols)
    while True:
        behind = np.zeros(n, np.int64)
        behind[:-step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == n - 1 or step * 2 >= n:
            return order
        rank, step = new, step * 2


class FMIndex:
    """Over symbols from 1 to size - 1; 0 is added as the end."""

    def __init__(self, symbols: np.ndarray, size: int):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.wavelet = Wavelet(text[order - 1], size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        kept = order % SAMPLE_EVERY == 0
        self.kept, self.positions = BitRanks(kept), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (from, to) of the suffixes that start with each phrase; phrases are padded at their front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            live = live[(lengths[live] >= phrases.shape[1] - column) & (high[live] > low[live])]
            symbol = phrases[live, column]
            low[live] = self.first[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.wavelet.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back until a kept one is met."""
        out, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        at = rows.copy()
        while len(live):
            kept = self.kept[at[live]] == 1
            done = live[kept]
            out[done] = self.positions[self.kept.ones(at[done])] + steps[done]
            live = live[~kept]
            symbol = self.wavelet[at[live]]
            at[live] = self.first[symbol] + self.wavelet.rank(symbol, at[live])
            steps[live] += 1
        return out


class Phrases:
    """The test phrases of a block of items: every ``WINDOW`` words in a row, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.symbol: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.symbol.setdefault(w, len(self.symbol) + 2) for w in text.translate(FOLD).split()]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + WINDOW]), set()).update([item] if item is not None else [])
        self.items = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.array([(0,) * (WINDOW - len(p)) + p for p in owners], np.int64).reshape(-1, WINDOW)
        self.size = len(self.symbol) + 2
        self.shortest = int(self.lengths.min()) if owners else 0

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in symbols (0: unknown word, 1: end of a text) as phrase number and position."""
        known = symbols > 1
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each stretch is followed by a separator; ``origin`` leads back to the words.
        sizes = ends - starts + 1
        first = np.cumsum(sizes) - sizes
        origin = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        packed = np.append(symbols, 1)[origin]
        packed[first + sizes - 1] = 1
        index = FMIndex(packed, self.size)
        low, high = index.search(self.table, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return phrase, origin[index.locate(rows)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans (from, to) without overlaps."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_words(text: bytes, spans: list[tuple[int, int]], word: re.Pattern = WORD) -> bytes:
    """The text without the words of the spans and what stands between them."""
    found = [m.span() for m in word.finditer(text)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:found[start][0]])
        at = found[stop - 1][1]
    return b"".join([*kept, text[at:]])


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """Test items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if row[1]:
            if block and size + len(row[1]) > BLOCK_BYTES:
                yield block
                block, size = [], 0
            block.append((row[0], bytes(row[1])))
            size += len(row[1])
    yield block


SPANS = "array<struct<start:int,stop:int>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per row of ``docs``: its columns but ``text``, plus a struct ``hits``.

    ``hits`` has n_words, the merged spans (word numbers, the end excluded)
    that lie inside an occurrence of a phrase, and the ids of the items whose
    phrases occur.  A-Z are lower-cased; words are runs of digits, letters
    and non-ASCII characters.  Null texts have no words, and null or wordless
    items no phrases; an item without an id marks words but isn't named.
    Repeated rows stay.  With ``keep_text``, ``text`` stays too, without the
    words of the spans.  A column of ``docs`` named ``hits`` is replaced.
    """
    docs = docs.drop("hits")
    out = docs.withColumn("text", F.col("text").cast("binary")).withColumn(
        "hits", F.lit(None).cast(f"struct<n_words:int,spans:{SPANS},items:array<string>>"))
    schema = out.schema
    blocks = list(item_blocks(benchmark))
    for number, block in enumerate(blocks, 1):
        # Words are cut where the last phrases are found, so that no second worker has to hold the texts.
        phrases, cut = Phrases(block), keep_text and number == len(blocks)

        def run(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases, cut: bool = cut) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, SLICE_BYTES):
                hits = search(part, phrases)
                changed = {"hits": hits}
                if cut:
                    changed["text"] = [cut_words(t, [(s["start"], s["stop"]) for s in h["spans"]]) if h["spans"] else t
                                       for t, h in zip(part.column("text").to_pylist(), hits)]
                for name, values in changed.items():
                    at = part.schema.get_field_index(name)
                    part = part.set_column(at, part.schema.field(at), pa.array(values, part.schema.field(at).type))
                yield part

        out = out.mapInArrow(run, schema)
    return out.withColumn("text", F.col("text").cast("string")) if keep_text else out.drop("text")


def search(part: pa.RecordBatch, phrases: Phrases) -> list[dict]:
    """The ``hits`` of a shard's rows, with those of earlier blocks of phrases."""
    symbols: list[int] = []
    starts = []
    known = phrases.symbol.get
    for text in part.column("text").to_pylist():
        starts.append(len(symbols))
        words = (text or b"").translate(FOLD).split()
        symbols += [known(w, 0) for w in words]
        symbols.append(1)
    ends = np.array([*starts[1:], len(symbols)]) - 1
    starts = np.array(starts)
    hits = [{"n_words": int(n), "spans": (old or {}).get("spans") or [], "items": (old or {}).get("items") or []}
            for n, old in zip(ends - starts, part.column("hits").to_pylist())]
    if len(phrases.table):
        phrase, at = phrases.find(np.array(symbols, np.int64))
        row = np.searchsorted(starts, at, side="right") - 1
        found: dict[int, tuple[set[int], list[tuple[int, int]]]] = {}
        for r, p, start in zip(row.tolist(), phrase.tolist(), (at - starts[row]).tolist()):
            numbers, spans = found.setdefault(r, (set(), []))
            numbers.add(p)
            spans.append((start, start + int(phrases.lengths[p])))
        for r, (numbers, spans) in found.items():
            old = [(s["start"], s["stop"]) for s in hits[r]["spans"]]
            hits[r]["spans"] = [{"start": a, "stop": b} for a, b in merged(old + spans)]
            hits[r]["items"] = sorted({*hits[r]["items"], *(i for p in numbers for i in phrases.items[p])})
    return hits
