"""Token ids of a corpus in grammar-compressed files that can be read from any position.

Documents are encoded in the order of their ids and gathered into blocks.  In
each block the most frequent pairs of neighbouring symbols are replaced by new
symbols, again and again, until no pair occurs twice (Re-Pair).  A block keeps its
rules, the number of tokens behind each new symbol, and the replaced sequence,
so a range of tokens is read by skipping over whole symbols.  No rule reaches
over the end of a document.

The files are Parquet with one row per block, so they can be written to any
store that Spark can reach.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.texts import slices, staged

SLICE_BYTES = 2 << 20
BLOCK_TOKENS = 1 << 20
#: How far below the most frequent pair others may lie to be replaced in the same round.
ROUND_SHARE = 1 / 8
#: The right symbol of a rule.
LOW = (1 << 32) - 1
#: Slots in which the pairs of a round are looked up, as a power of two.
SLOT_BITS = 18

#: How byte-level BPE parts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = ("part int, block int, n_tokens long, doc_ids array<bigint>, doc_tokens binary, doc_symbols binary, "
         "first_rule int, rules binary, lengths binary, symbols binary")


@lru_cache(maxsize=1)
def encoding(path: str):
    """The tokenizer of a byte-level BPE JSON file, its vocabulary given to the faster of two equal encoders."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that a vocabulary shows as themselves
    shown = {chr(b): b for b in plain}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def hashed(pairs: np.ndarray) -> np.ndarray:
    """A slot for each pair: the upper bits of a product with the golden ratio's fraction."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def repair(ids: np.ndarray, last: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over ids, not reaching over positions marked ``last``, until no pair occurs twice.

    Returns the rules (two symbols of four bytes each), the tokens behind each rule, the symbols left and their marks.
    """
    ids = ids.astype(np.int64)
    rules: list[np.ndarray] = []
    lengths = np.ones(first_rule, np.int64)
    while len(ids) > 1:
        pairs = ids[:-1] << 32 | ids[1:]
        ordered = np.sort(pairs[~last[:-1]])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else ordered
        times = np.diff(np.append(edges, len(ordered)))
        if not len(times) or times.max() < 2:
            break
        chosen = ordered[edges[times >= max(2, int(times.max() * ROUND_SHARE))]]
        # Chosen pairs are found by a hash; one whose slot another has taken waits for the next round.
        slots = np.zeros(1 << SLOT_BITS, np.int64)
        slots[hashed(chosen)] = np.arange(len(chosen))
        rule = slots[hashed(pairs)]
        places = np.flatnonzero((chosen[rule] == pairs) & ~last[:-1])
        rule = rule[places]
        # Of overlapping pairs, every other one is replaced.
        start = np.ones(len(places), bool)
        start[1:] = np.diff(places) != 1
        run = np.maximum.accumulate(np.where(start, np.arange(len(places)), 0))
        even = (np.arange(len(places)) - run) % 2 == 0
        places, rule = places[even], rule[even]
        used = np.bincount(rule, minlength=len(chosen)) > 0
        ids[places] = len(lengths) + (np.cumsum(used) - 1)[rule]
        last = last.copy()
        last[places] = last[places + 1]
        stays = np.ones(len(ids), bool)
        stays[places + 1] = False
        ids, last = ids[stays], last[stays]
        chosen = chosen[used]
        rules.append(chosen)
        lengths = np.concatenate([lengths, lengths[chosen >> 32] + lengths[chosen & LOW]])
    return np.concatenate([np.zeros(0, np.int64), *rules]), lengths[first_rule:], ids, last


def expanded(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind symbols: each goes to its place, new symbols give way to their two parts until none is left."""
    size = np.concatenate([np.ones(first_rule, np.int64), lengths])
    ends = np.cumsum(size[symbols])
    at = ends - size[symbols]
    out = np.empty(ends[-1] if len(ends) else 0, np.uint32)
    while len(symbols):
        new = symbols >= first_rule
        out[at[~new]] = symbols[~new]
        pair, at = rules[symbols[new] - first_rule], at[new]
        left = pair >> 32
        symbols, at = np.concatenate([left, pair & LOW]), np.concatenate([at, at + size[left]])
    return out


def tokens_between(block: dict, start: int, stop: int) -> np.ndarray:
    """Token ids from ``start`` to ``stop`` (excluded) of a block, expanding only the symbols that hold them."""
    first_rule = block["first_rule"]
    rules, lengths, symbols = parts(block)
    ends = np.cumsum(np.concatenate([np.ones(first_rule, np.int64), lengths])[symbols])
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = ends[low - 1] if low else 0
    return expanded(symbols[low:high], rules, lengths, first_rule)[start - before:stop - before]


def parts(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rules of a block, the tokens behind each and its symbols."""
    return np.frombuffer(block["rules"], "<i8"), np.frombuffer(block["lengths"], "<u4"), np.frombuffer(block["symbols"], "<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is a byte-level BPE JSON file.
    Null texts count as empty: they hold the end id alone.  Null ids come
    first; rows that share an id are ordered by their text.  Other columns
    are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model = encoding(tokenizer)
        number, part = 0, TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        size = 0
        for piece in slices(batches, SLICE_BYTES):
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                ids = model.encode_to_numpy(text.decode(), allowed_special="all")
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, end_id).astype(np.uint32))
                size += len(ids) + 1
                if size >= BLOCK_TOKENS:
                    yield packed(part, number, doc_ids, tokens, model.n_vocab)
                    number, doc_ids, tokens, size = number + 1, [], [], 0
        if doc_ids:
            yield packed(part, number, doc_ids, tokens, model.n_vocab)

    ordered.mapInArrow(run, BLOCK).write.parquet(path)


def packed(part: int, number: int, doc_ids: list, tokens: list[np.ndarray], first_rule: int) -> pa.RecordBatch:
    """One block as a row of the file."""
    sizes = np.array([len(t) for t in tokens], "<u4")
    last = np.zeros(int(sizes.sum()), bool)
    last[np.cumsum(sizes, dtype=np.int64) - 1] = True
    rules, lengths, symbols, last = repair(np.concatenate(tokens), last, first_rule)
    ends = np.flatnonzero(last) + 1
    values = [part, number, int(sizes.sum()), doc_ids, sizes.tobytes(), np.diff(ends, prepend=0).astype("<u4").tobytes(),
              first_rule, rules.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u4").tobytes()]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int32(),
             pa.binary(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (tokens of all documents before it) and ids (little-endian, 4 bytes each)."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    # Offsets in two steps: over the parts, of which there are as many as tasks wrote, and within each.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("within"))
              .join(offsets, "part").select("part", "block", (F.col("offset") + F.col("within")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                rules, lengths, symbols = parts(block)
                ids = expanded(symbols, rules, lengths, block["first_rule"]).astype("<u4", copy=False)
                ends = np.cumsum(np.frombuffer(block["doc_tokens"], "<u4"), dtype=np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(begins + block["start"]),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    found = blocks.join(staged(starts, "token-offsets"), ["part", "block"])
    return found.mapInArrow(run, "doc_id long, start long, ids binary")
