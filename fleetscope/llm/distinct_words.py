"""A table of distinct words for a whole corpus, computed once a word and joined back by position.

Texts are packed into slices of a few megabytes.  A slice lists its distinct
words in order of appearance, dealt into buckets by checksum; a word of any
slice is always in the same bucket.  Buckets are gathered, each distinct word
gets its value once, and every slice's list comes back as a list of values in
the same order.  A frequent word thus travels once a slice, not once an
occurrence, and no bucket is larger for holding it.  Slices, words and values
are compressed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import slices

SLICE_BYTES = 8 << 20
#: Bytes of text for each bucket of the word table, which bounds the words that a task holds.
BUCKET_BYTES = 32 << 20
END = b"\xff"  # never part of UTF-8, so it parts words and values
LISTS = "slice binary, bucket long, size long, items binary"


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of rows as compressed Arrow data, each named by a digest of it."""
    for part in slices(batches, SLICE_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(part)
        data = sink.getvalue().to_pybytes()
        yield pa.RecordBatch.from_pydict({"slice": [blake2b(data, digest_size=16).digest()], "data": [data]})


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def packed_lists(name: bytes, lists: dict[int, list[bytes]]) -> pa.RecordBatch:
    joined = [END.join(x) for x in lists.values()]
    return pa.RecordBatch.from_arrays([
        pa.array([name] * len(lists), pa.binary()), pa.array(list(lists), pa.int64()),
        pa.array(map(len, joined), pa.int64()),
        pa.array([pa.compress(x, "zstd", asbytes=True) for x in joined], pa.binary())],
        names=["slice", "bucket", "size", "items"])


def unpacked_lists(part: pa.RecordBatch | pa.Table) -> Iterator[tuple[bytes, int, list[bytes]]]:
    for name, bucket, size, items in zip(*(c.to_pylist() for c in part.columns)):
        yield name, bucket, pa.decompress(items, size, "zstd", asbytes=True).split(END)


def deal(words: Iterable[list[bytes]], buckets: int) -> dict[int, list[bytes]]:
    """The distinct words of some texts, given one text at a time, by bucket and in order of appearance."""
    distinct: dict[bytes, None] = {}
    for some in words:
        distinct.update(dict.fromkeys(some))
    lists: dict[int, list[bytes]] = {}
    for word in distinct:
        lists.setdefault(crc32(word) % buckets, []).append(word)
    return lists


def with_word_values(docs: DataFrame, split: Callable[[bytes], list[bytes]],
                     evaluate: Callable[[list[bytes]], list[bytes]],
                     finish: Callable[[pa.Table, Iterator[list[bytes]], dict[bytes, bytes]], pa.Table],
                     schema: str) -> DataFrame:
    """``finish`` for each slice of ``docs``: its rows (doc_id, text), their words, and each word's value.

    The words come text by text, and those of one text are all that is held.
    ``split`` parts a text into words, and ``evaluate`` gives the values of a
    list of distinct words.  A null text is empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 8

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*(c.to_pylist() for c in batch.columns)):
                yield packed_lists(name, deal((split(text.as_py()) for text in unpack(data).column("text")), buckets))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, values = None, {}
        for batch in batches:
            for name, bucket, words in unpacked_lists(batch):
                if bucket != current:
                    current, values = bucket, {}
                new = [w for w in words if w not in values]
                values.update(zip(new, evaluate(new)))
                yield packed_lists(name, {bucket: [values[w] for w in words]})

    def join_back(packed: pa.Table, found: pa.Table) -> pa.Table:
        values_of = {bucket: values for _, bucket, values in unpacked_lists(found)}

        def texts(part: pa.Table) -> Iterator[list[bytes]]:
            return (split(text.as_py()) for text in part.column("text"))

        done = []
        for data in packed.column("data").to_pylist():  # one, but for slices that are equal throughout
            part = unpack(data)
            values: dict[bytes, bytes] = {}
            for bucket, some in deal(texts(part), buckets).items():
                values.update(zip(some, values_of[bucket], strict=True))
            done.append(finish(part, texts(part), values))
        return pa.concat_tables(done)

    # Both the word lists and the join read the slices from one shuffle.
    packed = rows.mapInArrow(pack_rows, "slice binary, data binary").repartition("slice")
    found = (packed.mapInArrow(list_words, LISTS).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(look_up, LISTS))
    return packed.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(join_back, schema)
