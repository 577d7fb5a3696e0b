"""Hard negatives for contrastive training, read from blocks of vectors that can hold them.

Vectors are laid out along a Hilbert curve and cut into Parquet blocks that
carry the least and greatest value of each dimension (a zone map).  Interval
arithmetic on a zone map bounds the scores that an anchor can have in a
block, so an anchor reads only the blocks that its windows of scores may
reach.  Anchors are packed into bounded chunks, and a chunk meets a block in
one small matrix product; neither side is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.texts import staged

BLOCK_ROWS = 4096
CHUNK_ROWS = 2048
ZONES_TOGETHER = 1024
#: Vectors per partition while blocks are cut.
PARTITION_ROWS = 32 * BLOCK_ROWS
#: The curve runs through the dimensions that vary most; dimensions times bits fit a long.
CURVE_DIMS = 12
CURVE_BITS = 5
BLOCK_SCHEMA = "block long, lo array<long>, hi array<long>, data binary, anchors binary"
HIT_SCHEMA = "anchor long, window long, window_score long, id long, score long"
NO_LIMIT = 2**62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of grid cells, given as rows of integers below ``2**bits``."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        high, below = 1 << bit, (1 << bit) - 1
        for axis in x:
            inverted = (axis & high) != 0
            swapped = np.where(inverted, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(inverted, below, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def matrix(part: pa.RecordBatch | pa.Table, column: str = "vector") -> np.ndarray:
    values = part.column(column)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: as floats where these hold every sum, else as integers."""
    fa, fb = a.astype(np.float64), b.astype(np.float64)
    if len(a) and len(b) and np.abs(fa).max() * np.abs(fb).max() * a.shape[1] < 2**53:
        return fa @ fb.T
    return a @ b.T


def packed(part: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(part)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def curve_order(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with their place on the curve, and how many partitions they fill."""
    spread = (rows.select(F.posexplode("vector")).groupBy("pos")
              .agg(F.count("*").alias("n"), F.avg("col").alias("mean"), F.stddev_pop("col").alias("width")).collect())
    spread = sorted(spread, key=lambda s: (-s.width, s.pos))[:CURVE_DIMS]
    dims = [s.pos for s in spread]
    means, widths = np.array([s.mean for s in spread]), np.array([s.width or 1.0 for s in spread])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 1 << CURVE_BITS
        for batch in batches:
            if batch.num_rows:
                # Two widths on either side of the mean span the grid.
                at = (matrix(batch)[:, dims] - means) / widths * (cells / 4) + cells / 2
                keys = hilbert_keys(np.clip(at, 0, cells - 1).astype(np.int64), CURVE_BITS)
                yield batch.append_column("place", pa.array(keys))

    n = spread[0].n if spread else 0
    return rows.mapInArrow(place, "id long, label long, anchor boolean, vector array<long>, place long"), \
        n // PARTITION_ROWS + 1


def vector_blocks(rows: DataFrame, positives: int) -> DataFrame:
    """Staged blocks of vectors along the curve, with their zone maps and the anchors among them.

    An anchor comes with ``least``: its ``positives``-th best score among the
    rows of its label in its own block, which the best of all can't be below.
    """
    placed, partitions = curve_order(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values, ids, labels = matrix(part), part.column("id").to_numpy(), part.column("label").to_numpy()
                anchors = part.filter(part.column("anchor")).select(["id", "label", "vector"])
                own, own_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
                alike = (own_labels[:, None] == labels) & (own[:, None] != ids)
                near = np.sort(np.where(alike, inner(matrix(anchors) if len(own) else values[:0], values), -NO_LIMIT))
                least = near[:, -positives] if near.shape[1] >= positives else np.full(len(own), -NO_LIMIT)
                anchors = anchors.append_column("least", pa.array(least.astype(np.int64)))
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "lo": [values.min(axis=0)], "hi": [values.max(axis=0)],
                    "data": [packed(part.select(["id", "label", "vector"]))], "anchors": [packed(anchors)]})
                number += 1

    ordered = placed.repartitionByRange(partitions, "place", "id").sortWithinPartitions("place", "id")
    return staged(ordered.mapInArrow(cut, BLOCK_SCHEMA), "vector-blocks")


def anchors_of(blocks: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("anchors").to_pylist():
                yield from unpacked(data).to_batches()

    return blocks.select("anchors").mapInArrow(unpack, "id long, label long, vector array<long>, least long")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every anchor's windows, as rows (anchor, window, window_score, id, score, rank).

    ``anchors`` has the columns id, label, vector and windows, an array of
    (window, window_score, low, high): a row counts for a window if its score
    is within ``low`` and ``high`` and its label is the anchor's, or is not, as
    ``same_label`` says.  Of equal scores the smaller id comes first.
    """

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                yield pa.RecordBatch.from_pydict({"chunk": [number], "anchors": [packed(batch.slice(start, CHUNK_ROWS))]})
                number += 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks whose possible scores meet a window of the chunk."""
        for batch in batches:
            for number, data, zones in zip(*(batch.column(c) for c in ("chunk", "anchors", "zones"))):
                part = unpacked(data.as_py())
                values = matrix(part).astype(np.float64)
                up, down = np.maximum(values, 0), np.minimum(values, 0)
                lo, hi = (np.array([z[c] for z in zones.as_py()], np.float64) for c in ("lo", "hi"))
                # A little room makes up for rounding where sums are beyond exact floats.
                least, most = up @ lo.T + down @ hi.T, up @ hi.T + down @ lo.T
                room = 1e-9 * (np.abs(least) + np.abs(most))
                windows = part.column("windows").combine_chunks()
                row = np.repeat(np.arange(part.num_rows), windows.value_lengths().to_numpy(zero_copy_only=False))
                low, high = (windows.flatten().field(c).to_numpy()[:, None] for c in ("low", "high"))
                met = ((most + room)[row] >= low) & ((least - room)[row] <= high)
                found = [z["block"] for z, any_met in zip(zones.as_py(), met.any(axis=0)) if any_met]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([number.as_py()] * len(found), pa.int64()), "block": pa.array(found, pa.int64())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_data, block_data in zip(batch.column("anchors"), batch.column("data")):
                yield hits_in_block(unpacked(chunk_data.as_py()), unpacked(block_data.as_py()), k, same_label)

    chunks = staged(anchors.mapInArrow(chunk, "chunk long, anchors binary"), "anchor-chunks")
    groups = blocks.count() // ZONES_TOGETHER + 1
    zones = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("part"))
             .agg(F.collect_list(F.struct("block", "lo", "hi")).alias("zones")))
    asked = chunks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    chosen = asked.join(zones, "part").select("chunk", "anchors", "zones").mapInArrow(choose, "chunk long, block long")
    hits = (chosen.join(blocks.select("block", "data"), "block").join(chunks, "chunk")
            .select("anchors", "data").mapInArrow(search, HIT_SCHEMA))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hits_in_block(anchors: pa.Table, block: pa.Table, k: int, same_label: bool) -> pa.RecordBatch:
    """The ``k`` best rows of one block for every window of some anchors."""
    by_id = np.argsort(block.column("id").to_numpy(), kind="stable")
    ids, labels = block.column("id").to_numpy()[by_id], block.column("label").to_numpy()[by_id]
    own = anchors.column("id").to_numpy()
    fits = (anchors.column("label").to_numpy()[:, None] == labels) == same_label
    scores = np.where(fits & (own[:, None] != ids), inner(matrix(anchors), matrix(block)[by_id]), -NO_LIMIT)
    order = np.argsort(-scores, axis=1, kind="stable")
    found: list[tuple] = []
    for anchor, row, ranked, windows in zip(own.tolist(), scores, order, anchors.column("windows").to_pylist()):
        falling = -row[ranked]
        for w in windows:
            start, stop = np.searchsorted(falling, -w["high"]), np.searchsorted(falling, -w["low"], side="right")
            for at in ranked[start:min(stop, start + k)]:
                if row[at] > -NO_LIMIT:
                    found.append((anchor, w["window"], w["window_score"], int(ids[at]), int(row[at])))
    columns = list(zip(*found)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["anchor", "window", "window_score", "id", "score"])


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with an id, a label and finite components, these scaled and rounded down to integers.

    Shorter vectors count as ending in zeros.  Repeated rows count once.
    """
    vector = F.transform("vector", lambda x: x.cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
            .select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("anchor").cast("boolean"),
                    vector.alias("vector")).where(sound)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long"))))
    sizes = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(sizes[1]) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", zeros))
    return rows


def mine(vectors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = 256) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score between two shares of the positive's score.

    ``vectors`` has the columns id, label (an integer class), vector and
    anchor (whether the row is one).  Scores are inner products of components
    times ``scale``, rounded down.  An anchor's positives are its best
    ``positives`` other rows of its label.  A row of another label is a
    negative for a positive if its score is at least ``low`` and at most
    ``high`` per cent of the positive's; the first ``negatives`` are returned
    as (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).

    Rows without an id, a label or a vector, or with a component that is null
    or not finite, take no part; an empty table gives no rows.  Ties go to the
    smaller id.  Scores have to fit a long; other columns are ignored.
    """
    blocks = vector_blocks(usable_rows(vectors, scale), positives)
    anchors = anchors_of(blocks)
    nothing = F.lit(0).cast("long")
    open_window = F.struct(nothing.alias("window"), nothing.alias("window_score"), F.col("least").alias("low"),
                           F.lit(NO_LIMIT).cast("long").alias("high"))
    best = best_in_windows(anchors.select("id", "label", "vector", F.array(open_window).alias("windows")),
                           blocks, positives, same_label=True)

    score = F.col("score").cast("decimal(38,0)")
    bounds = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("id").alias("window"), F.col("score").alias("window_score"),
        F.ceil(score * low / 100).cast("long").alias("low"), F.floor(score * high / 100).cast("long").alias("high"),
    )).alias("windows"))
    found = best_in_windows(anchors.drop("least").join(bounds, "id"), blocks, negatives, same_label=False)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("window_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))
