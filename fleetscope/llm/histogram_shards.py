"""Shards of near-equal size by a histogram sort.

The boundaries between shards are searched before anything moves.  Each round
counts the exact bytes of all rows in evenly spaced cells of the key ranges
where boundaries still lie, and narrows those ranges to one cell, until the
bytes below each boundary are close enough to its share.  Only these counts,
a fixed number per shard, reach the driver.  Then the rows are exchanged once.

A row's position is its key followed by random digits.  Rows that share a key,
however many, can therefore be parted like any others.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.texts import staged

#: Cells per key range and round.
CELLS = 64
#: How far, as a share of a shard, the bytes below a boundary may be off before its range is narrowed further.
TOLERANCE = 0.001
#: Random numbers that tell rows of one key apart; with 64-bit keys, positions stay within 38 digits.
TIES = 2**53
POSITION = "decimal(38,0)"
#: Rows of a shard are numbered in parts of about so many bytes, each by one task.
PART_BYTES = 1 << 28


@dataclass
class Range:
    """Positions from ``low`` up to ``high`` (excluded), with the bytes of all rows below ``low``."""

    low: int
    high: int
    below: int

    @property
    def width(self) -> int:
        return -(-(self.high - self.low) // CELLS)


def position(key: Column, tie: Column) -> Column:
    return (key.cast("decimal(20,0)") * F.lit(Decimal(TIES)) + tie).cast(POSITION)


def positions(values: list[int]) -> Column:
    return F.array(*[F.lit(Decimal(v)) for v in values]).cast(f"array<{POSITION}>")


def place(at: Column, bounds: list[int], start: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below the position, by halving."""
    if not bounds:
        return F.lit(start)
    middle = len(bounds) // 2
    return F.when(at < F.lit(Decimal(bounds[middle])), place(at, bounds[:middle], start)).otherwise(
        place(at, bounds[middle + 1:], start + middle + 1))


def cell_counts(rows: DataFrame, ranges: list[Range]) -> dict[tuple[int, int], tuple[int, int]]:
    """Bytes and rows by range and cell, from rows (at, size)."""
    numbered = rows.withColumn("range", place(F.col("at"), [r.low for r in ranges]) - 1).where("range >= 0")
    low, high, width = (F.element_at(positions([getattr(r, x) for r in ranges]), F.col("range") + 1)
                        for x in ("low", "high", "width"))
    cells = numbered.where(F.col("at") < high).select(
        "range", (F.col("at") - low).alias("off"), width.alias("width"), "size")
    found = cells.groupBy("range", F.expr("off div width").alias("cell")).agg(F.sum("size"), F.count("*")).collect()
    return {(r[0], r[1]): (r[2], r[3]) for r in found}


def boundaries(rows: DataFrame, shards: int, low: int, high: int, total: int) -> list[int]:
    """Positions at which shards 1 to ``shards`` - 1 begin, from rows (at, size) from ``low`` up to ``high``."""
    targets = [total * i // shards for i in range(1, shards)]
    held = {t: Range(low, high, 0) for t in targets}
    best: dict[int, tuple[int, int]] = {t: (t, low) for t in targets}  # distance in bytes, position
    slack = total / shards * TOLERANCE
    searched = {t for t in targets if best[t][0] > slack}
    while searched:
        ranges = [Range(*r) for r in sorted({(held[t].low, held[t].high, held[t].below) for t in searched})]
        counts = cell_counts(rows, ranges)
        number = {r.low: i for i, r in enumerate(ranges)}
        sums = [[r.below] for r in ranges]
        for i, found in enumerate(sums):
            for cell in range(CELLS):
                found.append(found[-1] + counts.get((i, cell), (0, 0))[0])
        for t in list(searched):
            i = number[held[t].low]
            r, found = ranges[i], sums[i]
            cell = min(bisect_right(found, t) - 1, CELLS - 1)
            start = r.low + cell * r.width
            stop = min(start + r.width, r.high)
            best[t] = min(best[t], (abs(found[cell] - t), start), (abs(found[cell + 1] - t), stop))
            held[t] = Range(start, stop, found[cell])
            # A single row is not parted, nor are rows at one position.
            if best[t][0] <= slack or r.width == 1 or counts.get((i, cell), (0, 0))[1] <= 1:
                searched.remove(t)
    return sorted(best[t][1] for t in targets)


def histogram_shards(rows: DataFrame, shards: int, key: str = "doc_id", size: str | Column = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards hold consecutive keys and near-equal sums of ``size``: each
    boundary is off by at most half of the largest row, or ``TOLERANCE`` of a
    shard.  Null keys come first.  Rows with equal keys, and repeated rows,
    are parted between shards where a boundary falls among them.  Slots have
    no order.  A null size counts as 0.  An empty table stays empty.  Other
    columns may have any name and type; those named ``shard`` or ``slot`` are
    replaced.

    The rows are written once with the random part of their positions, so
    that every later pass, also after a lost executor, sees the same ones.
    The search reads three narrow columns of that table.
    """
    size = F.col(size) if isinstance(size, str) else size
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    table = staged(rows.select(kept.alias("row"), F.col(key).cast("long").alias("key"),
                               F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                               F.floor(F.rand() * TIES).cast("long").alias("tie")), "shard-rows")
    least, most, total = table.agg(F.min("key"), F.max("key"), F.coalesce(F.sum("size"), F.lit(0))).first()
    first, last = (least - 1, most) if least is not None else (-1, -1)  # null keys stand before the least one
    at = position(F.coalesce(F.col("key").cast("decimal(20,0)"), F.lit(Decimal(first))), F.col("tie"))
    bounds = boundaries(table.select(at.alias("at"), "size"), shards, first * TIES, (last + 1) * TIES, total)

    # Slots: a shard's rows are dealt into parts, counted, and numbered within each part.
    parts = max(1, -(-total // (shards * PART_BYTES)))
    placed = table.withColumns({"shard": place(at, bounds), "part": F.col("tie") % parts})
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("tie")
    numbered = placed.withColumn("number", F.row_number().over(inside)).join(offsets, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
