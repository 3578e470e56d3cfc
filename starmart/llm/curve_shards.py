"""Sharding documents along a Hilbert curve through their metadata.

Every dimension is cut into intervals that hold about equally many rows. The
Hilbert curve visits the cells of this grid so that neighbours on the curve
are neighbours in the grid. Documents sorted along it and cut into equal runs
give shards that each cover a small part of every dimension, so a reader that
filters by any of them opens few shards.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.workspace import stage

SHARDS = 24
# Binary logarithm of the most cells that the grid has.
GRID_BITS = 12
# Rank error of the intervals' limits, as a share of 1 / ACCURACY of the rows.
ACCURACY = 10_000
# Documents that a task sorts and writes as one file.
ROWS_AT_ONCE = 100_000


def curve_position(cell: tuple[int, ...], bits: int) -> int:
    """How many cells the Hilbert curve visits before ``cell``, in a grid of 2 ** ``bits`` cells a side.

    From the largest half down, the coordinates are turned and mirrored to how
    the curve runs in the half that holds the cell; their bits in Gray code
    then are the position (Skilling, 2004).
    """
    x = list(cell)
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i, value in enumerate(x):
            if value >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ value) & low
                x[0] ^= swap
                x[i] ^= swap
    position, parity = 0, 0
    for level in reversed(range(bits)):
        for value in x:
            parity ^= value >> level & 1
            position = position << 1 | parity
    return position


def _as_number(df: DataFrame, name: str) -> Column:
    """A column's value as a number in the same order; texts by the seven bytes after the beginning that all of them share."""
    kind = df.schema[name].dataType
    if not isinstance(kind, T.StringType):
        return F.unix_micros(name) if isinstance(kind, T.TimestampType) else F.col(name).cast("double")
    lowest, highest = (v or "" for v in df.agg(F.min(name), F.max(name)).first())
    shared = len(list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(lowest.encode(), highest.encode()))))
    tail = F.substring(F.col(name).cast("binary"), shared + 1, 7)
    return F.conv(F.rpad(F.hex(tail), 14, "0"), 16, 10).cast("long")


def along_curve(df: DataFrame, dimensions: tuple[str, ...]) -> Column:
    """The position on the curve of each row's cell. Nulls lie in a dimension's first interval."""
    bits = GRID_BITS // len(dimensions)
    numbers = [_as_number(df, d) for d in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    limits = df.agg(*(F.percentile_approx(n, shares, ACCURACY).alias(f"limits{i}") for i, n in enumerate(numbers))).first()
    cell = F.lit(0)
    for number, at in zip(numbers, limits):
        interval = F.lit(0)
        for limit in at or ():
            interval += F.coalesce((number > F.lit(limit)).cast("int"), F.lit(0))
        cell = cell * (1 << bits) + interval
    cells = itertools.product(range(1 << bits), repeat=len(dimensions))
    positions = ",".join(str(curve_position(c, bits)) for c in cells)
    return F.element_at(F.split(F.lit(positions), ",").cast("array<int>"), cell + 1)


def sharded(docs: DataFrame, dimensions: tuple[str, ...], shards: int = SHARDS, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard, gapless from 0.

    Rows are sorted by curve position, then by ``id_column``; the shards are
    equal runs of that order, with at most one row more in some than in
    others. Repeated rows have a slot each, and an empty table stays empty.
    Columns of ``docs`` named shard or slot are replaced. The rows are stored
    in order, one file for each run of about ``ROWS_AT_ONCE``; write them with
    ``partitionBy("shard")`` for a folder per shard.
    """
    rows = docs.drop("shard", "slot", "_place").withColumn("_curve", along_curve(docs, dimensions))
    runs = max(shards, -(-docs.count() // ROWS_AT_ONCE))
    # The high bits of _place are the number of the run, the low ones the place in it.
    ordered = (
        rows.repartitionByRange(runs, "_curve", id_column).sortWithinPartitions("_curve", id_column)
        .drop("_curve").withColumn("_place", F.monotonically_increasing_id())
    )
    stored = stage(ordered, "curve-runs").withColumn("_run", F.shiftright("_place", 33))
    counts = stored.groupBy("_run").agg(F.count("*").alias("_rows"))
    # One row for each run.
    before = stage(counts.withColumn("_before", F.sum("_rows").over(Window.orderBy("_run")) - F.col("_rows")).drop("_rows"), "run-sizes")
    total = stored.count()
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        stored.join(before, "_run").withColumn("_rank", rank).withColumn("shard", F.expr(f"cast(_rank * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*rows.drop("_curve").columns, "shard", "slot")
    )


def shard_ranges(placed: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """What each shard covers: its number of rows and each dimension's lowest and highest value, for readers to choose by."""
    limits = [f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("lowest", F.min), ("highest", F.max))]
    return placed.groupBy("shard").agg(F.count("*").alias("rows"), *limits)
