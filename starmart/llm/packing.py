"""Packing documents into fixed-length training sequences with as little padding as possible.

The plan is made over lengths, not documents: a histogram of piece lengths,
at most one entry per possible length, is packed best fit first, longest
lengths first. The plan says, for each length, which sequence and offset the
pieces of each rank within that length take; pieces then find their slots by
their rank.
"""

from __future__ import annotations

import bisect
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 1024
END_OF_DOCUMENT = 2
# Each length's pieces are ranked in so many groups side by side, so that a common length is no single task.
RANK_GROUPS = 256


def token_pieces(
    docs: DataFrame, ranks: bytes, end_id: int = END_OF_DOCUMENT, capacity: int = CAPACITY,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut only where longer than ``capacity``.

    Columns: ``id_column``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids`` (unsigned 32-bit, little-endian). A cut document's
    first piece takes the remainder and every other piece is full. A null or
    empty text is one piece that holds only ``end_id``.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        import pyarrow as pa

        encoder = bpe.Encoder(ranks)
        for batch in batches:
            rows, piece, start, length, parts = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                at = [0, *range(total % capacity or capacity, total, capacity), total]
                for k, (a, b) in enumerate(zip(at, at[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    parts.append(ids[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(parts, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    schema = f"id {id_type}, piece int, start long, length long, ids binary"
    return source.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit plan over a histogram of lengths.

    Rows (length, first rank, pieces per sequence, first sequence, offset):
    from the first rank on, pieces of that length fill a run of equal
    sequences, so many in each, side by side from the offset. Rows are ordered
    by length and first rank.
    """
    rooms: list[int] = []  # distinct free lengths of open sequences, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # free length -> runs of sequences (first, how many)
    plan, sequences = [], 0

    def put_back(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in runs:
                bisect.insort(rooms, room)
            runs.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect.bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, many = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[i]
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            fit = room // length
            full = min(many, left // fit)
            if full:
                plan.append((length, rank, fit, first, capacity - room))
                put_back(room - fit * length, first, full)
                rank, left, first, many = rank + full * fit, left - full * fit, first + full, many - full
            if many and left:
                plan.append((length, rank, left, first, capacity - room))
                put_back(room - left * length, first, 1)
                rank, left, first, many = rank + left, 0, first + 1, many - 1
            put_back(room, first, many)
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most ``capacity``.

    ``pieces`` has a column ``length`` of 1 to ``capacity`` and is read more
    than once, so it should be a stored table. Offsets of a sequence are
    gapless from 0. Rows with equal ``order`` columns take their slots in any
    order. An empty table gives an empty one. The driver sees only counts: at
    most ``capacity`` times ``RANK_GROUPS`` of them.
    """
    columns = pieces.columns
    group = F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    before = np.zeros((capacity + 1, RANK_GROUPS + 1), dtype=np.int64)
    for length, part, count in grouped.groupBy("length", "_group").count().collect():
        before[length, part + 1] = count
    before = before.cumsum(axis=1)
    slots = plan_slots({n: int(c) for n, c in enumerate(before[:, -1]) if c}, capacity)
    starts = slots[:, 0] << 44 | slots[:, 1]

    def place(batches):
        import pyarrow as pa

        for batch in batches:
            length, part, rank = (batch.column(c).to_numpy() for c in ("length", "_group", "_rank"))
            rank = before[length, part] + rank - 1
            row = slots[np.searchsorted(starts, length << 44 | rank, side="right") - 1].T
            nth = rank - row[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(row[3] + nth // row[2]),
                 pa.array(row[4] + nth % row[2] * length)],
                [*columns, "sequence_id", "offset"],
            )

    ranked = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)).cast("long"))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids instead of the ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = token_pieces(docs, ranks, capacity=capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stage(pieces, "token-pieces"), capacity)
