"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits are linked. Cut into four
segments of 16 bits, two such fingerprints agree on one segment and differ
in at most one bit in the segment after it (``SEGMENTS`` says why). A
segment is decoded to the codeword of the binary Golay code nearest to it,
and to those nearest to its one-bit neighbours; two segments one bit apart
always share one of these. The equal segment and the codeword's index
together are the join key, and joined pairs are verified bit by bit.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Three differing bits leave at least one of four segments equal. If a segment
# holds two or more of them, at least two others are equal, and only one of
# those can come right before it; so some equal segment is followed by one with
# at most one differing bit.
SEGMENTS = 4
SEGMENT_BITS = 16

# Fingerprints under one key that one task compares with each other.
CROWD = 5000

# Generator polynomial of the (23, 12) binary Golay code.
GOLAY = 0b101011100011

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are counted at a time.
_BLOCK = 65_536


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without a word."""
    import xxhash

    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(words) - shingle + 1)
    starts, ends = (ends - lengths)[:count].tolist(), ends[-count:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, count, _BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[low:low + _BLOCK], ends[low:low + _BLOCK])],
            dtype=">u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(``id_column``, fingerprint) of every row; the long holds the 64 bits. A null text has fingerprint 0."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def hash_texts(batches):
        import pyarrow as pa

        for batch in batches:
            bits = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    return source.mapInArrow(hash_texts, f"id {id_type}, fingerprint long").withColumnRenamed("id", id_column)


def segment_codewords() -> list[list[int]]:
    """For every 16-bit segment, the indices of Golay codewords it is filed under.

    These are the nearest codeword and, of the nearest codewords of the
    segment's one-bit neighbours, those with a lower index. Every 23-bit word
    lies within three bits of exactly one codeword.
    """
    data = np.arange(4096)
    rest = data << 11
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << bit - 11, rest)
    codewords = data << 11 | rest
    nearest = np.empty(1 << 23, dtype=np.int16)
    flips = [0] + [1 << i for i in range(23)]
    patterns = {x ^ y ^ z for x in flips for y in flips for z in flips}
    for pattern in patterns:
        nearest[codewords ^ pattern] = data
    segments = np.arange(1 << SEGMENT_BITS)
    own = nearest[segments]
    around = np.stack([nearest[segments ^ 1 << bit] for bit in range(SEGMENT_BITS)], axis=1)
    return [[int(o), *{int(n) for n in row if n < o}] for o, row in zip(own, around)]


def links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``MAX_BITS`` bits apart."""

    def file_under(batches):
        import pyarrow as pa

        codewords = segment_codewords()
        mask = (1 << SEGMENT_BITS) - 1
        for batch in batches:
            rows, keys = [], []
            for row, value in enumerate(batch.column("fingerprint").to_pylist()):
                parts = [value >> SEGMENT_BITS * i & mask for i in range(SEGMENTS)]
                for i, equal in enumerate(parts):
                    for codeword in codewords[parts[(i + 1) % SEGMENTS]]:
                        rows.append(row)
                        keys.append((i << SEGMENT_BITS | equal) << 12 | codeword)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch.column("fingerprint").take(pa.array(rows, pa.int64()))], ["key", "a"]
            )

    filed = stage(distinct.select("fingerprint").mapInArrow(file_under, "key long, a long"), "fingerprint-keys")
    # A crowded key is dealt to a square of parts: a row of them meets a column of them, so that each pair meets once.
    crowded = filed.groupBy("key").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts")).where("parts > 1")
    dealt = filed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own, every = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = dealt.withColumn("row", own).withColumn("column", every).select("key", "row", "column", "a")
    columns = dealt.withColumn("column", own).withColumn("row", every).select("key", "row", "column", F.col("a").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return rows.join(columns, ["key", "row", "column"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE
) -> DataFrame:
    """Every row's fingerprint and near-duplicate component.

    Columns: ``id_column``, ``fingerprint`` (16 hex digits), ``component_id``,
    the smallest id reachable over links between fingerprints. Rows with the
    same fingerprint are linked, so texts without a word are one component.
    Null ids keep their row; a component of null ids alone has a null
    component_id.
    """
    hashed = stage(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    distinct = stage(hashed.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "distinct-fingerprints")
    members = stage(connected_components(links(distinct)), "components")
    first = (
        members.join(distinct, members.node == distinct.fingerprint)
        .groupBy("component").agg(F.min("first_id").alias("first_id"))
    )
    linked = members.join(first, "component").select(F.col("node").alias("fingerprint"), F.col("first_id").alias("linked_id"))
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return hashed.join(named, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of its smallest id, rows without an id last.

    Ids may repeat: of different texts with one id, the one with the lower
    hash stays if they are near-duplicates, else both do. Repeated rows are one.
    """
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    found = near_duplicates(docs.select(key.alias("key"), F.col(text_column).alias("text")), "key", "text")
    keep = found.where(F.col("key").eqNullSafe(F.col("component_id"))).select(F.col("key").alias("kept")).distinct()
    marked = docs.select(key.alias("key"), F.struct("*").alias("row"))
    kept = marked.join(keep, F.col("key").eqNullSafe(F.col("kept")), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")
