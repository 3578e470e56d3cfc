"""Byte-level BPE encoding and decoding of whole texts, however long.

A text longer than ``CHUNK`` characters is cut into overlapping chunks that
are pre-tokenised in parallel. Two neighbouring chunks start their
pre-tokens independently; from the first boundary on which both agree, their
pre-tokens are the same, so that boundary is where the text is cut. The
pieces between cuts are encoded by themselves and their ids put together in
order. Decoding concatenates the bytes of the ids.

Executor-side code travels by value with its tasks.
"""

from __future__ import annotations

import base64
import re
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = 65_536
OVERLAP = 256
# Words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000

_LOOSE_SPACE = re.compile(r"\s ")
_WORD_END = re.compile(r"\S\s")


def read_ranks(path: str) -> bytes:
    """The rank file's content, to be sent to the tasks that encode."""
    with open(path, "rb") as fh:
        return fh.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes -> id, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, remembering each word's ids.

    A single space after a non-space always starts a pre-token, so a text
    without a space that follows other white space is encoded word by word,
    and a word seen before costs one lookup. Any other text is encoded whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={}
        )

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


def overlapping_chunks(text: str, size: int, overlap: int) -> list[tuple[int, int]]:
    """(start, end) of chunks that cover ``text``; each overlap holds the end of a word.

    Every chunk ends a little after a word's end, and the next one starts at
    most ``overlap`` characters before that end, so both see it. Text without
    white space stays in one chunk until its next word end.
    """
    chunks, start = [], 0
    while True:
        found = _WORD_END.search(text, start + size) if start + size < len(text) else None
        if not found or found.end() + overlap >= len(text):
            chunks.append((start, len(text)))
            return chunks
        chunks.append((start, found.end() + overlap))
        start = max(start + size, found.start() + 1 - overlap)


def boundaries(text: str, start: int) -> set[int]:
    """Starts of the pre-tokens of ``text``, whose first character is number ``start``, that follow a word.

    Only these are safe to cut at: the split pattern looks ahead behind white space alone.
    """
    import regex

    return {
        start + m.start() for m in regex.finditer(SPLIT, text)
        if m.start() and text[m.start()].isspace() and not text[m.start() - 1].isspace()
    }


def encode(
    docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
    chunk: int = CHUNK, overlap: int = OVERLAP,
) -> DataFrame:
    """Token ids of every row's whole text: ``id_column``, ``ids`` (unsigned 32-bit, little-endian).

    One row per input row, repeated rows and ids included; a null text is an
    empty one, with no ids. Other columns are not read.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    short = source.where(F.length("text") <= chunk)
    long = source.where(F.length("text") > chunk)

    def encode_short(batches):
        import pyarrow as pa

        encoder = Encoder(ranks)
        for batch in batches:
            ids = pa.array([encoder.encode(t) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    def split(batches):
        import pyarrow as pa

        for batch in batches:
            for row, text in enumerate(batch.column("text").to_pylist()):
                spans = overlapping_chunks(text, chunk, overlap)
                ends = [0] + [end for _, end in spans]
                for k, (start, end) in enumerate(spans):
                    following = spans[k + 1][0] if k + 1 < len(spans) else -1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(row, 1), batch.column("digest").slice(row, 1),
                         pa.array([k], pa.int32()), pa.array([start], pa.int64()), pa.array([ends[k]], pa.int64()),
                         pa.array([following], pa.int64()), pa.array([text[start:end]])],
                        ["id", "digest", "k", "start", "shared_until", "shared_from", "part"],
                    )

    key = ["id", "digest", "k"]
    chunks = (
        long.withColumn("digest", F.sha2("text", 256))
        .mapInArrow(split, f"id {id_type}, digest string, k int, start long, shared_until long, shared_from long, part string")
        # Repeated rows are encoded once; the grouping also spreads a text's chunks over tasks.
        .groupBy(*key).agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("start", "shared_until", "shared_from", "part")),
        )
    )

    def find_boundaries(batches):
        import pyarrow as pa

        for batch in batches:
            head, tail = [], []
            for row in batch.select(["k", "start", "shared_until", "shared_from", "part"]).to_pylist():
                found = boundaries(row["part"], row["start"])
                head.append(sorted(p for p in found if row["k"] and p < row["shared_until"]))
                tail.append(sorted(p for p in found if 0 <= row["shared_from"] < p))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in key] + [pa.array(head, lists), pa.array(tail, lists)], [*key, "head", "tail"]
            )

    order = Window.partitionBy("id", "digest").orderBy("k")
    cuts = (
        chunks.mapInArrow(find_boundaries, f"id {id_type}, digest string, k int, head array<long>, tail array<long>")
        .withColumn("from", F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
        .withColumn("to", F.lead("from").over(order))
        .select(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"), F.col("k").alias("cut_k"), "from", "to")
    )
    same = (
        F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest")) & (F.col("k") == F.col("cut_k"))
    )

    def encode_parts(batches):
        import pyarrow as pa

        encoder = Encoder(ranks)
        for batch in batches:
            ids = []
            for row in batch.select(["start", "from", "to", "part"]).to_pylist():
                begin = None if row["from"] is None else row["from"] - row["start"]
                end = None if row["to"] is None else row["to"] - row["start"]
                ids.append(encoder.encode(row["part"][begin:end]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in [*key, "copies"]] + [pa.array(ids, pa.binary())], [*key, "copies", "ids"]
            )

    joined = (
        chunks.join(cuts, same)
        .select(*key, "copies", "start", "from", "to", "part")
        .mapInArrow(encode_parts, f"id {id_type}, digest string, k int, copies long, ids binary")
        .groupBy("id", "digest")
        .agg(F.max("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("k", F.hex("ids").alias("ids")))).alias("parts"))
        .select("id", F.unhex(F.array_join("parts.ids", "")).alias("ids"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select("id", "ids")
    )
    return short.mapInArrow(encode_short, f"id {id_type}, ids binary").unionAll(joined).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: bytes, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the bytes its ids stand for (null ids: none)."""
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*kept).withColumn("decoded", F.lit(b"")).schema

    def join_bytes(batches):
        import pyarrow as pa

        by_id = {rank: token for token, rank in parse_ranks(ranks).items()}
        for batch in batches:
            decoded = [
                b"".join(map(by_id.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                for ids in batch.column(ids_column).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(join_bytes, schema)
