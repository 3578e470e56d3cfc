"""Ranked search for the documents that share the most telling words with each item.

Documents are indexed once for the items' words. Each task then scores the
documents of a block term at a time, for every item: the item's rarest words
come first and open an accumulator for each document that has them. Once the
words that are left could not lift a new document to the k-th best score so
far, no more accumulators are opened, and only documents that can still reach
that score are followed through the remaining words. Their scores are exact.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULTS = 50
# Items whose words are looked up in one pass over the documents.
ITEMS_AT_ONCE = 5000
# Parts in which each item's results are merged before the last merge.
MERGES = 64
# Percent of the length weight that depends on a document's length.
LENGTH_PERCENT = 50
_SCALE = 1_000_000_000

# ASCII letters in lower case; every other ASCII character but digits separates terms.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def term_index(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times) of every document with a term: all its terms counted, and which of ``number`` it has how often."""

    def index(batches):
        import pyarrow as pa

        for batch in batches:
            rows, lengths, sizes, terms, times = [], [], [0], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = terms_of(text)
                if not words:
                    continue
                found = Counter(map(number.get, words))
                found.pop(None, None)
                rows.append(row)
                lengths.append(len(words))
                terms.extend(found)
                times.extend(found.values())
                sizes.append(len(terms))
            offsets = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in (terms, times))],
                ["doc_id", "n", "terms", "times"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(index, f"doc_id {id_type}, n long, terms array<int>, times array<int>")


class Postings:
    """The documents of a block under each of their terms, with what the term adds to their scores."""

    def __init__(self, n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, total: int, words: int):
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * total // max(words, 1)
        row = np.repeat(np.arange(len(n)), sizes)
        gain = weights[terms] * (_SCALE * times // (1000 * times + 20 * length[row]))
        order = np.argsort(terms, kind="stable")
        self.size, self.rows, self.gains = len(n), row[order], gain[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.ends))
        self.most = np.zeros(len(weights), dtype=np.int64)  # the most that each term adds to a score here
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.ends[held])

    def of(self, term: int) -> slice:
        return slice(self.ends[term], self.ends[term + 1])

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of all documents that may be among the ``k`` best for an item, at least ``floor`` and above 0.

        ``terms`` are the item's, rarest first. Ties with the k-th score are included.
        """
        terms = terms[self.most[terms] > 0]
        left = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)  # the most that the terms from each one on add
        scores = np.zeros(self.size, dtype=np.int64)
        done = 0
        while done < len(terms) and left[done] >= max(floor, 1):
            here = self.of(terms[done])
            scores[self.rows[here]] += self.gains[here]
            done += 1
            if k <= self.size and scores.max() > left[done]:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        rows = np.flatnonzero(scores)
        for at in range(done, len(terms)):
            rows = rows[scores[rows] + left[at] >= floor]
            here = self.of(terms[at])
            place = np.searchsorted(self.rows[here], rows)
            there = place < here.stop - here.start
            there[there] = self.rows[here][place[there]] == rows[there]
            scores[rows[there]] += self.gains[here][place[there]]
        rows = rows[scores[rows] >= max(floor, 1)]
        return rows, scores[rows]


def top(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list[tuple], id_field: T.StructField, k: int) -> DataFrame:
    spark = docs.sparkSession
    words: dict = {}  # item id -> its terms
    for item, text in items:
        words.setdefault(item, set()).update(terms_of(text))
    number = {w: i for i, w in enumerate(sorted(set().union(*words.values())))}
    index = stage(term_index(docs, number), "term-index")
    total, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(number), dtype=np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * h + 1))) for h in having.tolist()], dtype=np.int64)
    wanted = [np.array(sorted((number[w] for w in some), key=lambda t: (-weights[t], t)), dtype=np.int64) for some in words.values()]

    def score(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        best = [np.zeros(k, dtype=np.int64) for _ in wanted]  # the task's k best scores for each item
        for batch in batches:
            n, terms, times = batch.column("n").to_numpy(), batch.column("terms"), batch.column("times")
            sizes = pc.list_value_length(terms).to_numpy()
            block = Postings(n, sizes, terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), weights, total, length)
            order = np.empty(len(n), dtype=np.int64)
            order[pc.sort_indices(batch.column("doc_id")).to_numpy()] = np.arange(len(n))
            found = []
            for item, some in enumerate(wanted):
                rows, scores = block.best(some, k, int(best[item].min()))
                if len(rows) > k:
                    first = np.lexsort((order[rows], -scores))[:k]
                    rows, scores = rows[first], scores[first]
                if len(rows):
                    best[item] = np.sort(np.append(best[item], scores))[-k:]
                    found.append((np.full(len(rows), item), rows, scores))
            item, rows, scores = map(np.concatenate, zip(*found)) if found else [np.zeros(0, dtype=np.int64)] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(item.astype(np.int32)), batch.column("doc_id").take(pa.array(rows)), pa.array(scores)], ["item", "doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = index.mapInArrow(score, f"item int, doc_id {id_type}, score long")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGES))
    found = top(top(found.withColumn("part", part), k, "item", "part"), k, "item")
    names = spark.createDataFrame(list(enumerate(words)), T.StructType([T.StructField("item", T.IntegerType()), id_field]))
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked(
    items: DataFrame, docs: DataFrame, k: int = RESULTS, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each row of ``items``: item_id, rank (from 1), doc_id, score.

    A term counts once for an item, however often the item has it. It adds
    its weight, 1000 times the logarithm of its rarity, times a share that
    grows with its occurrences in the document and shrinks with the document's
    length. Only scores above 0 count; equal ones are ordered by doc_id, null last.

    Rows of ``items`` with one id are one item, which has the terms of all of
    them. Repeated documents are each ranked. Null and empty texts have no
    terms. Without documents, or for an item without terms, there are no rows.
    Items are searched in blocks of about ``ITEMS_AT_ONCE``, whose terms the driver holds.
    """
    documents = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    asked = items.select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text"))
    blocks = -(-asked.count() // ITEMS_AT_ONCE) or 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        some = _search_block(documents, [tuple(r) for r in rows], asked.schema["item_id"], k)
        found = some if found is None else found.unionAll(some)
    return found
