"""Approximate nearest neighbours through a neighbour graph (NN-descent).

A neighbour of a neighbour is likely a neighbour. Starting from each vector's
nearest ones in cells cut by random planes, every round joins the neighbours of each
vector with one another and keeps what comes closer, until hardly a link
changes. A query then walks the graph: it looks at the neighbours of the best
vectors it knows until it has looked at those of all.

Each round is one kind of join. Around a *pivot*, the nodes that read are
compared with the nodes that are offered; pivots are dealt to blocks, and a
block fetches each vector it needs once. Equal vectors are one node.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEGREE = 24
# The graph is finished when a round changes at most this share of its links.
SETTLED = 0.01
# Times that nodes are dealt to cells to find their first neighbours, and nodes that say where cells are cut.
DEALS, SAMPLE = 6, 4096
# Deals make so many cells at least, of FEWEST nodes or more; so small tables are joined like large ones.
FIRST_CELLS, FEWEST = 8, 64
# Queries that one block compares with the neighbours of the same vector.
READERS = 2000
# Pivots in a block. Its memory is at most twice DEGREE vectors for each.
BLOCK = 4096
# Pivots of more than one block are dealt to at least so many, to keep that many tasks busy.
MIN_BLOCKS = 16
# New neighbours a node takes from one pivot in a round.
OFFERS = 4
# Best vectors a query keeps in mind.
BEAM = 300


def _vectors(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float32).reshape(len(column), -1)


def closeness(product: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Negative squared distances of padded vectors, from the products of their directions.

    ``a`` and ``b`` are the (length, rest) of the rows' and of the columns'
    vectors. Only the difference of the paddings enters, in double precision,
    so that one very long vector does not round away the others' differences.
    """
    (length, rest), (lengths, rests) = (a[0][:, None], a[1][:, None]), b
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        apart = (lengths - length) * (lengths + length) / (rest + rests)
        padding = np.where(rest + rests > 0, apart * apart, 0)
        return 2 * length * lengths * (product - 1.0) - (lengths - length) ** 2 - padding


def nodes(vectors: DataFrame, id_column: str, vector_column: str, copies: int) -> DataFrame:
    """Distinct vectors: node, vector (its direction in 32-bit floats), length, rest, ids (the lowest ``copies`` ids that have it), sorted.

    Vectors that are null or zero, hold null or non-finite components, or
    differ in length from most take no part. One more component, ``rest``, makes
    all equally long, so that the largest inner product is the nearest vector.
    """
    v = F.col("v")
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(
        "id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x != 0)"
    )
    lowest = (
        usable.distinct().withColumn("place", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("place") <= copies)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.xxhash64("v").alias("node"), "v", "ids", F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x).alias("square"))
    )
    lowest = stage(lowest, "distinct-vectors")
    usual = lowest.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("c"), F.max("square").alias("m")).orderBy(F.desc("c"), "n").first()
    length, longest = (usual["n"], usual["m"]) if usual else (0, 0.0)

    def pad(batches):
        import pyarrow as pa

        for batch in batches:
            square = batch.column("square").to_numpy()
            size, rest = np.sqrt(square), np.sqrt(np.maximum(longest - square, 0))
            v = batch.column("v").flatten().to_numpy().reshape(-1, length) / size[:, None]
            packed = [row.tobytes() for row in v.astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(packed, pa.binary()), pa.array(size), pa.array(rest), batch.column("ids")],
                ["node", "vector", "length", "rest", "ids"],
            )

    schema = lowest.select("node", F.lit(b"").alias("vector"), F.lit(0.0).alias("length"), F.lit(0.0).alias("rest"), "ids").schema
    return stage(lowest.where(F.size("v") == length).mapInArrow(pad, schema), "nodes")


def _top(reader: np.ndarray, node: np.ndarray, score: np.ndarray, most: int):
    """The best ``most`` different nodes of each reader, as an Arrow table."""
    import pyarrow as pa

    order = np.lexsort((node, reader))
    reader, node, score = reader[order], node[order], score[order]
    first = np.ones(len(reader), dtype=bool)
    first[1:] = (reader[1:] != reader[:-1]) | (node[1:] != node[:-1])
    reader, node, score = reader[first], node[first], score[first]
    order = np.lexsort((-score, reader))
    reader, node, score = reader[order], node[order], score[order]
    kept = np.arange(len(reader)) - np.searchsorted(reader, reader) < most
    return pa.table({"id": reader[kept], "node": node[kept], "score": score[kept]})


LINK = "id long, node long, score double"


def dealt_to_cells(known: DataFrame, cells: int, deals: int) -> DataFrame:
    """Every node once for each deal, with columns deal, cell and part.

    Random planes cut the vectors into about ``cells`` cells, so near vectors
    often share one. Each plane lies at the median of a sample of ``SAMPLE``
    nodes. Cells that grow too large all the same are dealt to parts by hash.
    """
    planes = max(cells - 1, 0).bit_length()
    sample = known.orderBy(F.xxhash64("node", F.lit(1))).limit(SAMPLE).select("vector", "length", "rest").toArrow().combine_chunks()

    def padded(table) -> np.ndarray:
        size, rest = (table.column(c).to_numpy()[:, None] for c in ("length", "rest"))
        return np.hstack([_vectors(table.column("vector")) * size, rest])

    corner = padded(sample) if len(sample) else np.zeros((1, 1))
    across = np.random.default_rng(0).normal(size=(corner.shape[1], deals * planes))
    heights = np.median(corner @ across, axis=0)

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            above = (padded(batch) @ across > heights).reshape(len(batch), deals, planes)
            cell = (above << np.arange(planes)).sum(axis=2)
            yield batch.append_column("cells", pa.array(list(cell), pa.list_(pa.int64())))

    some = known.select("node", "vector", "length", "rest")
    dealt = some.mapInArrow(cut, "node long, vector binary, length double, rest double, cells array<long>").select(
        F.posexplode("cells").alias("deal", "cell"), "node", "vector", "length", "rest"
    )
    parts = dealt.groupBy("deal", "cell").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("parts"))
    return dealt.join(parts, ["deal", "cell"]).withColumn("part", F.pmod(F.xxhash64("node", "deal"), "parts")).drop("parts")


def first_links(known: DataFrame, cells: int, degree: int) -> DataFrame:
    """Each node's nearest in its own cell of every deal."""

    def compare(table):
        ids, x = table.column("node").to_numpy(), _vectors(table.column("vector"))
        size, rest = (table.column(c).to_numpy() for c in ("length", "rest"))
        most = min(degree, len(ids) - 1)
        found = []
        for low in range(0, len(ids), 1024):
            score = closeness(x[low:low + 1024] @ x.T, (size[low:low + 1024], rest[low:low + 1024]), (size, rest))
            score[np.arange(len(score)), low + np.arange(len(score))] = -np.inf
            near = np.argpartition(-score, most - 1, axis=1)[:, :most] if most else np.zeros((len(score), 0), dtype=int)
            found.append((np.repeat(ids[low:low + 1024], most), ids[near].ravel(), np.take_along_axis(score, near, axis=1).ravel()))
        return _top(*map(np.concatenate, zip(*found)), degree)

    return dealt_to_cells(known, cells, DEALS).groupBy("deal", "cell", "part").applyInArrow(compare, LINK)


def proposals(around: DataFrame, known: DataFrame, floors: DataFrame, blocks: int, offers: int, most: int, query: bool) -> DataFrame:
    """Compare, around every pivot, the nodes that read with those offered; returns new links of the readers.

    ``around`` has columns pivot, part (of a pivot with many readers), node,
    reads, offered, fresh. Two nodes are compared if one of them is fresh there. ``floors`` has the score (column
    floor) that a link of an id must exceed; ids without one take any.
    """
    dealt = around.withColumn("block", F.pmod(F.xxhash64("pivot", "part"), F.lit(blocks)))
    needed = dealt.select("block", "node").distinct().join(known.select("node", "vector", "length", "rest"), "node").join(
        floors.withColumnRenamed("id", "node"), "node", "left"
    ).select(*(F.col(c).alias(f"needed_{c}") for c in ("block", "node", "vector", "length", "rest", "floor")))

    def compare(pairs, vectors):
        import pyarrow as pa

        ids = vectors.column("needed_node").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], _vectors(vectors.column("needed_vector"))[order]
        size, rest = (vectors.column(f"needed_{c}").to_numpy()[order] for c in ("length", "rest"))
        floor = vectors.column("needed_floor").fill_null(-np.inf).to_numpy()[order]
        pivot = pairs.column("pivot").to_numpy()
        by_pivot = np.argsort(pivot, kind="stable")
        at = np.searchsorted(ids, pairs.column("node").to_numpy())[by_pivot]
        reads, offered, fresh = (pairs.column(c).to_numpy()[by_pivot].astype(bool) for c in ("reads", "offered", "fresh"))
        old = np.zeros(len(ids), dtype=bool)
        ends = np.flatnonzero(np.diff(pivot[by_pivot], append=np.iinfo(np.int64).max))
        found, low = [], 0
        for high in (ends + 1).tolist():
            here, known_here = at[low:high], at[low:high][~fresh[low:high]]
            readers, others = np.unique(here[reads[low:high]]), np.unique(here[offered[low:high]])
            low = high
            if not len(readers) or not len(others) or len(known_here) == len(here):
                continue
            old[known_here] = True
            compared = old[readers][:, None] & old[others]
            old[known_here] = False
            score = x[readers] @ x[others].T
            if query:
                score = score * size[readers][:, None] * size[others]
            else:
                score = closeness(score, (size[readers], rest[readers]), (size[others], rest[others]))
            score[compared | (readers[:, None] == others) | (score <= floor[readers][:, None])] = -np.inf
            if offers < len(others):
                near = np.argpartition(-score, offers - 1, axis=1)[:, :offers]
                row, column = np.repeat(np.arange(len(readers)), offers), near.ravel()
            else:
                row, column = np.indices(score.shape).reshape(2, -1)
            value = score[row, column]
            better = value > -np.inf
            found.append((ids[readers[row[better]]], ids[others[column[better]]], value[better]))
        if not found:
            return pa.table({"id": np.zeros(0, np.int64), "node": np.zeros(0, np.int64), "score": np.zeros(0)})
        return _top(*map(np.concatenate, zip(*found)), most)

    return dealt.groupBy("block").cogroup(needed.groupBy("needed_block")).applyInArrow(compare, LINK)


def best(links: DataFrame, most: int, *flags: str) -> DataFrame:
    """The ``most`` best links of each id, each once."""
    once = links.repartition("id").groupBy("id", "node").agg(F.max("score").alias("score"), *(F.max(f).alias(f) for f in flags))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "node"))
    return once.withColumn("place", place).where(F.col("place") <= most)


def both_ways(links: DataFrame, degree: int, *flags: str) -> DataFrame:
    """(pivot, node): each node's neighbours and up to ``degree`` of those that have it as theirs, picked by hash."""
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("id", "node")))
    back = links.select("id", "node", *flags).withColumn("nth", place).where(F.col("nth") <= degree)
    return links.select(F.col("id").alias("pivot"), "node", *flags).unionAll(back.select(F.col("node").alias("pivot"), F.col("id").alias("node"), *flags))


def n_blocks(count: int) -> int:
    """Blocks that pivots are dealt to, for so many nodes."""
    return 1 if count <= BLOCK else max(MIN_BLOCKS, -(-count // BLOCK))


def neighbour_graph(known: DataFrame, count: int, degree: int = DEGREE, rounds: int | None = None) -> DataFrame:
    """Links (id, node, score) from every one of ``count`` nodes to about its ``degree`` nearest.

    Rounds go on until the graph has settled, or for ``rounds`` at most.
    """
    first, blocks = max(-(-count // BLOCK), min(FIRST_CELLS, count // FEWEST), 1), n_blocks(count)
    # Cells of different deals overlap, which ties all of them together.
    links = stage(best(first_links(known, first, degree), degree).drop("place").withColumn("old", F.lit(False)), "neighbour-links")
    done = 0
    while rounds is None or done < rounds:
        around = both_ways(links, degree, "old").select("pivot", F.lit(0).alias("part"), "node", F.lit(True).alias("reads"), F.lit(True).alias("offered"), (~F.col("old")).alias("fresh"))
        floors = links.groupBy("id").agg(F.min("score").alias("floor"))
        new = proposals(around, known, floors, blocks, OFFERS, degree, query=False).withColumn("old", F.lit(False))
        links = stage(best(links.withColumn("old", F.lit(True)).unionAll(new), degree, "old").drop("place"), "neighbour-links")
        done += 1
        if links.where("not old").count() <= SETTLED * degree * count:
            break
    return links.drop("old")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
    degree: int = DEGREE, rounds: int | None = None, beam: int = BEAM,
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query's vector.

    ``queries`` has ids of rows of ``vectors``; a query never finds itself.
    Columns: query_id, rank (from 1), ``id_column``, score (in double precision
    on the original vectors); ties go to the smaller id. Fewer rows where fewer
    vectors take part. Queries whose own vector takes no part have no rows.
    """
    known = nodes(vectors, id_column, vector_column, k + 1)
    count = known.count()
    links = neighbour_graph(known, count, degree, rounds)
    return _search(vectors, queries, known, links, n_blocks(count), k, id_column, vector_column, degree, beam)


def _search(vectors, queries, known, links, blocks, k, id_column, vector_column, degree, beam) -> DataFrame:
    original = vectors.select(F.col(id_column).alias("vid"), F.col(vector_column).cast("array<double>").alias("v")).distinct()
    asked = original.join(queries.select(F.col(id_column).alias("vid")).distinct(), "vid", "left_semi").withColumn("start", F.xxhash64("v"))
    asked = stage(asked.join(known.select(F.col("node").alias("start")), "start", "left_semi"), "queries")
    graph = stage(both_ways(links, 2 * degree).distinct(), "graph")
    starts = asked.select(F.col("start").alias("id")).distinct()
    pool = starts.select("id", F.col("id").alias("node"), F.lit(float("inf")).alias("score"), F.lit(False).alias("seen"))
    while not pool.where("not seen").isEmpty():
        fresh = pool.where("not seen").select(F.col("node").alias("pivot"), F.col("id").alias("node"))
        parts = fresh.groupBy("pivot").agg(F.ceil(F.count("*") / READERS).cast("int").alias("parts"))
        fresh = fresh.join(parts, "pivot").select("pivot", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node")
        near = graph.join(parts, "pivot").select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node")
        around = fresh.withColumns({"reads": F.lit(True), "offered": F.lit(False), "fresh": F.lit(True)}).unionAll(
            near.withColumns({"reads": F.lit(False), "offered": F.lit(True), "fresh": F.lit(True)})
        )
        floors = pool.groupBy("id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") >= beam).drop("n")
        new = proposals(around, known, floors, blocks, beam, beam, query=True).withColumn("seen", F.lit(False))
        pool = stage(best(pool.withColumn("seen", F.lit(True)).unionAll(new), beam, "seen"), "query-pool").drop("place")
    # More than k of the walk's best are scored again in double precision, so that rounding loses none.
    close = pool.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "node"))).where(F.col("place") <= 2 * k)
    found = close.join(known.select("node", "ids"), "node").select(F.col("id").alias("start"), F.explode("ids").alias(id_column))
    other = original.select(F.col("vid").alias(id_column), F.col("v").alias("w"))
    product = F.aggregate(F.zip_with("v", "w", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return (
        asked.select("start", F.col("vid").alias("query_id"), "v").join(found, "start").where(F.col(id_column) != F.col("query_id"))
        .join(other, id_column).select("query_id", id_column, product.alias("score")).distinct()
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
    )
