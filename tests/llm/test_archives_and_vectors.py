"""ARC conversion as a round trip, and nearest neighbours against all pairs. All content is made up for the tests."""

import gzip

import numpy as np

from starmart.llm import neighbours, warc

HTTP = "HTTP/1.1 200 OK\r\nX-Id: {}\r\n\r\n"


def arc(version, captures):
    names = "URL IP-address Archive-date Content-type Archive-length" if version == 1 else \
        "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    more = "" if version == 1 else "200 - - 0 a.arc "
    first = f"{version} 0 test\n{names}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 2001 text/plain {more}{len(first)}\n".encode() + first + b"\n"
    for number, payload in captures:
        block = (HTTP.format(number).encode() if number is not None else b"") + payload
        out += f"http://x/{number} 1.2.3.4 20010203040506 text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def test_arc_archives_become_warc_with_revisits(spark, tmp_path):
    long, short = b"same \r\n\r\n" * 20, b"short"
    (tmp_path / "1.arc.gz").write_bytes(gzip.compress(arc(1, [(7, long), (3, short), (4, short), (9, b"")])))
    (tmp_path / "2.arc").write_bytes(arc(2, [(5, long), (8, long), (5, b"WARC/1.1\n" * 30)]))
    (tmp_path / "3.arc").write_bytes(arc(2, []))
    files = spark.createDataFrame([(f"{tmp_path}/{n}",) for n in ("1.arc.gz", "2.arc", "3.arc")], "path string")
    (tmp_path / "4.arc").write_bytes(arc(1, [(-5, b"negative " * 20), (2, b"negative " * 20), (None, b"negative " * 20)]))
    files = files.unionAll(spark.createDataFrame([(f"{tmp_path}/4.arc",)], "path string"))
    written = warc.convert(files, "X-Id")
    found = {(r.number, r.payload_bytes, r.record_type, r.refers_to) for r in warc.captures_by_number(written, "X-Id").collect()}
    assert found == {
        (5, 180, "response", None), (7, 180, "revisit", 5), (8, 180, "revisit", 5), (3, 5, "response", None), (4, 5, "response", None),
        (9, 0, "response", None), (5, 270, "response", None), (-5, 180, "response", None), (2, 180, "revisit", -5), (None, 180, "revisit", -5),
    }
    record = warc.records(written).where("uri = 'http://x/7'").first()
    assert record.date == "2001-02-03T04:05:06Z" and record.record_id.startswith("<urn:uuid:")
    assert warc.convert(files.limit(0), "X-Id").count() == 0


def recall(spark, n, **options):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(n, 16)) * rng.uniform(0.5, 1.5, (n, 1))
    x[n // 2:n // 2 + 30] = x[3]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 1, [0.0] * 16), (n + 2, [float("nan")] * 16), (n + 3, [None] * 16), (n + 4, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), **options).toPandas()
    hits, queries = 0, range(0, n, 20)
    for q in queries:
        score = x @ x[q]
        score[q] = -np.inf
        near = found[found.query_id == q].sort_values("rank")
        expected = np.lexsort((np.arange(n), -score))[:20]
        assert list(near["rank"]) == list(range(1, len(expected) + 1 - (n <= 20)))
        assert np.allclose(near.score, score[near.vec_id])
        hits += len(set(near.vec_id) & set(expected.tolist()))
    return hits / (len(queries) * min(20, n - 1))


def test_one_block_finds_nearly_all(spark):
    assert recall(spark, 600) > 0.97


def test_graph_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    assert recall(spark, 1200, rounds=3, beam=150) >= 0.9


def share_of_true_links(spark, x, degree):
    """How many of the ``degree`` nearest of all but the last vector the graph links."""
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    known = neighbours.nodes(vectors, "vec_id", "embedding", 1)
    number = {r.node: r.ids[0] for r in known.collect()}
    links = {(number[r.id], number[r.node]) for r in neighbours.neighbour_graph(known, len(x), degree).collect()}
    apart = ((x[:-1, None] - x[None, :-1]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1)[:, :degree]
    return np.mean([(i, j) in links for i, row in enumerate(near.tolist()) for j in row])


def test_one_long_vector_leaves_the_links_of_others(spark):
    x = np.random.default_rng(4).normal(size=(500, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[-1] *= 1e5
    assert share_of_true_links(spark, x, 24) > 0.99


def test_graph_is_joined_until_it_settles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    x = np.random.default_rng(6).normal(size=(2000, 12))
    assert share_of_true_links(spark, x, 5) > 0.42


def test_crowded_cells_are_dealt_to_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    x = np.random.default_rng(8).normal(size=(1200, 8))
    x[:600] = x[0] + x[:600] * 1e-3  # half of all vectors lie together
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    known = neighbours.nodes(vectors, "vec_id", "embedding", 1)
    dealt = neighbours.dealt_to_cells(known, 16, 2).groupBy("deal", "cell", "part").count().toPandas()
    assert dealt.groupby("deal")["count"].sum().to_dict() == {0: 1200, 1: 1200}
    assert dealt["count"].max() < 200


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
