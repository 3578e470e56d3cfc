"""The operators applied to whole tables, and the pipeline over them, on small tables made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import quality_rules, queries, simhash
from starmart.plans.workspace import fresh_location

WORDS = "the and of to in it was with that house river tree walked green morning wind stone bread table garden under light".split()


@pytest.fixture(scope="module")
def folder(spark):
    """Good documents 0 to 119, junk 120 to 179, a copy and a near copy of document 7, and texts without words."""
    rng = random.Random(3)
    good = [" ".join(rng.choices(WORDS, k=150)).capitalize() + "." for _ in range(120)]
    junk = [" ".join(f"{w}$$$#" for w in rng.choices(WORDS, k=90)) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(good + junk)]
    rows += [(200, good[7], "en", None, None), (201, good[7].replace("The", "the") + " ", None, "s1", 5), (202, None, None, None, None), (203, "", "en", "s2", 0)]
    path = fresh_location(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, good[3][:200]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def test_a_quarter_is_held_out_by_checksum(spark, folder):
    path, texts = folder
    rows = queries.scored_documents(spark, path).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    apart = [r.predicted == (r.doc_id < 120) for r in rows if r.held_out and r.doc_id < 180]
    assert np.mean(apart) > 0.95 and all(r.predicted == (r.score >= 0.7) for r in rows)


def test_decoded_digests_are_those_of_the_texts(spark, folder):
    path, texts = folder
    found = queries.encoded_documents(spark, path).collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert {r.ids_sha256 for r in found if not r.n_tokens} == {hashlib.sha256(b"").hexdigest()}


def test_shards_and_matches_cover_the_tables(spark, folder):
    path, texts = folder
    shards = queries.sharded_documents(spark, path).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in shards} == {i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {r.shard for r in shards} == set(range(24))
    best = queries.benchmark_matches(spark, path).orderBy("rank").collect()
    assert best[0].item_id == 1 and [r["rank"] for r in best] == list(range(1, 51))


def test_filters_keep_columns_of_any_name(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id < 200 or doc_id = 202")
    names = ("lang_", "_lang", "usual_classes", "_usual_common", "row", "key", "kept", "_row", "component_id", "fingerprint", "id")
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for kept in (quality_rules.kept_documents(docs), simhash.without_near_duplicates(docs)):
        assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
        rows = kept.collect()
        assert len(rows) >= 120 and all(r[n] == f"{n}{r.doc_id}" and r.text == (texts[r.doc_id] or None) for r in rows for n in names)


def test_pipeline_packs_each_good_document_once(spark, folder):
    path, texts = folder
    rows = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} == set(range(120)) and len(rows) == 120
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
