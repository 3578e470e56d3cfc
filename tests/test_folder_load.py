"""Loading a landing folder run after run, restoring from a lake, and republished extracts, on made-up extracts."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.operators.conform import fact_rows
from starmart.plans import corrections, folder_load, raw_load
from starmart.plans.mart import new_mart
from starmart.plans.workspace import fresh_location
from starmart.sources import extracts, lake
from starmart.spec import FACT_TABLE
from tests.edge_rows import edge_frame
from tests.test_sources import _extract


def _log(frame):
    return {r.file_name: (r.status, r.run, r.rows_loaded) for r in frame.collect()}


def test_each_run_loads_only_new_files(spark, tmp_path):
    folder, path = tmp_path / "raw files+more", str(tmp_path / "table")
    folder.mkdir()
    pq.write_table(_extract("2024-01", 3), folder / "a.PARQUET")
    (folder / "broken.parquet").write_bytes(b"")
    (folder / "a.parquet.bak").write_bytes(b"not an extract")
    first = {"a.PARQUET": ("loaded", 1, 3), "broken.parquet": ("unreadable", None, 0)}
    assert _log(folder_load.load_folder(spark, str(folder), path)) == first
    assert _log(folder_load.load_folder(spark, str(folder), path)) == first
    pq.write_table(_extract("2024-03", 5, drifted=True), folder / "b.parquet")
    pq.write_table(_extract("2024-02", 2), folder / "broken.parquet")  # landed again, whole
    assert _log(folder_load.load_folder(spark, str(folder), path)) == {
        "a.PARQUET": ("loaded", 1, 3), "b.parquet": ("loaded", 2, 5), "broken.parquet": ("loaded", 2, 2)}
    raw = folder_load.read_runs(spark, path, [1, 2])
    assert (raw.count(), raw.where("cbd_congestion_fee = 0.75").count(), raw.where("isnan(airport_fee)").count()) == (10, 5, 0)


def test_interrupted_run_is_written_anew(spark, tmp_path):
    folder, path = tmp_path / "landing", str(tmp_path / "table")
    folder.mkdir()
    pq.write_table(_extract("2024-01", 3), folder / "a.parquet")
    # What a run leaves that stopped before its log: some rows, no entry.
    pq.write_table(_extract("2024-01", 1), tmp_path / "half")
    spark.read.parquet(str(tmp_path / "half")).write.parquet(f"{path}/run=1")
    assert folder_load.loaded_runs(spark, path) == []
    folder_load.load_folder(spark, str(folder), path)
    assert folder_load.read_runs(spark, path, [1]).count() == 3


def test_refresh_merges_only_new_runs(spark, tmp_path):
    folder, path = tmp_path / "landing", str(tmp_path / "table")
    raw = edge_frame(spark)
    mart = new_mart(spark)
    folder.mkdir()
    pq.write_table(raw.where("row_index <= 6").toArrow(), folder / "first.parquet")
    folder_load.monthly_refresh(mart, str(folder), path)
    pq.write_table(raw.where("row_index > 6").toArrow(), folder / "second.parquet")
    folder_load.load_folder(spark, str(folder), path)
    assert folder_load.merge_new_runs(mart, path) == [2]
    assert folder_load.merge_new_runs(mart, path) == []
    assert sorted(mart.table(FACT_TABLE).collect()) == sorted(fact_rows(raw).collect())


def test_narrower_file_first_keeps_fractions(spark, tmp_path):
    pq.write_table(pa.table({"extra": pa.array([1], pa.int64())}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"EXTRA": [1.5]}), tmp_path / "b.parquet")
    assert sorted(r.extra for r in extracts.read_folder(spark, str(tmp_path)).collect()) == [1.0, 1.5]


def test_lake_of_drifted_objects_logs_the_damaged_one(spark, tmp_path, caplog):
    bucket = tmp_path / "bucket"
    (bucket / "2024" / "01").mkdir(parents=True)
    pq.write_table(_extract("2024-01", 2), bucket / "2024" / "01" / "a.parquet")
    pq.write_table(_extract("2024-02", 3, drifted=True), bucket / "no-suffix")
    (bucket / "2024" / "broken.parquet").write_bytes(b"PAR1 but no more")
    with caplog.at_level(logging.WARNING):
        raw = lake.restore_raw(spark, str(bucket), str(tmp_path / "table"))
    counts = {r.object_path: r["count"] for r in raw.groupBy("object_path").count().collect()}
    assert counts == {"2024/01/a.parquet": 2, "no-suffix": 3}
    assert "2024/broken.parquet" in caplog.text


@pytest.mark.parametrize("keep, later_takes_over", [("row_index <> 1", False), ("false", True)])
def test_republished_extract_corrects_the_facts(spark, tmp_path, keep, later_takes_over):
    path = str(tmp_path / "table")
    first = edge_frame(spark).withColumn("source_file", F.lit("yellow_tripdata_2023-01.parquet"))
    # The later extract repeats the key of row 1 with another distance.
    later = first.where("row_index = 1").withColumn("trip_distance", F.lit(42.0)).withColumn("source_file", F.lit("yellow_tripdata_2023-02.parquet"))
    raw_load.load_raw(spark, [first, later], path)
    mart = new_mart(spark)
    mart.merge_facts(fact_rows(first.unionByName(later)))
    edition = first.where(keep)
    expected = sorted(fact_rows(edition.unionByName(later)).collect())
    for _ in range(2):
        corrections.replace_extract(mart, path, "yellow_tripdata_2023-01.parquet", edition)
        assert sorted(mart.table(FACT_TABLE).collect()) == expected
    # Another row of the first extract has the key of row 1 too; it comes before the later extract's.
    assert (42 in {float(r.trip_distance) for r in expected}) == later_takes_over
    logged = {r.source_file: r.rows for r in raw_load.load_log(spark, path).collect()}
    assert logged == {"yellow_tripdata_2023-01.parquet": edition.count(), "yellow_tripdata_2023-02.parquet": 1}


def test_rows_without_a_file_name_are_loaded_once(spark):
    rows = edge_frame(spark)
    unnamed = rows.where("row_index <= 2").withColumn("source_file", F.lit(None).cast("string"))
    other = rows.where("row_index = 5").withColumn("source_file", F.lit(None).cast("string"))
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [rows], path)
    for batch, new in (([rows, unnamed], 2), ([rows, unnamed], 0), ([unnamed.unionAll(other)], 1), ([other.unionAll(other)], 1)):
        assert [tuple(r) for r in raw_load.load_raw(spark, batch, path).collect()] == ([(None, new)] if new else [])
    stored = raw_load.read_raw(spark, path)
    assert sorted(r.row_index for r in stored.where("source_file is null").collect()) == [1, 2, 5, 5]
    assert stored.count() == rows.count() + 4
    assert {r.source_file: r.rows for r in raw_load.load_log(spark, path).collect()} == {None: 4, "yellow_tripdata_2023-01.parquet": rows.count()}


def test_replaced_extract_may_have_any_name_and_no_rows(spark):
    rows, name = edge_frame(spark).withColumn("source_file", F.lit("a:b +%.parquet")), "a:b +%.parquet"
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [rows, edge_frame(spark)], path)
    for edition in (rows.where("row_index = 3"), rows.limit(0), rows.where("row_index = 4")):
        raw_load.replace_file(spark, path, name, edition)
        stored = raw_load.read_raw(spark, path)
        assert sorted(r.row_index for r in stored.where(F.col("source_file") == name).collect()) == [r.row_index for r in edition.collect()]
        assert stored.where(F.col("source_file") != name).count() == 12


def test_missing_landing_folder_is_empty(spark):
    log = folder_load.load_folder(spark, fresh_location(spark, "landing"), fresh_location(spark, "raw"))
    assert log.count() == 0
