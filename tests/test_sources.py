"""Reading drifted extract folders, publishing to a lake, fetching from an origin."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.operators.quality import schema_drift
from starmart.sources import extracts, lake, listing, origin


def _extract(month: str, rows: int, drifted: bool = False) -> pa.Table:
    """A small made-up monthly extract; ``drifted`` uses the newer layout."""
    t0 = dt.datetime.fromisoformat(f"{month}-01T00:00:00")
    cols = {
        "VendorID": pa.array([1 + i % 2 for i in range(rows)], pa.int32() if drifted else pa.int64()),
        "tpep_pickup_datetime": pa.array([t0 + dt.timedelta(minutes=i) for i in range(rows)], pa.timestamp("us")),
        "RatecodeID": pa.array([1] * rows, pa.int64()) if drifted else pa.array([1.0] * rows, pa.float64()),
        "trip_distance": pa.array([float(i) for i in range(rows)], pa.float64()),
    }
    if drifted:
        cols = {"trip_distance": cols.pop("trip_distance"), **cols}
        cols["airport_fee"] = pa.array([0.0] * rows)
        cols["cbd_congestion_fee"] = pa.array([0.75] * rows)
    else:
        cols["Airport_fee"] = pa.array([float("nan")] + [0.0] * (rows - 1))
    return pa.table(cols)


def _landing(tmp_path):
    folder = tmp_path / "raw"
    (folder / "archive").mkdir(parents=True)
    pq.write_table(_extract("2024-01", 3), folder / "yellow_tripdata_2024-01.parquet")
    pq.write_table(_extract("2024-02", 4), folder / "yellow_tripdata_2024-02.PARQUET")
    pq.write_table(_extract("2024-03", 5, drifted=True), folder / "yellow_tripdata_2024-03.parquet")
    pq.write_table(_extract("2023-12", 7), folder / "archive" / "yellow_tripdata_2023-12.parquet")
    (folder / "README.txt").write_text("not an extract\n")
    return folder


def test_folder_read_takes_monthly_files_of_any_suffix_case_only(spark, tmp_path):
    folder = _landing(tmp_path)
    files = extracts.list_folder(spark, str(folder)).collect()
    assert sorted(os.path.basename(r.path) for r in files) == [
        "yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.PARQUET", "yellow_tripdata_2024-03.parquet"]
    raw = extracts.read_folder(spark, str(folder))
    counts = {r.source_file: r["count"] for r in raw.groupBy("source_file").count().collect()}
    assert counts == {"yellow_tripdata_2024-01.parquet": 3, "yellow_tripdata_2024-02.PARQUET": 4,
                      "yellow_tripdata_2024-03.parquet": 5}


def test_drifted_files_stack_by_lower_name(spark, tmp_path):
    raw = extracts.read_folder(spark, str(_landing(tmp_path)))
    types = dict(raw.dtypes)
    assert types["vendorid"] == "bigint" and types["ratecodeid"] == "double"
    assert "cbd_congestion_fee" in raw.columns and "airport_fee" in raw.columns
    extra = {r.source_file: r.n for r in raw.groupBy("source_file").agg(F.count("cbd_congestion_fee").alias("n")).collect()}
    assert extra["yellow_tripdata_2024-03.parquet"] == 5 and extra["yellow_tripdata_2024-01.parquet"] == 0
    assert raw.where(F.isnan("airport_fee")).count() == 2  # NaN is kept by the union
    first = raw.where("source_file = 'yellow_tripdata_2024-01.parquet'").orderBy("row_index").first()
    assert first.row_index == 0


def test_union_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([(1, 2.0)], "A bigint, b double")
    b = spark.createDataFrame([(3.0, 4, 5)], "c double, a int, B bigint")
    out = extracts.union_extracts([a, b])
    assert out.columns == ["a", "b", "c"]
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "double"}
    assert sorted(map(tuple, out.collect())) == [(1, 2.0, None), (4, 5.0, 3.0)]


def test_schema_drift_flags_type_and_presence():
    from pyspark.sql import types as T

    old = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("x", T.DoubleType())])
    new = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("vendorid", T.IntegerType()),
                        T.StructField("y", T.DoubleType())])
    rows = {r[0]: r for r in schema_drift(old, new)}
    assert rows["vendorid"] == ("vendorid", "bigint", "int", 1, 2, True)
    assert rows["x"] == ("x", "double", "double", 2, 1, False)
    assert rows["y"] == ("y", None, "double", None, 3, True)


def test_republishing_a_month_replaces_only_that_month(spark, tmp_path):
    rows = [(f"yellow_tripdata_2023-0{m}.parquet", i) for m in (1, 2) for i in range(3)]
    raw = spark.createDataFrame(rows, "source_file string, row_index bigint")
    path = str(tmp_path / "lake")
    lake.publish_to_lake(raw, path)
    lake.publish_to_lake(raw.where("source_file like '%2023-02%'"), path)
    sizes = {r.source_month: r.rows for r in lake.month_sizes(lake.read_published(spark, path)).collect()}
    assert sizes == {"2023-01": 3, "2023-02": 3}
    assert sorted(p for p in os.listdir(path) if not p.startswith(("_", "."))) == ["source_month=2023-01", "source_month=2023-02"]


def test_a_small_month_is_published_as_one_file(spark, tmp_path):
    rows = [(f"yellow_tripdata_2023-0{m}.parquet", i) for m in (1, 2) for i in range(40)]
    raw = spark.createDataFrame(rows, "source_file string, row_index bigint").repartition(4)
    lake.publish_to_lake(raw, str(tmp_path / "lake"))
    files = {m.name: len(list(m.glob("*.parquet"))) for m in (tmp_path / "lake").glob("source_month=*")}
    assert files == {"source_month=2023-01": 1, "source_month=2023-02": 1}


def test_lake_read_is_recursive_and_skips_corrupt_objects(spark, tmp_path):
    root = tmp_path / "bucket"
    (root / "2023" / "01").mkdir(parents=True)
    (root / "backfill" / "a" / "b").mkdir(parents=True)
    pq.write_table(_extract("2023-01", 2), root / "2023" / "01" / "yellow_tripdata_2023-01.parquet")
    pq.write_table(_extract("2023-02", 3), root / "backfill" / "a" / "b" / "yellow_tripdata_2023-02.parquet")
    (root / "2023" / "01" / "broken.parquet").write_bytes(b"")
    assert lake.read_lake(spark, str(root)).count() == 5


def test_listing_rules(spark):
    # A made-up listing of a landing folder and a bucket.
    rows = [
        ("data/raw/", True, None), ("data/raw/a_2023-01.parquet", False, 5), ("data/raw/b.PARQUET", False, 0),
        ("data/raw/c.parquet.part", False, 5), ("data/raw/sub/d.parquet", False, 5),
        ("s3a://bkt/", True, None), ("s3a://bkt/x/y/z.parquet", False, 9), ("s3a://bkt/_SUCCESS", False, 0),
        ("s3a://bkt/n", False, None),
    ]
    files = spark.createDataFrame(rows, "path string, is_dir boolean, size_bytes bigint")
    assert sorted(r.path for r in listing.landing_files(files, "data/raw/").collect()) == [
        "data/raw/a_2023-01.parquet", "data/raw/b.PARQUET"]
    assert [r.path for r in listing.lake_objects(files, "s3a://bkt/").collect()] == ["s3a://bkt/x/y/z.parquet"]
    assert listing.log_corrupt_objects(files, "s3a://bkt/") == 2


def test_fetch_lands_files_and_rerun_fetches_nothing(spark, tmp_path):
    source = tmp_path / "origin"
    source.mkdir()
    for m in ("01", "03"):
        (source / f"yellow_tripdata_2023-{m}.parquet").write_bytes(b"x" * (100 + int(m)))
    dest = tmp_path / "landing"
    dest.mkdir()
    manifest = origin.month_manifest(spark, 2023, 1, 3, base_url=f"file://{source}/")

    def landed():
        files = extracts.list_folder(spark, str(dest), glob=None)
        return files.withColumn("path", F.regexp_replace("path", "^file:", ""))

    first = {r.file_name[-10:-8]: (r.status, r.bytes) for r in
             origin.ingest_extracts(manifest, landed(), str(dest), str(dest)).collect()}
    assert first == {"01": ("fetched", 101), "02": ("missing", None), "03": ("fetched", 103)}
    assert sorted(os.listdir(dest)) == ["yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-03.parquet"]
    second = {r.file_name[-10:-8]: r.status for r in
              origin.ingest_extracts(manifest, landed(), str(dest), str(dest)).collect()}
    assert second == {"01": "landed", "02": "missing", "03": "landed"}


def test_pending_compares_exact_names(spark):
    # A made-up landing folder listing.
    files = spark.createDataFrame(
        [("data/raw/yellow_tripdata_2023-01.parquet", False), ("data/raw/yellow_tripdata_2023-02.PARQUET", False),
         ("data/raw/yellow_tripdata_2023-03.parquet.part", False)], "path string, is_dir boolean")
    manifest = origin.month_manifest(spark, 2023, 1, 3)
    assert sorted(r.month for r in origin.pending_extracts(manifest, files, "data/raw").collect()) == ["2023-02", "2023-03"]
