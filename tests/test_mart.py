"""Loading the stored mart: reruns, refused loads, merges and backfills."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import conform
from starmart.plans import backfill, raw_load, workspace
from starmart.plans.mart import MartIntegrityError, in_months, new_mart
from starmart.plans.workspace import fresh_location
from starmart.spec import FACT_TABLE, MART_TABLES, MEASURES
from tests.edge_rows import EDGE, edge_frame


def _counts(df):
    return {r.table_name: r.rows_added for r in df.collect()}


def test_second_load_adds_nothing(spark):
    mart = new_mart(spark)
    first = _counts(mart.load(edge_frame(spark)))
    assert first == {"dim_time": 8, "dim_location": 2, "dim_vendor": 3, "dim_rate": 3, "dim_payment": 8,
                     "fact_trip": 6}
    assert _counts(mart.load(edge_frame(spark))) == {t: 0 for t in MART_TABLES}
    assert mart.table(FACT_TABLE).count() == 6
    assert mart.table(FACT_TABLE).columns == list(conform.fact_rows(edge_frame(spark)).columns)


def test_batches_in_arrival_order_equal_one_batch(spark):
    mart = new_mart(spark)
    mart.load(edge_frame(spark, EDGE[:5]))
    assert mart.table(FACT_TABLE).count() == 3
    mart.load(edge_frame(spark))
    mart.load(edge_frame(spark))
    once = new_mart(spark)
    once.load(edge_frame(spark))
    assert sorted(mart.table(FACT_TABLE).collect()) == sorted(once.table(FACT_TABLE).collect())


def test_load_stages_measures_as_doubles_and_stores_decimals(spark, monkeypatch):
    staged = {}

    def recorded(df, label, path=None):
        staged[label] = dict(df.dtypes)
        return workspace.stage(df, label, path)

    monkeypatch.setattr("starmart.plans.mart.stage", recorded)
    mart = new_mart(spark)
    mart.load(edge_frame(spark))
    assert {staged[FACT_TABLE][c] for c in MEASURES} == {"double"}
    assert sorted(mart.table(FACT_TABLE).collect()) == sorted(conform.fact_rows(edge_frame(spark)).collect())


def test_rows_of_given_pickup_months(spark):
    rows = edge_frame(spark).select("row_index", F.expr("add_months(DATE'2023-01-15', row_index)").cast("timestamp_ntz").alias("Tpep_Pickup_Datetime"))
    assert sorted(r.row_index for r in in_months(rows, ["2023-03", "2024-01"]).collect()) == [2, 12]
    assert in_months(rows, []).count() == 0


def test_violating_load_writes_nothing(spark, monkeypatch):
    from starmart.jobs.fact import capped_dimensions

    mart = new_mart(spark)
    raw = edge_frame(spark)
    # Dimensions of each one's first five rows lack members that later fact rows use.
    monkeypatch.setattr("starmart.plans.mart.stored_dimensions", lambda rows: capped_dimensions(raw, 5))
    with pytest.raises(MartIntegrityError):
        mart.load(raw)
    assert all(mart.table(t).count() == 0 for t in MART_TABLES)


def test_merge_keeps_stored_rows_and_rerun_adds_nothing(spark):
    mart = new_mart(spark)
    fact = conform.fact_rows(edge_frame(spark))
    stored = fact.where("vendorid = 2").withColumn("fare_amount", F.lit(7).cast("decimal(38,3)"))
    mart.append_fact(stored)
    added = mart.merge_facts(fact)
    assert added == 3
    assert mart.merge_facts(fact) == 0
    rows = mart.table(FACT_TABLE)
    assert rows.count() == 6
    assert {r.fare_amount for r in rows.where("vendorid = 2").collect()} == {7}


def test_backfill_by_file_equals_fact_rows(spark):
    raw = edge_frame(spark).withColumn(
        "source_file", F.when(F.col("row_index") % 2 == 0, "yellow_tripdata_2023-02.parquet")
        .otherwise("yellow_tripdata_2023-01.parquet"))
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [raw], path)
    mart = new_mart(spark)
    report = backfill.backfill_by_file(mart, raw_load.read_raw(spark, path)).orderBy("source_file").collect()
    assert [r.source_file for r in report] == ["yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-02.parquet"]
    expected = conform.fact_rows(raw)
    assert report[-1].fact_rows_after == expected.count()
    assert sorted(mart.table(FACT_TABLE).collect()) == sorted(expected.collect())


def test_raw_load_resume_appends_each_file_once(spark):
    raw = edge_frame(spark).withColumn(
        "source_file", F.concat(F.lit("yellow_tripdata_2023-"), F.lpad((F.col("row_index") % 3 + 1).cast("string"), 2, "0"),
                                F.lit(".parquet")))
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [raw.where("source_file like '%-01%'")], path)
    added = {r.source_file: r.rows for r in raw_load.load_raw(spark, [raw], path).collect()}
    assert set(added) == {"yellow_tripdata_2023-02.parquet", "yellow_tripdata_2023-03.parquet"}
    assert raw_load.load_raw(spark, [raw], path).count() == 0
    stored = raw_load.read_raw(spark, path)
    assert stored.count() == 12
    assert stored.where(F.col("trip_distance").isNull()).count() == 1  # NaN stored as NULL


def test_creating_an_existing_star_fails_unless_asked_not_to(spark):
    from pyspark.errors import AnalysisException

    mart = new_mart(spark)
    with pytest.raises(AnalysisException):
        mart.create()
    mart.create(if_not_exists=True)
    assert [mart.table(t).count() for t in MART_TABLES] == [0] * 6


def test_insert_select_matches_columns_by_name(spark):
    from starmart.plans.mart import insert_select

    mart = new_mart(spark)
    dim = spark.createDataFrame([(2, 1)], "dolocationid int, pulocationid int")
    insert_select(dim, mart.name("dim_location"))
    assert mart.table("dim_location").collect()[0].asDict() == {"pulocationid": 1, "dolocationid": 2}


def test_interrupted_raw_load_is_replaced_and_counted(spark):
    raw = edge_frame(spark).withColumn("source_file", F.lit("yellow_tripdata_2023-01.parquet"))
    path = fresh_location(spark, "raw")
    # Half a file, as a load leaves it that stopped before it was logged.
    conform.lowercase_columns(raw.limit(3)).write.partitionBy("source_file").parquet(path)
    raw_load.load_raw(spark, [raw], path)
    assert raw_load.read_raw(spark, path).count() == raw.count()
    assert [tuple(r) for r in raw_load.load_log(spark, path).collect()] == [("yellow_tripdata_2023-01.parquet", raw.count())]


def test_later_fractions_survive_an_integer_column(spark):
    first = spark.createDataFrame([(1, "a.parquet")], "passenger_count long, source_file string")
    later = spark.createDataFrame([(1.5, "b.parquet")], "passenger_count double, source_file string")
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [first, later], path)
    assert sorted(r.passenger_count for r in raw_load.read_raw(spark, path).collect()) == [1.0, 1.5]
    narrow = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [first], narrow)
    with pytest.raises(Exception, match="does not fit"):
        raw_load.load_raw(spark, [later], narrow)
