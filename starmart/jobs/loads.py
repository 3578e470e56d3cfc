"""Jobs that write tables: raw load, lake publishing, mart loads and backfill.

Each run writes into fresh locations below the session's shared
checkpoint folder and returns the written table or a small report of what
the load did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.tables import trips, trips_v2
from starmart.operators import conform
from starmart.plans import backfill, history, mart as marts, raw_load
from starmart.plans.workspace import fresh_location
from starmart.sources import lake
from starmart.sources.extracts import union_extracts
from starmart.spec import FACT_TABLE, MART_COLUMNS, MART_TABLES

RAW_COLUMNS = [
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee", "source_file", "row_index",
]
REPUBLISHED_MONTH = "2023-03"


def load_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both extract generations appended to a new raw table, read back."""
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [trips(spark, folder), trips_v2(spark, folder)], path)
    stored = raw_load.read_raw(spark, path)
    return stored.select(*[c for c in RAW_COLUMNS if c in stored.columns])


def publish_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Publish raw trips by source month, republish one month, report rows per month.

    Republishing replaces only that month's partition, so its rows are not
    doubled and no other month is touched.
    """
    path = fresh_location(spark, "lake")
    raw = trips(spark, folder)
    lake.publish_to_lake(raw, path)
    month = lake.with_source_month(raw).where(F.col("source_month") == REPUBLISHED_MONTH).drop("source_month")
    lake.publish_to_lake(month, path)
    return lake.month_sizes(lake.read_published(spark, path))


def load_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load dimensions and facts of the raw trips into an empty mart; rows added per table."""
    return marts.new_mart(spark).load(trips(spark, folder))


def rerun_load_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart load run twice over the same raw trips; the second run adds nothing."""
    mart = marts.new_mart(spark)
    raw = trips(spark, folder)
    first = {r["table_name"]: r["rows_added"] for r in mart.load(raw).collect()}
    second = {r["table_name"]: r["rows_added"] for r in mart.load(raw).collect()}
    rows = [(t, first[t], second[t]) for t in MART_TABLES]
    return spark.createDataFrame(rows, "table_name string, first_run long, second_run long")


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows appended by column name into an empty fact table, read back.

    The rows are supplied with their columns reversed to show that the
    append matches by name, not by position.
    """
    mart = marts.new_mart(spark)
    fact = conform.fact_rows(trips(spark, folder))
    mart.append_fact(fact.select(*reversed(MART_COLUMNS)))
    return mart.table(FACT_TABLE)


def fact_by_pickup_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows written partitioned by pickup month; rows stored per month."""
    mart = marts.new_mart(spark)
    mart.append_fact(conform.fact_rows(trips(spark, folder)))
    return mart.stored_fact().groupBy(marts.PARTITION).agg(F.count(F.lit(1)).alias("rows"))


def monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extracts loaded file by file, in name order, into an empty fact table.

    The raw rows are first stored partitioned by source file, so each
    iteration reads only its own file.
    """
    path = fresh_location(spark, "raw")
    raw_load.load_raw(spark, [trips(spark, folder)], path)
    mart = marts.new_mart(spark)
    return backfill.backfill_by_file(mart, raw_load.read_raw(spark, path))


def fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each fact, from the extracts of both generations added one after another."""
    raw, path = union_extracts([trips(spark, folder), trips_v2(spark, folder)]), fresh_location(spark, "history")
    for row in raw.select("source_file").distinct().orderBy("source_file").collect():
        history.add_extract(spark, path, raw, row[0])
    return history.fact_history(spark, path)
