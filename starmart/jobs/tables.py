"""Reading the input tables by name, and the reference SQL kept beside the jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TRIPS = "trip_records"
TRIPS_V2 = "trip_records_v2"
STORED_FACT = "stored_fact"
CATALOG = "extract_catalog"
LISTING = "landing_listing"

# Paths of the landing folder and the lake bucket inside the listing.
LANDING_FOLDER = "data/raw/"
LAKE_PREFIX = "s3a://lake-bucket/"
MANIFEST_YEAR = 2023

# Rows that the jobs on capped loads take.
ROW_CAP = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPS)


def trips_v2(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPS_V2)


def stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_FACT)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) that states what the job ``name`` returns."""
    return (_SQL / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql"))
