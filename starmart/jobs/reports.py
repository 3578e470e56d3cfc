"""Jobs over the stored fact table: the figures' data and related aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.tables import STORED_FACT, stored_fact
from starmart.operators import integrity, reports, routes
from starmart.plans import network
from starmart.plans.workspace import fresh_location, fresh_name


def trips_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per vendor, all vendors."""
    return reports.trips_by_vendor(stored_fact(spark, folder))


def vendor_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per vendor under the comparison figure's ``course_count`` name."""
    return reports.trips_by_vendor(stored_fact(spark, folder), alias="course_count")


def trips_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per payment code."""
    return reports.trips_by_payment_type(stored_fact(spark, folder))


def avg_distance_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored trip distance of vendors 1 and 2."""
    return reports.avg_distance_by_vendor(stored_fact(spark, folder))


def filter_vendor_in(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows of vendors 1 and 2, unchanged."""
    return reports.filter_vendor_in(stored_fact(spark, folder))


def report_vendor_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 1 data: labelled trip counts per vendor."""
    return reports.report_vendor_trips(stored_fact(spark, folder))


def report_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 2 data: labelled trip counts per payment code, with legend text."""
    return reports.report_payment_mix(stored_fact(spark, folder))


def report_vendor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 3 data: trip count and mean distance per vendor, label and colour."""
    return reports.report_vendor_comparison(stored_fact(spark, folder))


def reports_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The three figures' tables from one read of the stored fact table."""
    return reports.reports_bundle(stored_fact(spark, folder))


def trips_by_location_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per directed pickup and drop-off location pair."""
    return reports.trips_by_location_pair(stored_fact(spark, folder))


def trips_by_vendor_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per vendor and pickup month."""
    return reports.trips_by_vendor_and_month(stored_fact(spark, folder))


def trips_by_pickup_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips and mean distance per vendor and hour of day of pickup."""
    return reports.trips_by_pickup_hour(stored_fact(spark, folder))


def approx_distance_quantiles_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of stored trip distance per vendor."""
    return reports.distance_quantiles_by_vendor(stored_fact(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact keys that repeat or have a NULL part, with their row counts."""
    return integrity.primary_key_violations(stored_fact(spark, folder))


def scan_mart_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table read by its qualified name, ``<database>.stored_fact``.

    The table's files are attached to the catalog as an external table
    (nothing is copied) of a new database, then read by name.
    """
    path = f"{folder.rstrip('/')}/{STORED_FACT}.parquet"
    database = fresh_name("mart")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_location(spark, database)}'")
    spark.sql(f"CREATE TABLE {database}.{STORED_FACT} USING parquet LOCATION '{path}'")
    return spark.table(f"{database}.{STORED_FACT}")


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips and money by pickup month, vendor and payment type, with all subtotals and the grand total."""
    return reports.revenue_summary(stored_fact(spark, folder))


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Most stored trips that each vendor had under way at one moment of each day, and when."""
    return reports.peak_trips_in_progress(stored_fact(spark, folder))


def unusual_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips whose fare is far from what their route usually costs."""
    return routes.unusual_fares(stored_fact(spark, folder))


def next_pickup_after_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored trip with the same vendor's next pickup where it ended, and how long that took."""
    return routes.next_pickups(stored_fact(spark, folder))


def location_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The share of all moves that end at each location if cabs keep moving as stored."""
    return network.location_importance(stored_fact(spark, folder))
