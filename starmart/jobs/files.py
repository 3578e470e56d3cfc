"""Jobs over the landing-folder and lake listing and the origin's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.tables import LAKE_PREFIX, LANDING_FOLDER, MANIFEST_YEAR, listing
from starmart.sources import listing as listings
from starmart.sources import origin


def scan_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files the raw load reads: directly in the landing folder, '.parquet' in any case."""
    return listings.landing_files(listing(spark, folder), LANDING_FOLDER)


def scan_lake_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Readable objects at any depth of the lake bucket; corrupt ones are logged and skipped."""
    files = listing(spark, folder)
    listings.log_corrupt_objects(files, LAKE_PREFIX)
    return listings.lake_objects(files, LAKE_PREFIX)


def unpublished_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed monthly extracts with no readable copy in the lake."""
    return listings.unpublished_extracts(listing(spark, folder), LANDING_FOLDER, LAKE_PREFIX)


def pending_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the year's manifest whose extract has not landed."""
    manifest = origin.month_manifest(spark, MANIFEST_YEAR)
    return origin.pending_extracts(manifest, listing(spark, folder), LANDING_FOLDER).select("month", "file_name")
