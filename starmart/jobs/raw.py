"""Jobs over the raw extracts: conforming steps, casts, labels and quality views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import checked_int, checked_measure
from starmart.functions.labels import payment_label as payment_label_of
from starmart.functions.labels import vendor_label as vendor_label_of
from starmart.jobs.tables import MANIFEST_YEAR, ROW_CAP, stored_fact, trips, trips_v2
from starmart.operators import conform, demand, dimensions, quality, routes
from starmart.plans.quarantine import quarantine_rejected
from starmart.plans.workspace import fresh_location
from starmart.sources.extracts import file_row_counts, union_extracts
from starmart.spec import ARRIVAL, KEY, MART_COLUMNS, MEASURES



def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with every column name lower-cased, nothing else changed."""
    return conform.lowercase_columns(trips(spark, folder))


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, lower-cased names, with NaN stored as NULL in every double column."""
    return conform.nan_to_null(conform.lowercase_columns(trips(spark, folder)))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 mart columns of the raw rows under mart names, raw types and values."""
    return conform.project_rename(trips(spark, folder))


def filter_key_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Location pairs of raw rows where both locations are present."""
    rows = conform.project_rename(trips(spark, folder))
    return conform.filter_key_not_null(rows, ["pulocationid", "dolocationid"]).select("pulocationid", "dolocationid")


def filter_complete_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose 17 mart columns are all present, with their arrival columns."""
    rows = conform.project_rename(trips(spark, folder), ARRIVAL)
    return conform.filter_complete_trips(rows)


def cap_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 500 complete raw rows in arrival order (file, then row)."""
    rows = conform.filter_complete_trips(conform.project_rename(trips(spark, folder), ARRIVAL))
    return conform.cap_source_rows(rows, ROW_CAP)


def cast_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off as zone-less wall-clock timestamps, per raw row."""
    rows = conform.conformed(trips(spark, folder))
    return conform.type_columns(rows.select(*ARRIVAL, "pickup_datetime", "dropoff_datetime"))


def cast_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The five codes of every raw row as checked 32-bit integers."""
    rows = conform.conformed(trips(spark, folder))
    order = ["vendorid", "ratecodeid", "pulocationid", "dolocationid", "payment_type"]
    return rows.select(*ARRIVAL, *[checked_int(c).alias(c) for c in order])


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The ten measures of every raw row as checked ``decimal(38,3)``."""
    rows = conform.conformed(trips(spark, folder))
    return rows.select(*ARRIVAL, *[checked_measure(c).alias(c) for c in MEASURES])


def vendor_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw vendor code, NULL included, with its display label."""
    codes = conform.project_rename(trips(spark, folder)).select("vendorid").distinct()
    return codes.select("vendorid", vendor_label_of(F.col("vendorid")).alias("vendor_label"))


def payment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw payment code, NULL included, with its display label."""
    codes = conform.project_rename(trips(spark, folder)).select("payment_type").distinct()
    return codes.select("payment_type", payment_label_of(F.col("payment_type")).alias("payment_label"))


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One complete raw row per key, the first to arrive, with its file and row index."""
    rows = conform.filter_complete_trips(conform.conformed(trips(spark, folder)))
    first = conform.first_arrival_per_key(rows, KEY, ARRIVAL, keep_order=True)
    return first.select(*MART_COLUMNS, *ARRIVAL)


def union_monthly_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Both extract generations stacked by lower-cased name, NULL where a column is absent."""
    return union_extracts([trips(spark, folder), trips_v2(spark, folder)])


def ingest_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landed file of both generations, plus a total row."""
    files = trips(spark, folder).select("source_file").unionAll(trips_v2(spark, folder).select("source_file"))
    return file_row_counts(files)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column names, positions and types of the two generations, drift flagged."""
    rows = quality.schema_drift(trips(spark, folder).schema, trips_v2(spark, folder).schema)
    return spark.createDataFrame(rows, quality.SCHEMA_DRIFT_SCHEMA)


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw row identities (file, row index) loaded more than once."""
    return quality.repeated_rows(trips(spark, folder))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per file whose pickup month is not the file's month."""
    return quality.late_rows(trips(spark, folder))


def late_rows_by_month_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per file by how many months their pickup lies from the file's month."""
    return quality.month_gaps(trips(spark, folder))


def rejected_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the fact load skips, naming their missing mart columns, as a written quarantine table."""
    return quarantine_rejected(trips(spark, folder), fresh_location(spark, "quarantine"))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys whose complete raw rows disagree on the rounded measures."""
    return quality.key_conflicts(conform.conformed(trips(spark, folder)))


def approx_distinct_dim_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated size of each dimension, from sketches in one pass."""
    return dimensions.approx_dimension_sizes(conform.conformed(trips(spark, folder)))




def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds with the charges they cancel: trips of one key and amount that were both charged and refunded."""
    return quality.matched_refunds(trips(spark, folder))


def account_for_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of both generations per file: copies, incomplete, repeated keys, already stored, and new facts."""
    raw = union_extracts([trips(spark, folder), trips_v2(spark, folder)])
    return quality.row_outcomes(raw, stored_fact(spark, folder))


def double_billed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Charges that nearly equal an earlier one of the same vendor and route, with the earliest such charge."""
    return routes.double_billed(trips(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips per pickup location on each day of the week after the year of the extracts."""
    complete = conform.filter_complete_trips(conform.conformed(trips(spark, folder)))
    different = conform.type_columns(complete.select(*KEY), KEY).distinct()
    return demand.expected_trips(different, date(MANIFEST_YEAR, 1, 1), date(MANIFEST_YEAR, 12, 31))
