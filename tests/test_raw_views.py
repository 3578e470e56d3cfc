"""Quality views, counts and reports of a few made-up rows, with results worked out by hand."""

import datetime as dt
import math

import pytest

from starmart.operators import conform, dimensions, integrity, quality, reports
from starmart.sources.extracts import file_row_counts
from starmart.sources.listing import unpublished_extracts
from tests.edge_rows import EDGE, T0, edge_frame

JANUARY, FEBRUARY = "yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-02.parquet"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(spark):
    """Pickups of two files: one row loaded twice, one of the month before, one of a wrong year, one without a time."""
    rows = [
        (dt.datetime(2023, 1, 5), JANUARY, 1),
        (dt.datetime(2023, 1, 5), JANUARY, 1),
        (dt.datetime(2022, 12, 31, 23, 59), JANUARY, 2),
        (None, JANUARY, 3),
        (dt.datetime(2023, 2, 1), FEBRUARY, 1),
        (dt.datetime(2002, 2, 1), FEBRUARY, 2),
    ]
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, source_file string, row_index long")


def test_rows_per_file_and_in_total(arrivals):
    found = {r.source_file: (r.files, r.rows) for r in file_row_counts(arrivals).collect()}
    assert found == {JANUARY: (1, 4), FEBRUARY: (1, 2), None: (2, 6)}


def test_rows_loaded_twice(arrivals):
    assert rows_of(quality.repeated_rows(arrivals)) == [(JANUARY, 1, 2)]


def test_late_rows(arrivals):
    found = {(r.source_file, r.pickup_month): r.rows for r in quality.late_rows(arrivals).collect()}
    assert found == {(JANUARY, "2022-12"): 1, (JANUARY, None): 1, (FEBRUARY, "2002-02"): 1}


def test_month_gaps(arrivals):
    assert rows_of(quality.month_gaps(arrivals)) == [
        (JANUARY, -1, 1), (JANUARY, 0, 2), (FEBRUARY, -252, 1), (FEBRUARY, 0, 1),
    ]


def test_key_conflicts_count_rounded_versions(spark):
    """Rows 1 and 2 share a key and differ in distance; a repeat of row 1, also one off by less than half a thousandth, is no version."""
    first = EDGE[0]
    repeats = [(20, *first[1:]), (21, *first[1:8], 1.0004, *first[9:])]
    # Row 3's key again, with the same distance once rounded.
    same = (22, *EDGE[2][1:8], 2.004, *EDGE[2][9:])
    found = quality.key_conflicts(conform.conformed(edge_frame(spark, [*EDGE, *repeats, same]))).collect()
    assert [(r.pickup_datetime, r.payment_type, r.versions, r.rows) for r in found] == [(T0, 1, 2, 4)]


def test_key_conflicts_tell_large_neighbours_apart(spark):
    """Two neighbouring doubles near 2 ** 43 differ by two thousandths."""
    large = 2.0 ** 43
    rows = [(i, *EDGE[0][1:8], distance, *EDGE[0][9:]) for i, distance in enumerate((large, math.nextafter(large, math.inf), large))]
    found = quality.key_conflicts(conform.conformed(edge_frame(spark, rows))).collect()
    assert [(r.versions, r.rows) for r in found] == [(2, 3)]


def test_unused_members(spark):
    """Rows 6, 9, 10 and 11 lack a value, so only they use some of the members."""
    raw = edge_frame(spark)
    unused = integrity.unused_members(dimensions.all_dimensions(conform.conformed(raw)), conform.fact_rows(raw)).collect()
    assert sorted(r.code for r in unused if r.dimension == "payment") == [0, 3, 5, 6]
    assert sorted(r.pickup_datetime.minute for r in unused if r.dimension == "time") == [2, 6, 7]
    assert {r.dimension for r in unused} == {"payment", "time"}


def test_trips_by_pair_month_and_hour(spark):
    trips = [
        (dt.datetime(2023, 1, 31, 23, 59), 1, 2, 1, 1.0),
        (dt.datetime(2023, 2, 1), 1, 2, 1, 2.0),
        (dt.datetime(2023, 2, 28, 0, 30), 2, 1, 1, 4.0),
        (dt.datetime(2023, 2, 1), 2, 1, 2, 8.0),
    ]
    schema = "pickup_datetime timestamp_ntz, pulocationid int, dolocationid int, vendorid int, trip_distance double"
    fact = spark.createDataFrame(trips, schema)
    assert rows_of(reports.trips_by_location_pair(fact)) == [(1, 2, 2), (2, 1, 2)]
    assert rows_of(reports.trips_by_vendor_and_month(fact)) == [(1, "2023-01", 1), (1, "2023-02", 2), (2, "2023-02", 1)]
    assert rows_of(reports.trips_by_pickup_hour(fact)) == [(1, 0, 2, 3.0), (1, 23, 1, 1.0), (2, 0, 1, 8.0)]


def test_extracts_without_a_readable_copy(spark):
    listing = [
        ("in/yellow_tripdata_2023-01.parquet", False, 5),
        ("in/yellow_tripdata_2023-02.PARQUET", False, 5),
        ("in/yellow_tripdata_2023-03.parquet", False, 5),
        ("in/yellow_tripdata_2023-04.parquet.part", False, 5),
        ("in/old/yellow_tripdata_2023-05.parquet", False, 5),
        ("in/yellow_tripdata_2023-06.parquet", True, None),
        ("lake/2023/01/YELLOW_tripdata_2023-01.parquet", False, 5),
        ("lake/2023/02/yellow_tripdata_2023-02.parquet", False, 0),
    ]
    files = spark.createDataFrame(listing, "path string, is_dir boolean, size_bytes long")
    assert rows_of(unpublished_extracts(files, "in/", "lake/")) == [
        ("in/yellow_tripdata_2023-02.PARQUET", "2023-02"), ("in/yellow_tripdata_2023-03.parquet", "2023-03"),
    ]
