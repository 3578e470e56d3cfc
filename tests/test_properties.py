"""Results do not depend on partitioning, session time zone or input order."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from starmart.jobs import fact, reports
from starmart.operators import conform
from tests.edge_rows import EDGE, edge_frame


def test_fact_rows_ignore_shuffle_partitions_and_time_zone(spark, tables):
    baseline = sorted(fact.fact_trip(spark, tables).collect())
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(fact.fact_trip(spark, tables).collect()) == baseline
        months = {r.pickup_month for r in reports.trips_by_vendor_and_month(spark, tables).collect()}
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert months == {r.pickup_month for r in reports.trips_by_vendor_and_month(spark, tables).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])


def test_input_order_does_not_change_the_winner(spark):
    rows = list(EDGE)
    random.Random(7).shuffle(rows)
    a = sorted(conform.fact_rows(edge_frame(spark, rows).repartition(5)).collect())
    b = sorted(conform.fact_rows(edge_frame(spark)).collect())
    assert a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 2), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=25))
def test_first_arrival_matches_brute_force(spark, trips):
    """Random made-up trips on few keys; the winner per key is the lowest row index."""
    base = dt.datetime(2023, 1, 1)
    rows = [(v, base + dt.timedelta(minutes=k), base + dt.timedelta(minutes=k + 5), d, 1.0, 1, 2, 1,
             1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "yellow_tripdata_2023-01.parquet", i)
            for i, (k, v, d) in enumerate(trips)]
    from tests.edge_rows import RAW_SCHEMA

    got = {(r.pickup_datetime, r.vendorid): float(r.trip_distance)
           for r in conform.fact_rows(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    expected = {}
    for k, v, d in trips:
        expected.setdefault((base + dt.timedelta(minutes=k), v), d)
    assert got.keys() == expected.keys()
    for key, d in expected.items():
        assert abs(got[key] - d) <= 0.0005 + 1e-9


def test_a_key_holding_a_third_of_rows_gives_one_right_row(spark):
    """Made-up trips: one key repeats in a third of all rows, with different measures."""
    from tests.edge_rows import RAW_SCHEMA

    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(900):
        hot = i % 3 == 0
        minute = 0 if hot else i
        rows.append((2, base + dt.timedelta(minutes=minute), base + dt.timedelta(minutes=minute + 5), float(i),
                     1.0, 161, 2, 1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
                     f"yellow_tripdata_2023-0{1 + i % 2}.parquet", 1000 - i))
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("2", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            out = conform.fact_rows(raw)
            assert out.count() == 601
            hot = out.where(F.col("pickup_datetime") == base).first()
            # First arrival: the smallest file name, then the smallest row index.
            winner = min((r for r in rows if r[1] == base), key=lambda r: (r[17], r[18]))
            assert float(hot.trip_distance) == winner[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
