"""Views across trips and extracts, on rows made up for the tests whose results are known."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.operators import demand, quality, routes
from starmart.operators.conform import conformed, fact_rows, type_columns
from starmart.plans import history, network
from starmart.plans.workspace import fresh_location
from starmart.spec import KEY
from starmart.streaming import pickups
from tests.edge_rows import edge_frame, one_row

MIDNIGHT = datetime(2023, 1, 2)


def charges(spark, rows):
    """Copies of one charge: file, row, seconds from midnight of pickup and drop-off, total."""
    frame = None
    for file, row, start, end, total in rows:
        one = one_row(
            spark, source_file=file, row_index=row, total_amount=total,
            tpep_pickup_datetime=MIDNIGHT + timedelta(seconds=start), tpep_dropoff_datetime=MIDNIGHT + timedelta(seconds=end),
        )
        frame = one if frame is None else frame.unionAll(one)
    return frame


def test_twins_cross_midnight_and_files_but_are_not_passed_on(spark):
    rows = [("b", 1, -30, 600, 10.0), ("a", 9, 30, 630, 11.0), ("b", 2, 90, 660, 11.5), ("b", 3, 500, 600, 10.0), ("b", 3, 500, 600, 10.0),
            ("b", 4, -30, 600, -10.0), ("b", 5, -30, 600, 10.0)]
    found = {(r.source_file, r.row_index): (r.first_file, r.first_row, float(r.first_total)) for r in routes.double_billed(charges(spark, rows)).collect()}
    assert found == {("b", 1): ("a", 9, 11.0), ("b", 2): ("a", 9, 11.0), ("b", 5): ("a", 9, 11.0)}


def test_only_charges_with_a_close_pickup_are_compared(spark):
    day = 86400
    rows = [("a", 1, 0, 600, 1.0), ("a", 2, 59, 600, 1.0), ("a", 3, 200, 800, 1.0), ("a", 4, 260, 900, 5.0), ("a", 5, 321, 900, 5.0), ("a", 5, 321, 900, 5.0),
            ("a", 6, 5000, 6000, 1.0), ("a", 7, day - 61, day, 1.0), ("a", 8, 2 * day - 60, 2 * day, 1.0), ("a", 9, 2 * day + 61, 3 * day, 1.0)]
    trips = type_columns(conformed(charges(spark, rows)), KEY)
    assert sorted(r.row_index for r in routes.close_pickups(trips, 60).collect()) == [1, 2, 3, 4, 5, 5, 8]
    assert routes.double_billed(charges(spark, rows)).select("row_index", "first_row").collect() == [(2, 1)]


def test_an_endless_total_fails_even_without_a_close_pickup(spark):
    with pytest.raises(Exception, match="does not fit"):
        routes.double_billed(one_row(spark, total_amount=float("inf"))).collect()


def test_median_of_an_even_number_and_routes_without_spread(spark):
    fact = fact_rows(edge_frame(spark)).limit(1)

    def priced(fares, start):
        return fact.drop("fare_amount", "pulocationid").crossJoin(spark.createDataFrame([(start, float(f)) for f in fares], "pulocationid int, f double")).select(
            *fact.drop("fare_amount", "pulocationid").columns, "pulocationid", F.col("f").cast("decimal(38,3)").alias("fare_amount"))

    found = routes.unusual_fares(priced([1, 2, 3, 4, 100], 1).unionAll(priced([5, 5, 5, 5.001], 2)).unionAll(priced([1, 90], 3)).unionAll(priced([1, 2, 3, 50], 4)))
    got = sorted((r.pulocationid, float(r.fare_amount), float(r.usual_fare), float(r.usual_deviation)) for r in found.collect())
    assert got == [(1, 100.0, 3.0, 1.0), (2, 5.001, 5.0, 0.0), (4, 50.0, 2.5, 1.0)]


def test_next_pickup_may_be_days_later_or_at_the_same_moment(spark):
    day = timedelta(days=1)
    fact = fact_rows(edge_frame(spark)).limit(1).drop("pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid")
    times = [(MIDNIGHT, MIDNIGHT + day, 1, 2), (MIDNIGHT + day, MIDNIGHT + 1.5 * day, 2, 1), (MIDNIGHT + 9 * day, MIDNIGHT + 10 * day, 1, 3),
             (MIDNIGHT + 2 * day, MIDNIGHT + day, 1, 1)]
    trips = fact.crossJoin(spark.createDataFrame(times, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int"))
    got = {r.pickup_datetime: (r.next_pickup, r.wait_seconds) for r in routes.next_pickups(trips).collect()}
    assert got == {times[0][0]: (times[1][0], 0), times[1][0]: (times[2][0], int(7.5 * 86400)), times[2][0]: (None, None)}


def test_equal_days_are_forecast_exactly_and_recent_ones_weigh_more(spark):
    first, last = date(2023, 1, 1), date(2023, 1, 21)
    rows = [(1, datetime(2023, 1, d, 12)) for d in range(1, 22) for _ in range(3)]
    rows += [(2, datetime(2023, 1, 21, 23, 59)), (2, datetime(2023, 1, 14)), (2, datetime(2023, 1, 14)), (2, datetime(2022, 12, 31)), (3, datetime(2023, 1, 22))]
    found = demand.expected_trips(spark.createDataFrame(rows, "pulocationid int, pickup_datetime timestamp_ntz"), first, last).collect()
    assert {r.expected_trips for r in found if r.pulocationid == 1} == {3.0} and len(found) == 14
    of = {r.day: r.expected_trips for r in found if r.pulocationid == 2}
    assert abs(of.pop(date(2023, 1, 28)) - (1 + 2 * 0.7) / (1 + 0.7 + 0.49)) < 1e-12 and set(of.values()) == {0.0}


def test_importance_settles_with_a_dead_end(spark):
    trips = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (2, 1), (4, 4)], "pulocationid int, dolocationid int")
    shares = {p: 0.25 for p in (1, 2, 3, 4)}
    for _ in range(300):
        anywhere = 0.15 / 4 + 0.85 * shares[3] / 4
        shares = {1: anywhere + 0.85 * shares[2] / 2, 2: anywhere + 0.85 * shares[1], 3: anywhere + 0.85 * shares[2] / 2, 4: anywhere + 0.85 * shares[4]}
    found = {r.locationid: r.share for r in network.location_importance(trips, tolerance=1e-6).collect()}
    assert found.keys() == shares.keys() and all(abs(found[p] - shares[p]) < 1e-6 for p in shares)
    assert network.location_importance(trips.limit(0)).count() == 0


def test_history_keeps_returning_versions_and_reloads_change_nothing(spark):
    rows = [("a", 1, 0, 60, 1.0), ("a", 2, 0, 60, 1.0), ("a", 3, 0, 60, 2.0), ("b", 1, 0, 60, 2.0), ("b", 2, 0, 60, 1.0), ("c", 1, 0, 60, 1.0), ("c", 2, 9, 60, 1.0)]
    raw, path = charges(spark, rows), fresh_location(spark, "history")
    expected = [(1, 1.0, "a", 1, "a", 3), (1, 1.0, "c", 2, None, None), (2, 2.0, "a", 3, "b", 2), (3, 1.0, "b", 2, None, None)]
    for names in ("abc", "b", "a"):
        for name in names:
            history.add_extract(spark, path, raw, name)
        found = history.fact_history(spark, path).collect()
        assert sorted((r.version, float(r.total_amount), *r[-4:]) for r in found) == expected


def test_history_stores_doubles_and_returns_the_decimals_of_the_mart(spark):
    path = fresh_location(spark, "history")
    raw = charges(spark, [("a", 1, 0, 60, 2.0035), ("a", 2, 0, 60, 2.004), ("a", 3, 5, 60, 1234567890123.4567), ("a", 4, 9, 60, -1.0005)])
    history.add_extract(spark, path, raw, "a")
    assert dict(history.openings(spark, path).dtypes)["total_amount"] == "double"
    found = history.fact_history(spark, path).select("pickup_datetime", "total_amount")
    assert sorted(found.collect()) == sorted(fact_rows(raw).select("pickup_datetime", "total_amount").collect())


def test_outcomes_add_up(spark):
    raw = edge_frame(spark)
    stored = fact_rows(raw.where("row_index = 1"))
    found = quality.row_outcomes(raw.unionAll(raw.where("row_index <= 2")), stored).first()
    assert tuple(found)[1:] == (14, 2, 5, 1, 1, 5)


def test_hourly_pickups_do_not_depend_on_batches(spark):
    january, february = "yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-02.parquet"
    hour, day = 3600, 86400
    first = [(january, 1, 0, 60, 1.0), (january, 2, 29 * day, 30 * day, 1.0)]
    second = [(january, 1, 0, 60, 1.0), (january, 3, 0, 60, 2.0), (january, 4, hour, 2 * hour, 1.0), (january, 5, 31 * day, 32 * day, 1.0)]
    third = [(february, 1, 29 * day, 30 * day, 1.0), (february, 2, 0, 60, 1.0), (february, 2, 0, 60, 1.0), (february, 3, 24 * day, 25 * day, 9.0)]
    results = []
    for batches in ([first, second, third], [first + second + third]):
        landing, result, checkpoint = (fresh_location(spark, n) for n in ("landing", "pickups", "stream"))
        for rows in batches:
            raw = charges(spark, rows)
            raw.write.mode("append").parquet(landing)
            for query in pickups.stream_pickups(spark, landing, raw.schema, result, checkpoint):
                query.awaitTermination()
        results.append({r.pickup_hour: (r.trips, r.set_aside) for r in pickups.pickups_by_hour(spark, result).collect()})
    at = {s: MIDNIGHT + timedelta(seconds=s) for s in (0, hour, 24 * day, 29 * day, 31 * day)}
    assert results[0] == results[1] == {at[0]: (1, 1), at[hour]: (1, 0), at[24 * day]: (1, 0), at[29 * day]: (1, 0), at[31 * day]: (0, 1)}
