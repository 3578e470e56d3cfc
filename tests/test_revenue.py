"""Revenue, peak trips, refunds and corrections on rows whose results are known."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.times import wall_micros, wall_time
from starmart.jobs import fact as fact_jobs
from starmart.operators import conform, quality, reports
from tests.edge_rows import edge_frame


def trips(spark, rows):
    return spark.createDataFrame(rows, "vendorid int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")


def test_peak_trips_touch_ends_and_midnight(spark):
    def at(day, hour):
        return datetime(2023, 1, day, hour)

    rows = [(1, at(1, 8), at(1, 10)), (1, at(1, 9), at(1, 11)), (1, at(1, 11), at(1, 12)), (1, at(1, 23), at(2, 0)),
            (2, at(1, 22), at(3, 1)), (2, at(2, 5), at(2, 5)), (2, at(2, 6), at(2, 5))]
    found = {(r.vendorid, r.day): (r.peak_trips, r.peak_at) for r in reports.peak_trips_in_progress(trips(spark, rows)).collect()}
    assert found == {
        (1, date(2023, 1, 1)): (2, at(1, 9)), (2, date(2023, 1, 1)): (1, at(1, 22)),
        (2, date(2023, 1, 2)): (1, at(2, 0)), (2, date(2023, 1, 3)): (1, at(3, 0)),
    }


def test_revenue_levels_add_up(spark):
    fact = conform.fact_rows(edge_frame(spark))
    rows = reports.revenue_summary(fact).collect()
    total = next(r for r in rows if r.pickup_month is r.vendorid is r.payment_type is None)
    assert total.trip_count == fact.count()
    vendors = [r for r in rows if r.vendorid is not None and r.pickup_month is None and r.payment_type is None]
    assert sum(r.fare_amount for r in vendors) == total.fare_amount == fact.agg(F.sum("fare_amount")).first()[0]


def test_refund_is_matched_whatever_its_payment_code(spark):
    charge = edge_frame(spark).where("row_index = 1")
    refund = charge.withColumns({c: F.lit(v) for c, v in (("total_amount", -10.5), ("payment_type", 4), ("row_index", 77))})
    charge = charge.withColumn("total_amount", F.lit(10.5))
    raw = charge.unionByName(charge).unionByName(refund.select(*[F.col(f.name).cast(f.dataType) for f in charge.schema]))
    (found,) = quality.matched_refunds(raw).collect()
    assert (found.amount, found.charges, found.refunds, found.net_amount) == (Decimal("10.500"), 1, 1, 0)


def test_corrections_name_the_measures_that_differ(spark, monkeypatch):
    raw = edge_frame(spark)
    fact = conform.fact_rows(raw)
    stored = fact.withColumn("fare_amount", F.when(F.col("vendorid") == 2, F.col("fare_amount")).otherwise(F.lit(7777).cast("decimal(38,3)")))
    monkeypatch.setattr(fact_jobs, "trips", lambda *_: raw)
    monkeypatch.setattr(fact_jobs, "stored_fact", lambda *_: stored)
    found = fact_jobs.stored_fact_corrections(spark, "").collect()
    assert len(found) == fact.where("vendorid != 2").count()
    assert {(r.measure, r.stored_value) for r in found} == {("fare_amount", Decimal("7777.000"))}


def test_peak_is_not_shifted_where_clocks_change(spark):
    def at(hour, minute):
        return datetime(2023, 3, 12, hour, minute)

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, at(2, 30), at(2, 40)), (1, at(3, 10), at(3, 20))]
        assert [r.peak_at for r in reports.peak_trips_in_progress(trips(spark, rows)).collect()] == [at(2, 30)]
        micros = spark.sql("select timestamp_ntz'1969-12-31 23:59:59.000001' a union all select timestamp_ntz'2023-03-12 02:30:00.5'")
        assert all(a == b for a, b in micros.select("a", wall_time(wall_micros(F.col("a")))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
