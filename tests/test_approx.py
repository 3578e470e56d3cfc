"""Approximate jobs stay within their promised error of the exact answers."""

import math

from pyspark.sql import functions as F

from starmart.jobs import fact, raw, reports, tables
from tests.compare import data_dir


def test_dimension_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    estimates = {r.dimension: r.estimate for r in raw.approx_distinct_dim_members(spark, folder).collect()}
    exact = {
        "time": fact.dim_time(spark, folder).count(),
        "location": fact.dim_location(spark, folder).count(),
        "vendor": fact.dim_vendor(spark, folder).count(),
        "rate": fact.dim_rate(spark, folder).count(),
        "payment": fact.dim_payment(spark, folder).count(),
    }
    for name, n in exact.items():
        assert abs(estimates[name] - n) <= 0.05 * n, (name, estimates[name], n)


def test_quantile_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.vendorid: r for r in reports.approx_distance_quantiles_by_vendor(spark, folder).collect()}
    stored = tables.stored_fact(spark, folder)
    by_vendor = {}
    for r in stored.select("vendorid", F.col("trip_distance").cast("double").alias("d")).collect():
        by_vendor.setdefault(r.vendorid, []).append(r.d)
    assert set(got) == set(by_vendor)
    for vendor, values in by_vendor.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[vendor][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (vendor, q, v)
