"""Fact rows, dimensions and reports of the twelve edge rows."""

import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.months import month_text
from starmart.jobs.fact import capped_dimensions, capped_facts
from starmart.operators import conform, dimensions, integrity, reports
from tests.edge_rows import edge_frame, one_row


def test_fact_keeps_first_complete_row_per_key(spark):
    fact = conform.fact_rows(edge_frame(spark))
    rows = {(r.pickup_datetime.minute, r.payment_type): r for r in fact.collect()}
    assert len(rows) == 6
    assert set(rows) == {(0, 1), (0, 2), (1, 1), (3, 7), (4, 4), (8, 1)}
    assert rows[(0, 1)].trip_distance == Decimal("1.000")  # row 1 beats row 2
    assert rows[(0, 2)].trip_distance == Decimal("2.004")  # ties round away from zero
    assert rows[(1, 1)].trip_distance == Decimal("3.000")  # row 4 was incomplete
    assert rows[(4, 4)].fare_amount == Decimal("-1.001")
    assert rows[(8, 1)].dropoff_datetime < rows[(8, 1)].pickup_datetime


def test_dimension_sizes(spark):
    dims = dimensions.all_dimensions(conform.conformed(edge_frame(spark)))
    sizes = {t: d.count() for t, d in dims.items()}
    assert sizes == {"dim_time": 8, "dim_location": 2, "dim_vendor": 3, "dim_rate": 3, "dim_payment": 8}


def test_reports(spark):
    fact = conform.fact_rows(edge_frame(spark))
    by_vendor = {r.vendorid: r.trip_count for r in reports.trips_by_vendor(fact).collect()}
    assert by_vendor == {1: 2, 2: 3, 6: 1}
    by_payment = {r.payment_type: r.trip_count for r in reports.trips_by_payment_type(fact).collect()}
    assert by_payment == {1: 3, 2: 1, 4: 1, 7: 1}
    mean = {r.vendorid: r.avg_distance for r in reports.avg_distance_by_vendor(fact).collect()}
    assert mean == pytest.approx({1: 1.502, 2: 1.5})
    comparison = {r.vendorid: r for r in reports.report_vendor_comparison(fact).collect()}
    assert comparison[6].avg_distance is None and comparison[6].colour == "orange"
    assert comparison[6].vendor_label == "VeriFone Inc."
    assert comparison[1].vendor_label == "Creative Mobile Technologies,vendor"
    mix = {r.payment_type: (r.payment_label, r.legend) for r in reports.report_payment_mix(fact).collect()}
    assert mix[7] == (" ", "Méthode de Paiement  ")
    assert mix[4] == ("Dispute", "Méthode de Paiement Dispute")


def test_reports_bundle_equals_the_three_reports(spark):
    fact = conform.fact_rows(edge_frame(spark))
    bundle = reports.reports_bundle(fact)
    trips = {(r.code, r.trip_count) for r in bundle.where("report = 'vendor_trips'").collect()}
    assert trips == {(r.vendorid, r.trip_count) for r in reports.trips_by_vendor(fact).collect()}
    cmp = {r.code: r.avg_distance for r in bundle.where("report = 'vendor_comparison'").collect()}
    assert cmp[1] == pytest.approx(1.502) and cmp[2] == pytest.approx(1.5) and cmp[6] is None
    mix = {r.code: r.label for r in bundle.where("report = 'payment_mix'").collect()}
    assert mix == {1: "Credit card", 2: "Cash", 4: "Dispute", 7: " "}


def test_capped_load_leaves_an_orphan(spark):
    raw = edge_frame(spark)
    dims = capped_dimensions(raw, 5)
    fact = capped_facts(raw, 5)
    broken = integrity.foreign_key_violations(fact, dims)
    found = {(r.constraint_name, r.pickup_datetime.minute) for r in broken.collect()}
    assert {("time", 3), ("vendor", 3), ("rate", 3), ("payment", 3)} <= found


def test_filter_precedes_cap(spark):
    capped = conform.cap_source_rows(conform.filter_complete_trips(conform.conformed(edge_frame(spark))), 3)
    assert [r.row_index for r in capped.collect()] == [1, 2, 3]


def test_rejected_rows_name_missing_columns(spark):
    from starmart.operators.quality import rejected_rows

    out = {r.row_index: (r.missing_columns, r.missing_count)
           for r in rejected_rows(conform.conformed(edge_frame(spark))).collect()}
    assert out == {
        4: ("airport_fee", 1), 6: ("ratecodeid", 1), 9: ("dropoff_datetime", 1),
        10: ("vendorid", 1), 11: ("trip_distance", 1),
    }


@pytest.mark.parametrize("change", [
    {"RatecodeID": 1.5},
    {"VendorID": 3000000000},
    {"fare_amount": 1e36},
    {"fare_amount": float("inf")},
])
def test_bad_values_fail_the_job(spark, change):
    with pytest.raises(PySparkException):
        conform.fact_rows(one_row(spark, **change)).collect()


def test_month_text_of_usual_and_unusual_years(spark):
    times = ["2023-03-31 23:59:59", "1999-12-01", "0987-01-02", "9999-10-10", "+12023-04-05", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.expr("CAST(t AS TIMESTAMP_NTZ)").alias("t"))
    found = [r[0] for r in rows.select(month_text(F.col("t"))).collect()]
    assert found == ["2023-03", "1999-12", "0987-01", "9999-10", "12023-04", None]


def test_integral_doubles_are_fine(spark):
    row = conform.fact_rows(one_row(spark, RatecodeID=5.0, fare_amount=99999.9995)).first()
    assert row.ratecodeid == 5 and row.fare_amount == Decimal("100000.000")


def test_nan_becomes_null_only_in_doubles(spark):
    df = one_row(spark, trip_distance=float("nan"), fare_amount=float("-inf"))
    row = conform.nan_to_null(df).first()
    assert row.trip_distance is None and row.fare_amount == float("-inf")


def test_lowercase_keeps_values(spark):
    df = conform.lowercase_columns(edge_frame(spark))
    assert df.columns[0] == "vendorid" and df.count() == 12
    assert df.where(F.isnan("trip_distance")).count() == 1


def test_casts_do_not_depend_on_ansi_mode(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        rows = sorted(conform.fact_rows(edge_frame(spark)).collect())
        for change in ({"RatecodeID": 1.5}, {"VendorID": 3000000000}, {"fare_amount": float("inf")}):
            with pytest.raises(PySparkException):
                conform.fact_rows(one_row(spark, **change)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert rows == sorted(conform.fact_rows(edge_frame(spark)).collect())


def test_generated_code_of_fact_rows_is_short_enough_to_be_compiled(spark, tables, capsys):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        conform.fact_rows(spark.read.parquet(f"{tables}/trip_records.parquet")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_rows_without_arrival_columns_dedup_deterministically(spark):
    raw = edge_frame(spark).drop("source_file", "row_index")
    first = sorted(conform.fact_rows(raw).collect())
    again = sorted(conform.fact_rows(raw.repartition(4)).collect())
    assert first == again and len(first) == 6
    # Without an arrival order the smaller measures win: row 1 (distance 1.0) over row 2 (9.0).
    kept = [r for r in first if r.payment_type == 1 and r.pickup_datetime.minute == 0][0]
    assert float(kept.trip_distance) == 1.0
