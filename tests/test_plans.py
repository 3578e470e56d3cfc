"""Physical plans: filters reach the scan, columns are pruned, work stays in the JVM."""

import contextlib
import io
import re

from starmart.jobs import fact, reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_vendor_filter_and_columns_reach_the_scan(spark, tables):
    text = plan(reports.avg_distance_by_vendor(spark, tables))
    assert "PushedFilters: [In(vendorid, [1,2])]" in text
    assert "ReadSchema: struct<vendorid:int,trip_distance:decimal(38,3)>" in text


def test_bundle_reads_the_fact_table_once(spark, tables):
    text = plan(reports.reports_bundle(spark, tables))
    scans = [line for line in text.split("\n") if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1
    assert "Expand" in text


def test_fact_build_has_no_python_and_combines_partially(spark, tables):
    text = plan(fact.fact_trip(spark, tables))
    assert "partial_min" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    read_schema = [line for line in text.split("\n") if line.startswith("ReadSchema")][0]
    assert "passenger_count" not in read_schema and "store_and_fwd_flag" not in read_schema


def test_completeness_filter_is_pushed_to_the_scan(spark, tables):
    text = plan(fact.fact_trip(spark, tables))
    pushed = [line for line in text.split("\n") if line.startswith("PushedFilters")][0]
    # Integer and time columns push down; doubles are also tested for NaN,
    # which the Parquet reader cannot evaluate, so they filter after the scan.
    for column in ("tpep_pickup_datetime", "PULocationID", "VendorID", "payment_type"):
        assert f"IsNotNull({column})" in pushed


def test_merge_reads_only_the_batch_months(spark):
    from starmart.operators import conform
    from starmart.plans.mart import new_mart, pickup_months
    from tests.edge_rows import edge_frame

    mart = new_mart(spark)
    raw = edge_frame(spark)
    mart.append_fact(conform.fact_rows(raw))
    assert pickup_months(raw) == ["2023-01"]
    text = plan(mart.new_fact_rows(conform.fact_rows(raw), ["2023-01"]))
    filters = [line for line in text.split("\n") if line.startswith("PartitionFilters")]
    assert any("pickup_month" in f and "2023-01" in f for f in filters)


def test_time_dimension_reads_prune_to_months(spark):
    from starmart.plans.mart import new_mart

    mart = new_mart(spark)
    text = plan(mart.table("dim_time", ["2023-01", "2023-02"]))
    filters = [line for line in text.split("\n") if line.startswith("PartitionFilters")]
    assert any("pickup_month" in f and "2023-02" in f for f in filters)
    assert mart.table("dim_time").columns == ["pickup_datetime", "dropoff_datetime"]
