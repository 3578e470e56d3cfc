"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import importlib

import pytest

from starmart.jobs.tables import reference_sql, reference_sql_names
from tests.compare import data_dir, diff, duckdb_rows

JOB_MODULES = [importlib.import_module(f"starmart.jobs.{m}") for m in ("reports", "raw", "fact", "files", "loads")]


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    df = job(name)(spark, folder)
    cols, expected = duckdb_rows(reference_sql(name), folder)
    assert [c.lower() for c in df.columns] == cols
    assert diff([tuple(r) for r in df.collect()], expected) == []


ODD_ROWS = [
    "fact_trip", "check_foreign_keys", "rejected_trip_rows", "union_monthly_extracts", "dim_time", "dim_rate",
    "key_conflicts", "insert_if_absent", "check_primary_keys", "late_rows_by_file", "repeated_raw_rows",
    "mart_integrity_audit", "reports_bundle", "unpublished_extracts", "account_for_raw_rows", "double_billed_trips", "unusual_fares",
    "next_pickup_after_dropoff", "demand_forecast",
]
