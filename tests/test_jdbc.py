"""The JDBC helpers' row types (no database is started by the tests)."""

from starmart.sources.jdbc import ddl_of
from starmart.spec import FACT_SCHEMA


def test_declared_row_type_keeps_zone_less_times_and_exact_decimals():
    ddl = ddl_of(FACT_SCHEMA)
    assert ddl.startswith("pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, pulocationid INT")
    assert ddl.endswith("airport_fee DECIMAL(38,3)")
    assert ddl.count("DECIMAL(38,3)") == 10
