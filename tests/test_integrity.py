"""Key audits on small made-up tables."""

import datetime as dt

from starmart.operators import integrity

T0 = dt.datetime(2023, 1, 1)
FACT = ("pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int, "
        "vendorid int, ratecodeid int, payment_type int")


def _dims(spark):
    return {
        "dim_time": spark.createDataFrame([(T0, T0)], "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"),
        "dim_location": spark.createDataFrame([(1, 2)], "pulocationid int, dolocationid int"),
        "dim_vendor": spark.createDataFrame([(1,)], "vendorid int"),
        "dim_rate": spark.createDataFrame([(1,)], "ratecodeid int"),
        "dim_payment": spark.createDataFrame([(1,)], "payment_type int"),
    }


def test_null_and_unknown_codes_break_their_constraints_and_repeats_repeat(spark):
    fact = spark.createDataFrame(
        [(T0, T0, 1, 2, 1, 1, 1), (T0, T0, 1, 2, None, 1, 9), (T0, T0, 1, 2, None, 1, 9)], FACT
    )
    broken = sorted((r.constraint_name, r.vendorid, r.payment_type)
                    for r in integrity.foreign_key_violations(fact, _dims(spark)).collect())
    assert broken == [("payment", None, 9), ("payment", None, 9), ("vendor", None, 9), ("vendor", None, 9)]


def test_summary_counts_every_constraint(spark):
    fact = spark.createDataFrame([(T0, T0, 1, 2, 1, 1, 1), (T0, T0, 1, 2, 1, 1, 1), (T0, T0, 3, 3, 1, 1, 1)], FACT)
    summary = {r.constraint_name: r.violations for r in integrity.integrity_summary(_dims(spark), fact).collect()}
    assert summary == {
        "pk_dim_time": 0, "pk_dim_location": 0, "pk_dim_vendor": 0, "pk_dim_rate": 0, "pk_dim_payment": 0,
        "pk_fact_trip": 1, "fk_time": 0, "fk_location": 1, "fk_vendor": 0, "fk_rate": 0, "fk_payment": 0,
    }


def test_repeated_members_do_not_multiply_fact_rows(spark):
    dims = _dims(spark)
    dims["dim_vendor"] = dims["dim_vendor"].unionAll(dims["dim_vendor"])
    fact = spark.createDataFrame([(T0, T0, 1, 2, 1, 1, 7)], FACT)
    rows = integrity.foreign_key_violations(fact, dims).collect()
    assert [r.constraint_name for r in rows] == ["payment"]
