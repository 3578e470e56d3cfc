"""Twelve hand-made raw rows that pin the order of filter, cap and deduplication.

The rows are made up for the tests. Times are minutes after 2023-01-01 00:00;
measures not listed are 0.0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, RatecodeID double, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double, "
    "source_file string, row_index bigint"
)

NAN = float("nan")
T0 = dt.datetime(2023, 1, 1)

# row_index, pickup, drop-off, from, to, vendor, rate, payment, distance, fare, airport fee
EDGE = [
    (1, 0, 10, 1, 2, 1, 1.0, 1, 1.0, 1.0, 0.0),
    (2, 0, 10, 1, 2, 1, 1.0, 1, 9.0, 1.0, 0.0),
    (3, 0, 10, 1, 2, 1, 1.0, 2, 2.0035, 1.0, 0.0),
    (4, 1, 11, 1, 2, 2, 1.0, 1, 7.0, 1.0, None),
    (5, 1, 11, 1, 2, 2, 1.0, 1, 3.0, 1.0, 0.0),
    (6, 2, 12, 1, 2, 2, None, 0, 4.0, 1.0, 0.0),
    (7, 3, 13, 1, 2, 6, 99.0, 7, 5.0, 1.0, 0.0),
    (8, 4, 14, 1, 2, 2, 2.0, 4, 0.0, -1.0005, 0.0),
    (9, 5, None, 1, 2, 2, 1.0, 3, 6.0, 1.0, 0.0),
    (10, 6, 16, 1, 2, None, 1.0, 5, 1.0, 1.0, 0.0),
    (11, 7, 17, 1, 2, 1, 1.0, 6, NAN, 1.0, 0.0),
    (12, 8, 0, 2, 1, 2, 1.0, 1, 1.5, 1.0, 0.0),
]


def minutes(m):
    return None if m is None else T0 + dt.timedelta(minutes=m)


def edge_frame(spark: SparkSession, rows=EDGE) -> DataFrame:
    data = [
        (vendor, minutes(pu), minutes(do), dist, rate, frm, to, pay, fare,
         0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, fee, "yellow_tripdata_2023-01.parquet", seq)
        for seq, pu, do, frm, to, vendor, rate, pay, dist, fare, fee in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def one_row(spark: SparkSession, **changes) -> DataFrame:
    """Row 1 of the edge rows with some raw values replaced."""
    base = edge_frame(spark, EDGE[:1]).first().asDict()
    base.update(changes)
    return spark.createDataFrame([tuple(base.values())], RAW_SCHEMA)
