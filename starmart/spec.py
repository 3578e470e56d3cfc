"""The taxi star schema: column names, keys, types and display labels.

Everything else in the package is written against these names, so a
different star (another trip feed, another set of measures) only needs a
different specification.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extract column (after lower-casing) -> mart column, in mart order.
RAW_TO_MART: tuple[tuple[str, str], ...] = (
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("pulocationid", "pulocationid"),
    ("dolocationid", "dolocationid"),
    ("vendorid", "vendorid"),
    ("ratecodeid", "ratecodeid"),
    ("payment_type", "payment_type"),
    ("trip_distance", "trip_distance"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("airport_fee", "airport_fee"),
)

TIMES: tuple[str, ...] = ("pickup_datetime", "dropoff_datetime")
CODES: tuple[str, ...] = ("pulocationid", "dolocationid", "vendorid", "ratecodeid", "payment_type")
# The fact table's primary key: the two times and the five codes.
KEY: tuple[str, ...] = TIMES + CODES
MEASURES: tuple[str, ...] = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
MART_COLUMNS: tuple[str, ...] = KEY + MEASURES

# Arrival order of raw rows: the landed file, then the row's position in it.
ARRIVAL: tuple[str, ...] = ("source_file", "row_index")

MEASURE_TYPE = T.DecimalType(38, 3)

# Dimension table -> (short name used in audits, key columns).
DIMENSIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "dim_time": ("time", ("pickup_datetime", "dropoff_datetime")),
    "dim_location": ("location", ("pulocationid", "dolocationid")),
    "dim_vendor": ("vendor", ("vendorid",)),
    "dim_rate": ("rate", ("ratecodeid",)),
    "dim_payment": ("payment", ("payment_type",)),
}
FACT_TABLE = "fact_trip"
MART_TABLES: tuple[str, ...] = tuple(DIMENSIONS) + (FACT_TABLE,)


def _mart_field(name: str) -> T.StructField:
    if name in TIMES:
        return T.StructField(name, T.TimestampNTZType())
    if name in CODES:
        return T.StructField(name, T.IntegerType())
    return T.StructField(name, MEASURE_TYPE)


FACT_SCHEMA = T.StructType([_mart_field(c) for c in MART_COLUMNS])
DIMENSION_SCHEMAS: dict[str, T.StructType] = {
    table: T.StructType([_mart_field(c) for c in cols]) for table, (_, cols) in DIMENSIONS.items()
}


def mart_schema(table: str) -> T.StructType:
    """Schema of one mart table by name."""
    return FACT_SCHEMA if table == FACT_TABLE else DIMENSION_SCHEMAS[table]


# Display labels of the reports. Vendor 1 keeps its published label, suffix
# included; every other vendor code shows the second provider's name.
VENDOR_LABELS: dict[int, str] = {1: "Creative Mobile Technologies,vendor"}
VENDOR_FALLBACK = "VeriFone Inc."

# Payment codes and their labels; any other code is shown as one space.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_FALLBACK = " "
PAYMENT_LEGEND_PREFIX = "Méthode de Paiement "

# Bar colours of the vendor comparison figure.
VENDOR_COLOURS: dict[int, str] = {1: "blue"}
COLOUR_FALLBACK = "orange"

# Vendors whose mean distance is reported.
DISTANCE_VENDORS: tuple[int, ...] = (1, 2)

# Monthly extract files are named after the month they cover.
EXTRACT_PREFIX = "yellow_tripdata_"
EXTRACT_SUFFIX = ".parquet"
