"""Every version of each fact that the extracts ever stated.

The stored table holds what opened each version: the row's key, measures and
arrival. When a version ended follows from the next one, so nothing stored is
ever changed, and an extract's part of the table depends only on the extracts
before it. Adding an extract again writes the same part again.

Measures arrive as doubles and are stored as doubles, rounded: a third of the
size of the mart's decimals, which are only made when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.months import month_text
from starmart.operators.conform import conformed, filter_complete_trips, type_columns
from starmart.plans.workspace import exists, stage
from starmart.spec import ARRIVAL, KEY, MEASURES

MONTH = "pickup_month"
EXTRACT = "extract"


def openings(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows that opened a version, with the extract and pickup month they are stored under."""
    return spark.read.parquet(path).withColumn(EXTRACT, F.col(EXTRACT).cast("string"))


def add_extract(spark: SparkSession, path: str, raw: DataFrame, name: str) -> None:
    """Add the versions that the rows of the extract ``name`` open to the history stored at ``path``.

    Extracts are added in the order of their names. Rows are compared with the
    earlier versions of their keys, which are read only for the pickup months
    that the extract has; these are all that reaches the driver.
    """
    rows = filter_complete_trips(conformed(raw.where(F.col("source_file") == name))).dropDuplicates(list(ARRIVAL))
    rounded = type_columns(rows, [*KEY, *MEASURES]).withColumns({c: F.col(c).cast("double") for c in MEASURES})
    rows = stage(rounded.withColumn(MONTH, month_text(F.col("pickup_datetime"))), "extract-rows")
    known = rows
    if exists(path):
        months = [r[0] for r in rows.select(MONTH).distinct().collect()]
        earlier = openings(spark, path).where(F.col(MONTH).isin(months) & (F.col(EXTRACT) < name)).select(*rows.columns)
        known = earlier.join(rows.select(*KEY).distinct(), list(KEY), "left_semi").select(*rows.columns).unionAll(rows)
    stated = F.struct(*MEASURES)
    before = F.lag(stated).over(Window.partitionBy(*KEY).orderBy(*ARRIVAL))
    opened = known.withColumn("_before", before).where((F.col("source_file") == name) & ~stated.eqNullSafe(F.col("_before"))).drop("_before")
    written = opened.withColumn(EXTRACT, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy(EXTRACT, MONTH).parquet(path)


def fact_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions: key, version (from 1), measures, and the rows that opened and closed it; a current version is not closed."""
    order = Window.partitionBy(*KEY).orderBy(*ARRIVAL)
    versions = openings(spark, path).select(
        *KEY, F.row_number().over(order).alias("version"), *MEASURES,
        F.col("source_file").alias("valid_from_file"), F.col("row_index").alias("valid_from_row"),
        F.lead("source_file").over(order).alias("valid_to_file"), F.lead("row_index").over(order).alias("valid_to_row"),
    )
    return type_columns(versions, MEASURES)
