"""Relational databases over JDBC: batched appends, remote queries, parallel reads.

These wrap Spark's JDBC source and sink with the mart's types. Timestamps
are read as zone-less values and measures with an explicit decimal type,
so nothing shifts or rounds on the way.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.workspace import stage
from starmart.spec import FACT_SCHEMA


def ddl_of(schema: T.StructType) -> str:
    """A schema as a Spark DDL column list, for ``customSchema``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def batched_append(df: DataFrame, url: str, table: str, batch_size: int = 20000,
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Append ``df`` to ``table`` in slices of at most ``batch_size`` rows, in one write job.

    Rows are dealt round-robin into ``ceil(rows / batch_size)`` slices, so
    every slice holds at most ``batch_size`` rows; each slice is one task
    that inserts its rows in one transaction, ``batch_size`` rows per round
    trip. A slice that still fails after its retries fails the job, which
    raises here. Returns one row per slice: ``slice_id``, ``rows`` and
    ``succeeded``.
    """
    total = df.count()
    slices = max(1, math.ceil(total / batch_size))
    sliced = df.repartition(slices)
    report = stage(
        sliced.groupBy(F.spark_partition_id().cast("long").alias("slice_id")).agg(F.count(F.lit(1)).alias("rows")),
        "jdbc-slices",
    )
    (sliced.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .options(**dict(properties or {})).save())
    return report.withColumn("succeeded", F.lit(True))


def remote_query(spark: SparkSession, url: str, query: str, declared: T.StructType,
                 properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` inside the database and expose its result as ``declared``.

    The filter runs remotely; ``customSchema`` types the columns and
    ``preferTimestampNTZ`` keeps times zone-less.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("query", query)
              .option("customSchema", ddl_of(declared)).option("preferTimestampNTZ", "true")
              .options(**dict(properties or {})))
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_parallel(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                  slices: int, schema: T.StructType = FACT_SCHEMA,
                  properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on a numeric ``column``.

    Rows outside [lower, upper] still land in the first or last slice, so the
    slices together return every row once. The mart's row type is applied.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", lower).option("upperBound", upper)
              .option("numPartitions", slices).option("preferTimestampNTZ", "true")
              .option("customSchema", ddl_of(schema)).options(**dict(properties or {})))
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
