"""Publishing raw trips to a lake folder and reading the lake back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.months import file_month
from starmart.operators.conform import nan_to_null
from starmart.plans.workspace import stage
from starmart.sources.extracts import below, file_layouts, list_folder, read_files, union_extracts

log = logging.getLogger(__name__)


def with_source_month(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``source_month``, the 'YYYY-MM' named by each row's extract file."""
    return raw.withColumn("source_month", file_month(F.col(file_col)))


def publish_to_lake(raw: DataFrame, lake: str, file_col: str = "source_file") -> None:
    """Write rows partitioned by source month, replacing only the months written.

    Dynamic partition overwrite rewrites exactly the partitions present in
    ``raw``; other months keep their files, and partition paths
    (``source_month=YYYY-MM``) stay stable across runs. Rows are brought together
    by month in parts of limited size, so a task sorts little at a time, and
    a month holding most of the rows is still written by many tasks.
    """
    monthly = with_source_month(raw, file_col).hint("rebalance", "source_month")
    (
        monthly.write.partitionBy("source_month")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(lake)
    )


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Every Parquet object below ``lake`` at any depth, whatever its suffix and layout, stacked by name.

    ``object_path`` is each row's object, as a path below ``lake``. Objects
    that can't be read give no rows; each is logged by its path.
    """
    layouts = stage(file_layouts(list_folder(spark, lake, glob=None, recursive=True)), "object-layouts")
    for row in layouts.where("layout IS NULL").select(below(F.col("path"), lake).alias("object_path")).toLocalIterator():
        log.warning("damaged object skipped: %s", row.object_path)
    frames = read_files(spark, layouts, lake, "object_path")
    if not frames:
        raise FileNotFoundError(f"no readable Parquet object below {lake}")
    return union_extracts(frames)


def restore_raw(spark: SparkSession, lake: str, path: str) -> DataFrame:
    """Write the raw table at ``path`` anew from every object of the lake, NaN as NULL; returns it."""
    return stage(nan_to_null(read_lake(spark, lake)), "raw", path)


def read_published(spark: SparkSession, lake: str) -> DataFrame:
    """The published table with its ``source_month`` partition column."""
    return spark.read.parquet(lake)


def month_sizes(published: DataFrame) -> DataFrame:
    """Rows stored under each source month."""
    return published.groupBy("source_month").agg(F.count(F.lit(1)).alias("rows"))
