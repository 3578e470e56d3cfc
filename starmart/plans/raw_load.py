"""Appending landed extracts to the raw trip table.

The raw table keeps every column the files hold, lower-cased, with NaN
stored as NULL, plus ``source_file`` and ``row_index`` so arrival order
survives. It is created by the first load and partitioned by
``source_file``, so a load of one file touches one folder. A log beside the
table names the files loaded and their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.conform import nan_to_null
from starmart.plans.workspace import exists, stage
from starmart.sources.extracts import align, target_columns, union_extracts

FILE_COLUMN = "source_file"
LOG_SCHEMA = "source_file string, rows long"


def raw_exists(spark: SparkSession, path: str) -> bool:
    """Whether the raw table has been created (its folder exists)."""
    return exists(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table; files written with added columns are merged by name."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def raw_columns(spark: SparkSession, path: str, frames: Sequence[DataFrame]) -> list[tuple[str, T.DataType]]:
    """Stored columns (if the table exists) first, then columns new in ``frames``."""
    if not raw_exists(spark, path):
        return target_columns(frames)
    stored = read_raw(spark, path)
    stored_cols = [(f.name, f.dataType) for f in stored.schema.fields if f.name != FILE_COLUMN]
    stored_cols.append((FILE_COLUMN, T.StringType()))
    have = {n for n, _ in stored_cols}
    return stored_cols + [(n, t) for n, t in target_columns(frames) if n not in have]


def log_path(path: str) -> str:
    """Where the load log of the raw table at ``path`` is kept: beside it."""
    return path.rstrip("/") + "_log"


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, rows) of every file loaded into the raw table at ``path``; replaced files are logged by the difference."""
    if not exists(log_path(path)):
        return spark.createDataFrame([], LOG_SCHEMA)
    entries = spark.read.schema(LOG_SCHEMA).parquet(log_path(path))
    return entries.groupBy(FILE_COLUMN).agg(F.sum("rows").alias("rows"))


def load_raw(spark: SparkSession, frames: Sequence[DataFrame], path: str) -> DataFrame:
    """Load extract frames into the raw table at ``path``, each file once; returns the rows loaded per file.

    Each frame keeps its own schema until it is aligned by lower-cased name
    to the table's columns. Files in the load log are left out before they
    are read; their names, one per month, are all that reaches the driver. A
    file is logged after its rows are written, with their number, so a load
    that was interrupted leaves no file half loaded: its partition is replaced
    by the next load. A failed write raises.

    Rows without a file name belong to no file that could be logged. Each is
    compared with those already stored, and only further ones are appended.
    """
    columns = raw_columns(spark, path, frames)
    logged = {r[0]: r[1] for r in load_log(spark, path).collect()}
    batch = nan_to_null(union_extracts(frames, columns))
    unnamed = F.col(FILE_COLUMN).isNull()
    new = unnamed | ~F.col(FILE_COLUMN).isin([name for name in logged if name is not None])
    if raw_exists(spark, path):
        stored = align(read_raw(spark, path).where(unnamed), columns)
        further = stage(batch.where(unnamed).exceptAll(stored), "unnamed-rows")
        further.write.mode("append").partitionBy(FILE_COLUMN).parquet(path)
        batch = batch.where(~unnamed)
    batch.where(new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_COLUMN).parquet(path)
    if not raw_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    name = F.col(FILE_COLUMN).cast("string").alias(FILE_COLUMN)
    before = F.when(unnamed, logged.get(None, 0)).otherwise(0)
    rows = read_raw(spark, path).where(new).groupBy(name).agg(F.count(F.lit(1)).alias("rows"))
    counts = stage(rows.withColumn("rows", F.col("rows") - before).where("rows > 0"), "raw-counts")
    counts.write.mode("append").parquet(log_path(path))
    return counts


def replace_file(spark: SparkSession, path: str, name: str, edition: DataFrame) -> None:
    """Store ``edition`` in place of the rows of the extract ``name``, and log its new number of rows.

    Only that extract's partition is written; an edition without rows leaves
    it empty. Columns the raw table lacks are added.
    """
    same = F.col(FILE_COLUMN) == name
    rows = nan_to_null(union_extracts([edition], raw_columns(spark, path, [edition]))).withColumn(FILE_COLUMN, F.lit(name))
    old = read_raw(spark, path).where(same).select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))).first()
    if old and edition.isEmpty():
        rows.drop(FILE_COLUMN).write.mode("overwrite").parquet(old[0].rpartition("/")[0])
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_COLUMN).parquet(path)
    written = read_raw(spark, path).where(same).count()
    before = load_log(spark, path).where(F.col(FILE_COLUMN) == name).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    spark.createDataFrame([(name, written - before)], LOG_SCHEMA).write.mode("append").parquet(log_path(path))
