"""Loading a landing folder into the raw table, run after run.

Every run appends the files that no earlier run loaded, as one partition of
the raw table, and then logs them with their rows. Only logged runs count: a
run that was interrupted before its log was written is written anew by the
next one. Runs merged into the mart are marked in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.conform import nan_to_null
from starmart.operators.reports import report_vendor_comparison
from starmart.plans.mart import Mart
from starmart.plans.workspace import exists, stage
from starmart.sources.extracts import below, file_layouts, list_folder, read_files, target_columns, union_extracts

RUN = "run"
LOG_SCHEMA = "file_name string, status string, rows_loaded long, run int"


def _log_path(path: str) -> str:
    return path.rstrip("/") + "_log"


def _merged_path(path: str) -> str:
    return path.rstrip("/") + "_merged"


def folder_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per file met: file_name, status ('loaded' or 'unreadable'), run that loaded it, rows_loaded.

    A file that could not be read is tried again by every run.
    """
    entries = spark.createDataFrame([], LOG_SCHEMA)
    if exists(_log_path(path)):
        entries = spark.read.schema(LOG_SCHEMA).parquet(_log_path(path))
    loaded = F.col("status") == "loaded"
    return entries.groupBy("file_name").agg(
        F.min("status").alias("status"), F.max(F.when(loaded, F.col(RUN))).alias(RUN), F.sum("rows_loaded").alias("rows_loaded")
    )


def loaded_runs(spark: SparkSession, path: str) -> list[int]:
    """The finished runs, one number each."""
    return [r[0] for r in folder_log(spark, path).where("run IS NOT NULL").select(RUN).distinct().orderBy(RUN).collect()]


def read_runs(spark: SparkSession, path: str, runs: list[int]) -> DataFrame:
    """The raw rows that the given runs loaded; columns a run's files lacked are NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path).where(F.col(RUN).isin(runs)).drop(RUN)


def load_folder(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Append the extracts in ``folder`` that are not loaded yet to the raw table at ``path``; returns the log.

    Extracts are the files directly in the folder with a Parquet suffix. Each
    is read in its own layout and stored with lower-cased names and NaN as
    NULL. Columns new in a later file are added; a value that does not fit the
    type of a stored column raises. Unreadable files stop no other.
    """
    files = list_folder(spark, folder).select("path", below(F.col("path"), folder).alias("file_name"))
    known = folder_log(spark, path).where("status = 'loaded'")
    found = stage(file_layouts(files.join(known, "file_name", "left_anti")), "landed-files")
    runs = loaded_runs(spark, path)
    run = max(runs, default=0) + 1
    frames = read_files(spark, found, folder)
    names = found.select(below(F.col("path"), folder).alias("file_name"), F.when(F.col("layout").isNull(), "unreadable").otherwise("loaded").alias("status"))
    counts = spark.createDataFrame([], "file_name string, rows_loaded long")
    if frames:
        stored = [read_runs(spark, path, runs)] if runs else []
        columns = target_columns(stored) or target_columns(frames)
        columns += [c for c in target_columns(frames) if c[0] not in dict(columns)]
        target = f"{path}/{RUN}={run}"
        nan_to_null(union_extracts(frames, columns)).write.mode("overwrite").parquet(target)
        counts = spark.read.parquet(target).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
    entries = names.join(counts, "file_name", "left").select("file_name", "status", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))
    # One file, so that the run is logged whole or not at all.
    stage(entries, "log-entries").repartition(1).write.mode("overwrite").parquet(f"{_log_path(path)}/{RUN}={run}")
    return folder_log(spark, path)


def merge_new_runs(mart: Mart, path: str) -> list[int]:
    """Load the raw rows of runs that are not in the mart yet; returns these runs.

    A run is marked as merged after its load. If a crash comes between, the
    next call loads it again, which adds nothing twice.
    """
    spark = mart.spark
    merged = [r[0] for r in spark.read.parquet(_merged_path(path)).collect()] if exists(_merged_path(path)) else []
    new = [run for run in loaded_runs(spark, path) if run not in merged]
    if new:
        mart.load(read_runs(spark, path, new))
        spark.createDataFrame([(run,) for run in new], "run int").write.mode("append").parquet(_merged_path(path))
    return new


def monthly_refresh(mart: Mart, folder: str, path: str) -> DataFrame:
    """Load what has landed in ``folder`` since the last refresh, merge it into the mart, and report vendors.

    Only new files are read, and only their rows are merged; running it again
    adds nothing and returns the same report.
    """
    load_folder(mart.spark, folder, path)
    merge_new_runs(mart, path)
    return report_vendor_comparison(mart.table("fact_trip"))
