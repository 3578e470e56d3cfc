"""Streaming loads: landed files become micro-batches merged into the mart.

Progress lives in the checkpoint folder, so a restarted query skips files
it already processed. Each micro-batch is merged by key (insert if absent),
so a micro-batch replayed after a failure adds nothing twice: the merge is
idempotent even when the sink write was partly done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.conform import fact_rows
from starmart.operators.reports import trips_by_vendor
from starmart.plans.mart import Mart, pickup_months
from starmart.plans.workspace import exists


def landed_file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Landed extract files as a stream.

    By default a micro-batch takes all that has landed, so that an extract may
    land as several files. With ``files_per_batch`` it takes so many, oldest
    first; then every extract must be one file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stream_into_mart(spark: SparkSession, landing: str, schema: T.StructType, mart: Mart, checkpoint: str,
                     files_per_batch: int | None = None,
                     merge: Callable[[DataFrame, list[str], int], object] | None = None) -> StreamingQuery:
    """Merge every landed file into the mart's fact table, until no file is left.

    Runs with ``availableNow``: it processes what has landed and stops, so
    a scheduler can run it after each landing; the checkpoint makes the
    next run start after the last processed file. ``merge`` takes the place
    of the mart's own merge; it gets a batch's fact rows, their pickup months
    and the batch's number.
    """
    merge = merge or (lambda facts, months, batch_id: mart.merge_facts(facts, months))

    def load(batch: DataFrame, batch_id: int) -> None:
        merge(fact_rows(batch), pickup_months(batch), batch_id)

    return (
        landed_file_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_vendor_counts(spark: SparkSession, landing: str, schema: T.StructType, mart: Mart, result: str,
                         checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge landed files and count each batch's new facts per vendor, below ``result``; ``vendor_counts`` adds them up.

    The keys counted so far are the mart's stored facts, so the stream itself
    keeps no state that grows, and no batch reads all facts. A batch's new
    facts are written before they are merged: if the batch is replayed, these
    are merged and counted, not what is new by then.
    """
    def merge(facts: DataFrame, months: list[str], batch_id: int) -> None:
        new = f"{result}/new_facts/batch={batch_id}"
        if not exists(f"{new}/_SUCCESS"):
            mart.new_fact_rows(facts, months).write.mode("overwrite").parquet(new)
        facts = mart.spark.read.schema(facts.schema).parquet(new)
        mart.merge_facts(facts, months)
        trips_by_vendor(facts).write.mode("overwrite").parquet(f"{result}/counts/batch={batch_id}")

    return stream_into_mart(spark, landing, schema, mart, checkpoint, files_per_batch, merge)


def vendor_counts(spark: SparkSession, result: str) -> DataFrame:
    """Trips per vendor that the stream writing to ``result`` has counted so far."""
    return spark.read.parquet(f"{result}/counts").groupBy("vendorid").agg(F.sum("trip_count").alias("trip_count"))
