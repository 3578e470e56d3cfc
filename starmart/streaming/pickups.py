"""Trips per pickup hour and location, counted as extracts land.

An extract holds trips of its month and of the days just before it. Rows
picked up then are on time and are counted by a stream that remembers the
keys of open hours only. All others are set aside in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.months import file_month
from starmart.functions.times import wall_micros, wall_time
from starmart.operators.conform import conformed, filter_complete_trips, type_columns
from starmart.spec import ARRIVAL, KEY
from starmart.streaming.landing import landed_file_stream

# Days before its month that an extract's rows are still on time.
GRACE_DAYS = 7
HOUR = 3_600_000_000


def complete_keys(raw: DataFrame) -> DataFrame:
    """Arrival and typed key of complete rows, the start of their pickup hour, and whether they are on time."""
    rows = type_columns(filter_complete_trips(conformed(raw)).select(*ARRIVAL, *KEY), KEY)
    month = F.to_date(F.concat(file_month(F.col("source_file")), F.lit("-01")))
    picked = F.to_date("pickup_datetime")
    on_time = (picked >= F.date_sub(month, GRACE_DAYS)) & (picked < F.add_months(month, 1))
    micros = wall_micros(F.col("pickup_datetime"))
    return rows.withColumns({"pickup_hour": wall_time(micros - F.pmod(micros, F.lit(HOUR))), "on_time": F.coalesce(on_time, F.lit(False))})


def stream_pickups(spark: SparkSession, landing: str, schema: T.StructType, result: str, checkpoint: str) -> list[StreamingQuery]:
    """Count what has landed and stop; ``pickups_by_hour`` reads the counts below ``result``.

    Extracts must land month by month, each in any number of files and
    batches. An hour is closed once a trip was seen that began more than a
    month and the days of grace later: then its keys are forgotten. A batch that is
    replayed after a crash replaces what it wrote before.
    """
    keys = complete_keys(landed_file_stream(spark, landing, schema))
    # The wall clock read as UTC, which has no gaps; only differences matter.
    clock = F.timestamp_micros(wall_micros(F.col("pickup_datetime")))
    counted = (
        keys.where("on_time").withColumn("clock", clock).withWatermark("clock", f"{31 + GRACE_DAYS} days")
        .dropDuplicates([*KEY, "clock"]).groupBy(F.window("clock", "1 hour"), "pickup_hour", "pulocationid").agg(F.count(F.lit(1)).alias("trips"))
        .select("pickup_hour", "pulocationid", "trips")
    )

    def write(rows: DataFrame, table: str, mode: str) -> StreamingQuery:
        def store(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{result}/{table}/batch={batch_id}")

        started = rows.writeStream.outputMode(mode).foreachBatch(store).option("checkpointLocation", f"{checkpoint}/{table}")
        return started.trigger(availableNow=True).start()

    aside = keys.where("not on_time").select("pickup_hour", "pulocationid", *ARRIVAL)
    return [write(counted, "counted", "update"), write(aside, "set_aside", "append")]


def pickups_by_hour(spark: SparkSession, result: str) -> DataFrame:
    """Per pickup hour and location: different trips that came on time, and rows set aside, those loaded twice counted once."""
    hour = ["pickup_hour", "pulocationid"]
    # An hour's count is written anew whenever it has grown.
    counted = spark.read.parquet(f"{result}/counted").groupBy(*hour).agg(F.max("trips").alias("trips"))
    aside = spark.read.parquet(f"{result}/set_aside").dropDuplicates(list(ARRIVAL)).groupBy(*hour).agg(F.count(F.lit(1)).alias("set_aside"))
    return counted.join(aside, hour, "full").select(*hour, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trips", "set_aside")))
