"""The streaming merge and running count, with a stop and restart between landings."""

import os

from pyspark.sql import functions as F

from starmart.operators import conform
from starmart.plans.mart import new_mart
from starmart.plans.workspace import fresh_location
from starmart.spec import FACT_TABLE
from starmart.streaming import landing
from tests.edge_rows import edge_frame


def _land(spark, raw, folder, name, when):
    """Write the rows of one made-up extract as the single file ``folder/name``."""
    tmp = str(folder) + "-tmp-" + name
    raw.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))
    os.utime(os.path.join(folder, name), (when, when))


def _extracts(spark):
    raw = edge_frame(spark)
    first = raw.where("row_index <= 6").withColumn("source_file", F.lit("yellow_tripdata_2023-01.parquet"))
    second = raw.where("row_index > 6").withColumn("source_file", F.lit("yellow_tripdata_2023-02.parquet"))
    # A later file repeats row 1's key with other measures; the earlier row must stay.
    again = raw.where("row_index = 1").withColumn("trip_distance", F.lit(42.0)).withColumn(
        "source_file", F.lit("yellow_tripdata_2023-03.parquet"))
    return raw.schema, [first, second, again]


def test_stream_merge_survives_a_restart(spark, tmp_path):
    schema, files = _extracts(spark)
    folder = tmp_path / "landing"
    folder.mkdir()
    mart = new_mart(spark)
    checkpoint = fresh_location(spark, "stream")
    _land(spark, files[0], folder, "yellow_tripdata_2023-01.parquet", 1_000_000)
    landing.stream_into_mart(spark, str(folder), schema, mart, checkpoint).awaitTermination()
    assert mart.table(FACT_TABLE).count() == 3
    _land(spark, files[1], folder, "yellow_tripdata_2023-02.parquet", 1_000_100)
    _land(spark, files[2], folder, "yellow_tripdata_2023-03.parquet", 1_000_200)
    landing.stream_into_mart(spark, str(folder), schema, mart, checkpoint).awaitTermination()
    landing.stream_into_mart(spark, str(folder), schema, mart, checkpoint).awaitTermination()
    got = sorted(mart.table(FACT_TABLE).collect())
    expected = sorted(conform.fact_rows(files[0].unionByName(files[1]).unionByName(files[2])).collect())
    assert got == expected
    assert len(got) == 6 and 42 not in {float(r.trip_distance) for r in got}


def test_running_vendor_count_counts_each_key_once(spark, tmp_path):
    schema, files = _extracts(spark)
    folder = tmp_path / "landing"
    folder.mkdir()
    mart = new_mart(spark)
    result, checkpoint = fresh_location(spark, "counts"), fresh_location(spark, "stream")
    _land(spark, files[0], folder, "yellow_tripdata_2023-01.parquet", 1_000_000)
    landing.stream_vendor_counts(spark, str(folder), schema, mart, result, checkpoint).awaitTermination()
    _land(spark, files[1], folder, "yellow_tripdata_2023-02.parquet", 1_000_100)
    _land(spark, files[2], folder, "yellow_tripdata_2023-03.parquet", 1_000_200)
    landing.stream_vendor_counts(spark, str(folder), schema, mart, result, checkpoint).awaitTermination()
    counts = {r.vendorid: r.trip_count for r in landing.vendor_counts(spark, result).collect()}
    assert counts == {1: 2, 2: 3, 6: 1}
