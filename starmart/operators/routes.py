"""Views of trips by the route they take: odd fares, waits at the drop-off, and trips billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import wall_micros
from starmart.operators.conform import check_measures, conformed, filter_key_not_null, type_columns
from starmart.spec import ARRIVAL, KEY, TIMES

ROUTE = ("pulocationid", "dolocationid")
# A fare is unusual if it is further from the route's median than this many times the median distance.
UNUSUAL_DEVIATIONS = 5
# Charges of one trip differ by so much at most.
TWIN_SECONDS = 60
TWIN_TOTAL = "1.00"


def medians(counted: DataFrame, group: tuple[str, ...], value: str, times: str) -> DataFrame:
    """Each group's exact median of ``value``, where every row stands for ``times`` equal ones; the mean of the middle two.

    Only distinct values are sorted, so a group may have any number of rows.
    """
    order = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.withColumns({"_upto": F.sum(times).over(order), "_all": F.sum(times).over(Window.partitionBy(*group))})
    lower, upper = (F.min(F.when(test, F.col(value))) for test in (F.expr("2 * _upto >= _all"), F.expr("2 * _upto > _all")))
    return running.groupBy(*group).agg(((lower + upper) * F.lit("0.5").cast("decimal(1,1)")).alias("median"))


def unusual_fares(fact: DataFrame, deviations: int = UNUSUAL_DEVIATIONS) -> DataFrame:
    """Fact rows whose fare lies far from their route's median, with that median and the median distance from it."""
    fares = fact.groupBy(*ROUTE, "fare_amount").agg(F.count(F.lit(1)).alias("times"))
    usual = medians(fares, ROUTE, "fare_amount", "times").select(*ROUTE, F.col("median").cast("decimal(38,4)").alias("usual_fare"))
    apart = F.abs(F.col("fare_amount") - F.col("usual_fare")).cast("decimal(38,4)")
    distances = fares.join(usual, list(ROUTE)).withColumn("apart", apart).groupBy(*ROUTE, "apart").agg(F.sum("times").alias("times"))
    spread = medians(distances, ROUTE, "apart", "times").select(*ROUTE, F.col("median").cast("decimal(38,5)").alias("usual_deviation"))
    return (
        fact.select(*KEY, "fare_amount").join(usual.join(spread, list(ROUTE)), list(ROUTE))
        .where(apart > deviations * F.col("usual_deviation")).select(*KEY, "fare_amount", "usual_fare", "usual_deviation")
    )


def next_pickups(fact: DataFrame) -> DataFrame:
    """Every trip with the same vendor's next pickup where it ended, at or after its drop-off, and the wait in whole seconds.

    Trips that don't end after they begin take no part. Each day is searched
    by itself; a trip without a later pickup on its day takes the first of the
    next day that has one, so a busy location is spread over its days.
    """
    trips = fact.where("dropoff_datetime > pickup_datetime").select(*KEY)
    place = ["vendorid", "_place", "_day"]
    pickups = trips.select("vendorid", F.col("pulocationid").alias("_place"), F.col("pickup_datetime").alias("_pickup")).distinct()
    pickups = pickups.withColumn("_day", F.to_date("_pickup"))
    ends = trips.withColumns({"_place": F.col("dolocationid"), "_day": F.to_date("dropoff_datetime"), "_trip": F.lit(True)})

    later = Window.partitionBy(*place).orderBy(F.desc(F.coalesce("_pickup", "dropoff_datetime")), F.asc_nulls_first("_trip"))
    same_day = (
        ends.unionByName(pickups, allowMissingColumns=True).withColumn("_next", F.min("_pickup").over(later.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_trip")
    )
    days = ends.select(*place).distinct().unionByName(pickups.groupBy(*place).agg(F.min("_pickup").alias("_first")), allowMissingColumns=True)
    days = days.groupBy(*place).agg(F.min("_first").alias("_first"))
    after = Window.partitionBy(*place[:2]).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    next_day = days.select(*place, F.min("_first").over(after).alias("_later"))
    wait = F.floor((wall_micros(F.col("next_pickup")) - wall_micros(F.col("dropoff_datetime"))) / 1_000_000)
    return (
        same_day.join(next_day, place).withColumn("next_pickup", F.coalesce("_next", "_later"))
        .select(*KEY, "next_pickup", wait.cast("long").alias("wait_seconds"))
    )


def close_pickups(trips: DataFrame, seconds: int) -> DataFrame:
    """Every trip whose vendor has another pickup on its route at most ``seconds`` before or after, and few others.

    Each day is searched by itself, so a busy route is spread over its days; a
    pickup so close to midnight stays, as one on the other day may be near it.
    """
    within = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    pickup, day = F.col("pickup_datetime"), F.to_date("pickup_datetime")
    order = Window.partitionBy("vendorid", *ROUTE, "_day").orderBy(pickup)
    before = F.coalesce(F.lag(pickup).over(order), F.col("_day").cast("timestamp_ntz"))
    after = F.coalesce(F.lead(pickup).over(order), F.date_add("_day", 1).cast("timestamp_ntz"))
    near = trips.withColumn("_day", day).withColumns({"_before": before, "_after": after})
    return near.where((pickup <= F.col("_before") + within) | (F.col("_after") <= pickup + within)).select(*trips.columns)


def double_billed(raw: DataFrame, seconds: int = TWIN_SECONDS, total: str = TWIN_TOTAL) -> DataFrame:
    """Charges with an earlier twin: same vendor and route, times at most ``seconds`` and totals at most ``total`` apart.

    Returns each charge's file, row and total, and those of its earliest twin.
    Most charges have no other pickup near theirs and are left out first.
    Charges alike in all of this are compared as one, through buckets of
    ``seconds`` of their pickup; a twin is in the same or a neighbouring one.
    """
    alike = ["vendorid", *ROUTE, *TIMES, "total_amount"]
    charges = filter_key_not_null(conformed(raw), alike).where("total_amount > 0").select(*ARRIVAL, *alike)
    charges = close_pickups(check_measures(type_columns(charges, alike[:-1]), alike[-1:]), seconds)
    charges = type_columns(charges.dropDuplicates(list(ARRIVAL)), alike[-1:])
    arrival = F.struct(*ARRIVAL, "total_amount")
    bucket = F.floor(wall_micros(F.col("pickup_datetime")) / (seconds * 1_000_000)).cast("long")
    kinds = charges.groupBy(*alike).agg(F.min(arrival).alias("first")).withColumn("bucket", bucket)
    here = kinds.drop("first").withColumn("bucket", F.explode(F.array(*(F.col("bucket") + i for i in (-1, 0, 1)))))
    near = kinds.select("vendorid", *ROUTE, "bucket", "first", *(F.col(c).alias(f"other_{c}") for c in (*TIMES, "total_amount")))
    within = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    close = F.abs(F.col("total_amount") - F.col("other_total_amount")) <= F.lit(total).cast("decimal(38,3)")
    for time in TIMES:
        close &= F.col(time).between(F.col(f"other_{time}") - within, F.col(f"other_{time}") + within)
    first = here.join(near, ["vendorid", *ROUTE, "bucket"]).where(close).groupBy(*alike).agg(F.min("first").alias("first"))
    return (
        charges.join(first, alike).where(F.struct("first.source_file", "first.row_index") < F.struct(*ARRIVAL))
        .select(*ARRIVAL, "total_amount", F.col("first.source_file").alias("first_file"), F.col("first.row_index").alias("first_row"),
                F.col("first.total_amount").alias("first_total"))
    )
