"""Forecasting trips per pickup location from how each weekday went."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of a day relative to the same weekday one week later.
WEEKLY_DECAY = 0.7


def expected_trips(trips: DataFrame, first: date, last: date, decay: float = WEEKLY_DECAY) -> DataFrame:
    """Expected trips of every pickup location on each of the seven days after ``last``.

    ``trips`` has one row for each trip, with its pickup time and location;
    those from ``first`` to ``last`` are the history. A day's forecast is the
    weighted mean over all days of the same weekday, the latest weighing 1 and
    each earlier one ``decay`` times the next. Days without a trip count as 0.
    """
    day = F.to_date("pickup_datetime")
    counted = trips.where(day.between(F.lit(first), F.lit(last))).groupBy("pulocationid", day.alias("on")).agg(F.count(F.lit(1)).alias("trips"))
    weeks = F.floor(F.datediff(F.lit(last), "on") / 7).cast("int")  # before the latest such day
    weekly = counted.withColumn("weeks", weeks).withColumn("day", F.date_add("on", 7 * F.col("weeks") + 7))
    week = [last + timedelta(days=n) for n in range(1, 8)]
    days_of = {d: (d - first).days // 7 for d in week}  # days of that weekday in the history
    spine = counted.select("pulocationid").distinct().select(
        "pulocationid", F.explode(F.array(*(F.struct(F.lit(d).alias("day"), F.lit(n).alias("days")) for d, n in days_of.items()))).alias("coming")
    ).select("pulocationid", "coming.*")
    # At most one entry for each week of the history.
    seen = weekly.groupBy("pulocationid", "day").agg(F.sort_array(F.collect_list(F.struct("weeks", "trips"))).alias("seen"))
    # The mean is taken of what lies above the lowest count, so that equal counts give exactly that number.
    lowest = F.when(F.size("seen") == F.col("days"), F.array_min("seen.trips")).otherwise(0)
    above = F.aggregate("seen", F.lit(0.0), lambda total, s: total + F.pow(F.lit(decay), s["weeks"]) * (s["trips"] - F.col("lowest")))
    weights = (1 - F.pow(F.lit(decay), F.col("days"))) / (1 - decay) if decay != 1 else F.col("days")
    return (
        spine.join(seen, ["pulocationid", "day"], "left").withColumn("lowest", lowest)
        .select("pulocationid", "day", F.coalesce(F.col("lowest") + above / weights, F.lit(0.0)).alias("expected_trips"))
    )
