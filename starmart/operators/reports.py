"""The report tables behind the three figures, and related fact aggregates.

Each report is a pruned scan, a partial aggregate, one shuffle of the
partial results and a final aggregate; labels are applied to the few
result rows afterwards, so labelling follows grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.labels import bar_colour, payment_label, vendor_label
from starmart.functions.months import month_text
from starmart.functions.times import wall_micros
from starmart.spec import DISTANCE_VENDORS, MEASURES, PAYMENT_LEGEND_PREFIX


def _count() -> Column:
    return F.count(F.lit(1))


def filter_vendor_in(fact: DataFrame, vendors: Sequence[int] = DISTANCE_VENDORS) -> DataFrame:
    """Fact rows of the given vendors; NULL and every other code are dropped."""
    return fact.where(F.col("vendorid").isin(list(vendors)))


def trips_by_vendor(fact: DataFrame, alias: str = "trip_count") -> DataFrame:
    """Trip count per vendor, all vendors."""
    return fact.groupBy("vendorid").agg(_count().alias(alias))


def trips_by_payment_type(fact: DataFrame) -> DataFrame:
    """Trip count per payment code; unlabelled codes are ordinary groups."""
    return fact.groupBy("payment_type").agg(_count().alias("trip_count"))


def avg_distance_by_vendor(fact: DataFrame, vendors: Sequence[int] = DISTANCE_VENDORS) -> DataFrame:
    """Mean stored distance for the given vendors; the filter reaches the scan."""
    return (
        filter_vendor_in(fact, vendors)
        .groupBy("vendorid")
        .agg(F.avg("trip_distance").cast("double").alias("avg_distance"))
    )


def report_vendor_trips(fact: DataFrame) -> DataFrame:
    """Figure 1: trip count per vendor with its display label."""
    counted = trips_by_vendor(fact)
    return counted.select("vendorid", vendor_label(F.col("vendorid")).alias("vendor_label"), "trip_count")


def report_payment_mix(fact: DataFrame, legend_prefix: str = PAYMENT_LEGEND_PREFIX) -> DataFrame:
    """Figure 2: trip count per payment code with label and legend text."""
    counted = trips_by_payment_type(fact).withColumn("payment_label", payment_label(F.col("payment_type")))
    return counted.select(
        "payment_type",
        "payment_label",
        F.concat(F.lit(legend_prefix), F.col("payment_label")).alias("legend"),
        "trip_count",
    )


def _distance_of_listed(vendors: Sequence[int]) -> Column:
    return F.when(F.col("vendorid").isin(list(vendors)), F.col("trip_distance"))


def report_vendor_comparison(fact: DataFrame, vendors: Sequence[int] = DISTANCE_VENDORS) -> DataFrame:
    """Figure 3: trip count beside mean distance, with label and bar colour.

    One aggregate computes both numbers, so the fact table is read once;
    vendors outside ``vendors`` get a count and a NULL mean.
    """
    agg = fact.groupBy("vendorid").agg(
        _count().alias("trip_count"),
        F.avg(_distance_of_listed(vendors)).cast("double").alias("avg_distance"),
    )
    return agg.select(
        "vendorid",
        vendor_label(F.col("vendorid")).alias("vendor_label"),
        bar_colour(F.col("vendorid")).alias("colour"),
        "avg_distance",
        "trip_count",
    )


def reports_bundle(fact: DataFrame, vendors: Sequence[int] = DISTANCE_VENDORS,
                   legend_prefix: str = PAYMENT_LEGEND_PREFIX) -> DataFrame:
    """All three report tables as one long result from one read of the fact table.

    One aggregate over the grouping sets (vendor) and (payment code) reads
    the table once and shuffles once; each vendor group then yields its
    'vendor_trips' and 'vendor_comparison' rows and each payment group its
    'payment_mix' row, by exploding the few aggregated rows. Columns a
    report lacks are NULL.
    """
    grouped = fact.groupingSets([["vendorid"], ["payment_type"]], "vendorid", "payment_type").agg(
        _count().alias("trip_count"),
        F.avg(_distance_of_listed(vendors)).cast("double").alias("avg_distance"),
        F.grouping_id().alias("grouping"),
    )
    vendor, payment = F.col("vendorid"), F.col("payment_type")
    none_text, none_double = F.lit(None).cast("string"), F.lit(None).cast("double")

    def row(report, code, label, legend, colour, avg):
        return F.struct(
            F.lit(report).alias("report"), code.alias("code"), label.alias("label"), legend.alias("legend"),
            colour.alias("colour"), avg.alias("avg_distance"), F.col("trip_count").alias("trip_count"),
        )

    plabel = payment_label(payment)
    per_vendor = F.array(
        row("vendor_trips", vendor, vendor_label(vendor), none_text, none_text, none_double),
        row("vendor_comparison", vendor, vendor_label(vendor), none_text, bar_colour(vendor), F.col("avg_distance")),
    )
    per_payment = F.array(
        row("payment_mix", payment, plabel, F.concat(F.lit(legend_prefix), plabel), none_text, none_double),
    )
    # grouping_id has bit 0 set when payment_type is aggregated away.
    rows = F.when(F.col("grouping") == 1, per_vendor).otherwise(per_payment)
    return grouped.select(F.explode(rows).alias("r")).select("r.*")


def trips_by_location_pair(fact: DataFrame) -> DataFrame:
    """Trip count per directed (pickup, drop-off) location pair."""
    return fact.groupBy("pulocationid", "dolocationid").agg(_count().alias("trip_count"))


def trips_by_vendor_and_month(fact: DataFrame) -> DataFrame:
    """Trip count per vendor and wall-clock pickup month."""
    return (
        fact.groupBy("vendorid", month_text(F.col("pickup_datetime")).alias("pickup_month"))
        .agg(_count().alias("trip_count"))
    )


def distance_quantiles_by_vendor(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip distance per vendor.

    ``percentile_approx`` keeps a mergeable sketch per vendor and partition,
    so a vendor holding most rows never sends its rows to one task. The
    rank error is at most ``1 / accuracy`` of the vendor's row count.
    """
    q = F.percentile_approx(F.col("trip_distance").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("vendorid").agg(q.alias("q")).select(
        "vendorid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def trips_by_pickup_hour(fact: DataFrame) -> DataFrame:
    """Trip count and mean distance per vendor and wall-clock pickup hour (0-23).

    Shows the daily demand cycle of each vendor; ``hour`` of a zone-less
    timestamp involves no session time zone.
    """
    return fact.groupBy("vendorid", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        _count().alias("trip_count"), F.avg("trip_distance").cast("double").alias("avg_distance")
    )


def revenue_summary(fact: DataFrame) -> DataFrame:
    """Trips and the sum of every money column per pickup month, vendor and payment type.

    All subtotals and the grand total are included; a column summed over is NULL.
    """
    money = [m for m in MEASURES if m != "trip_distance"]
    months = fact.withColumn("pickup_month", month_text(F.col("pickup_datetime")))
    return months.cube("pickup_month", "vendorid", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"), *(F.sum(m).cast("decimal(38,3)").alias(m) for m in money)
    )


def peak_trips_in_progress(fact: DataFrame) -> DataFrame:
    """Most trips under way at one moment per vendor and day, and the first such moment.

    A trip counts from its pickup until just before its drop-off, on every day
    it touches. Each day is counted by itself, with trips that began earlier
    starting at midnight, so a large vendor is spread over its days.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    last = F.col("dropoff_datetime") - F.expr("interval 1 microsecond")
    parts = (
        fact.where("dropoff_datetime > pickup_datetime")
        .select("vendorid", "pickup_datetime", "dropoff_datetime",
                F.explode(F.sequence(F.to_date("pickup_datetime"), F.to_date(last))).alias("day"))
        .select("vendorid", "day", F.explode(F.array(
            F.struct(F.greatest("pickup_datetime", midnight).alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
        )).alias("event"))
        .where(F.to_date("event.at") == F.col("day"))
    )
    changes = parts.groupBy("vendorid", "day", F.col("event.at").alias("at")).agg(F.sum("event.change").alias("change"))
    so_far = Window.partitionBy("vendorid", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("trips", F.sum("change").over(so_far))
    return running.groupBy("vendorid", "day").agg(
        F.max("trips").alias("peak_trips"), F.max_by("at", F.struct("trips", -wall_micros(F.col("at")))).alias("peak_at")
    )
