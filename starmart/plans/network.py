"""Where cabs gather in the long run: a random walk over the stored trips, run until it settles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.workspace import stage

# Share of moves that follow a stored trip; the others go anywhere.
FOLLOWED = 0.85
TOLERANCE = 1e-9


def location_importance(fact: DataFrame, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """(locationid, share): the part of all moves that end at each location in the long run.

    A cab takes one of the trips that start where it stands, each equally
    likely, with probability ``followed``, and else goes to any location; from
    a location where no trip starts it always does the latter. Trips are
    counted once per pair of locations, so rounds move pairs, not trips. Each
    round is written to the shared folder. It stops when all shares together
    are within ``tolerance`` of the settled state. Without trips there are no rows.
    """
    pairs = fact.groupBy(F.col("pulocationid").alias("start"), F.col("dolocationid").alias("end")).agg(F.count(F.lit(1)).alias("trips"))
    pairs = stage(pairs.where("start is not null and end is not null"), "trip-pairs")
    starts = pairs.groupBy("start").agg(F.sum("trips").alias("all_trips"))
    moves = stage(pairs.join(starts, "start").select("start", "end", (F.col("trips") / F.col("all_trips")).alias("part")), "moves")
    places = stage(pairs.select(F.explode(F.array("start", "end")).alias("locationid")).distinct(), "locations")
    count = places.count()
    shares = places.withColumn("share", F.lit(1.0 / max(count, 1)))
    apart = 1.0 if count else 0.0
    while apart > tolerance:
        arriving = shares.join(moves, shares.locationid == moves.start).groupBy(F.col("end").alias("locationid")).agg(F.sum(F.col("share") * F.col("part")).alias("arriving"))
        arrived = stage(shares.join(arriving, "locationid", "left").select("locationid", F.col("share").alias("before"), F.coalesce("arriving", F.lit(0.0)).alias("arriving")), "arrivals")
        anywhere = (1 - followed * arrived.agg(F.sum("arriving")).first()[0]) / count
        shares = arrived.select("locationid", "before", (followed * F.col("arriving") + anywhere).alias("share"))
        # Every round brings the shares closer by the factor `followed` at least.
        apart = shares.agg(F.sum(F.abs(F.col("share") - F.col("before")))).first()[0] * followed / (1 - followed)
        shares = shares.drop("before")
    return shares
