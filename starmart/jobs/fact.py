"""Jobs that build the star from the raw extracts and audit it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.tables import ROW_CAP, stored_fact, trips, trips_v2
from starmart.operators import conform, dimensions, integrity, merge
from starmart.plans.mart import run_together, stored_dimensions
from starmart.plans.workspace import stage
from starmart.sources.extracts import union_extracts
from starmart.spec import DIMENSIONS, KEY, MEASURES



def capped_facts(raw: DataFrame, n: int) -> DataFrame:
    """Fact rows of only the first ``n`` complete raw rows."""
    return conform.facts_of_complete(conform.cap_source_rows(conform.filter_complete_trips(conform.conformed(raw)), n))


def capped_dimensions(raw: DataFrame, n: int) -> dict[str, DataFrame]:
    """Dimensions, each of only the first ``n`` raw rows that have its key."""
    rows = conform.conformed(raw)
    return {
        table: dimensions.dimension_members(conform.cap_source_rows(conform.filter_key_not_null(rows, cols), n), table)
        for table, (_, cols) in DIMENSIONS.items()
    }


def fact_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, typed fact rows of the raw extracts, first arrival per key."""
    return conform.fact_rows(trips(spark, folder))


def fact_trip_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of only the first 500 complete raw rows, as a capped load stores."""
    return capped_facts(trips(spark, folder), ROW_CAP)


def fact_trip_all_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of both extract generations at once, stacked by column name."""
    raw = union_extracts([trips(spark, folder), trips_v2(spark, folder)])
    return conform.fact_rows(raw)


def _dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return dimensions.dimension_members(conform.conformed(trips(spark, folder)), table)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (pickup, drop-off) pairs of the raw rows."""
    return _dimension(spark, folder, "dim_time")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed (pickup, drop-off) location pairs of the raw rows."""
    return _dimension(spark, folder, "dim_location")


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendor codes of the raw rows."""
    return _dimension(spark, folder, "dim_vendor")


def dim_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rate codes of the raw rows."""
    return _dimension(spark, folder, "dim_rate")


def dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payment codes of the raw rows."""
    return _dimension(spark, folder, "dim_payment")


def capped_load_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Capped fact rows that break a foreign key when each dimension has its own cap."""
    raw = trips(spark, folder)
    dims = capped_dimensions(raw, ROW_CAP)
    # At most ROW_CAP rows, written once instead of one raw top-k per constraint.
    capped = stage(capped_facts(raw, ROW_CAP), "capped-fact")
    return integrity.foreign_key_violations(capped, dims)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows per broken reference to dimensions built from the raw rows."""
    dims = stored_dimensions(conform.conformed(trips(spark, folder)))
    return integrity.foreign_key_violations(stored_fact(spark, folder), dims)


def mart_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violation count of every key constraint of raw-built dimensions and the stored fact.

    Each dimension feeds both its primary-key count and a foreign-key
    check, so the dimensions are written once to the shared folder and read
    twice instead of being rebuilt from the raw rows for each use.
    """
    built = stored_dimensions(conform.conformed(trips(spark, folder)))
    dims = run_together({t: (lambda df=df, t=t: stage(df, f"audit-{t}")) for t, df in built.items()})
    return integrity.integrity_summary(dims, stored_fact(spark, folder))


def unused_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension members built from the raw rows that no fact row uses."""
    raw = trips(spark, folder)
    dims = stored_dimensions(conform.conformed(raw))
    # The fact keys feed five anti joins; writing them once keeps the
    # first-arrival aggregate from running once per dimension.
    keys = stage(conform.fact_rows(raw).select(*KEY), "fact-keys")
    return integrity.unused_members(dims, keys)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the raw extracts whose key the stored fact table lacks."""
    batch = conform.fact_rows(trips(spark, folder))
    return merge.absent_rows(batch, stored_fact(spark, folder), KEY)


def stored_fact_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of stored facts that the raw extracts contradict: the key, the measure and both values.

    Merges never change stored rows, so these corrections have to be made by hand.
    """
    raw = conform.fact_rows(trips(spark, folder)).select(*KEY, F.struct(*MEASURES).alias("raw"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("stored_value"), F.col("raw")[m].alias("raw_value")) for m in MEASURES
    ]))
    both = stored_fact(spark, folder).join(raw, list(KEY)).select(*KEY, pairs.alias("pair"))
    return both.select(*KEY, "pair.*").where("stored_value != raw_value")
