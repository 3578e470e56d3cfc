"""Key audits. Spark enforces no key on file tables, so these are the checks.

Audits return offending rows or counts instead of raising, so a caller can
both gate a load on them and report what is wrong.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.spec import DIMENSIONS, FACT_TABLE, KEY


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def primary_key_violations(table: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Each key value that occurs more than once or has a NULL part, with its count.

    NULL parts group together. The count is a partial aggregate, so a key
    held by many rows is pre-counted on the map side.
    """
    key = list(key)
    counted = table.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where((F.col("occurrences") > 1) | _any_null(key))


def membership(fact: DataFrame, dimensions: Mapping[str, DataFrame], key: Sequence[str] = KEY) -> DataFrame:
    """The fact keys with one flag per dimension: ``_in_<short>`` is NULL where no member matches.

    Left joins against the distinct members, so the fact table is read
    once for all constraints and no row multiplies; the planner broadcasts
    a dimension whose measured size is under the threshold and shuffles the
    rest.
    """
    flagged = fact.select(*key)
    for table, dim in dimensions.items():
        short, cols = DIMENSIONS[table]
        # Distinct members, so a stored dimension that repeats a member
        # (itself a primary-key violation) cannot multiply fact rows.
        members = dim.select(*cols).distinct().withColumn(f"_in_{short}", F.lit(True))
        flagged = flagged.join(members, list(cols), "left")
    return flagged


def foreign_key_violations(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    key: Sequence[str] = KEY,
) -> DataFrame:
    """One row per fact row and broken constraint: ``constraint_name`` then the key."""
    shorts = [DIMENSIONS[t][0] for t in dimensions]
    broken = F.array(*[F.when(F.col(f"_in_{s}").isNull(), F.lit(s)) for s in shorts])
    flagged = membership(fact, dimensions, key)
    return flagged.select(
        F.explode(F.filter(broken, lambda name: name.isNotNull())).alias("constraint_name"), *key
    )


def integrity_summary(dimensions: Mapping[str, DataFrame], fact: DataFrame,
                      members: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Violation count of every primary and foreign key of the mart, one row each.

    Primary keys are checked on ``dimensions`` and ``fact``; foreign keys
    match ``fact`` against ``members`` (default: ``dimensions``), which lets
    a load check new fact rows against stored plus new members. Each count
    is a global aggregate, which yields a row even when nothing is
    violated, and the union runs as one job.
    """
    members = dimensions if members is None else members
    parts = []
    for table, dim in dimensions.items():
        _, cols = DIMENSIONS[table]
        parts.append(_count(primary_key_violations(dim, cols), f"pk_{table}"))
    parts.append(_count(primary_key_violations(fact, KEY), f"pk_{FACT_TABLE}"))
    shorts = [DIMENSIONS[t][0] for t in members]
    flags = membership(fact, members).agg(
        *[F.count(F.when(F.col(f"_in_{s}").isNull(), 1)).alias(f"fk_{s}") for s in shorts]
    )
    pairs = ", ".join(f"'fk_{s}', `fk_{s}`" for s in shorts)
    parts.append(flags.selectExpr(f"stack({len(shorts)}, {pairs}) as (constraint_name, violations)"))
    return reduce(DataFrame.unionAll, parts)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("constraint_name"), F.col("violations")
    )


def unused_members(dimensions: Mapping[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Dimension members that no fact row uses, in one long frame.

    Columns: ``dimension``, the two times, the two locations and ``code``
    (vendor, rate or payment); columns of other dimensions are NULL.
    """
    layout = ["pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"]
    parts = []
    for table, dim in dimensions.items():
        short, cols = DIMENSIONS[table]
        # The fact side is made distinct first, so a hot member (a vendor
        # holding most trips) is collapsed on the map side instead of being
        # shuffled whole into one task.
        unused = dim.join(fact.select(*cols).distinct(), list(cols), "left_anti")
        out = [F.lit(short).alias("dimension")]
        for c in layout:
            out.append(F.col(c) if c in cols else F.lit(None).cast(_layout_type(c)).alias(c))
        out.append(F.col(cols[0]).alias("code") if len(cols) == 1 else F.lit(None).cast("int").alias("code"))
        parts.append(unused.select(*out))
    return reduce(DataFrame.unionAll, parts)


def _layout_type(name: str) -> str:
    return "timestamp_ntz" if name.endswith("datetime") else "int"
