"""Dimension members: distinct present keys of conformed raw rows.

Each dimension reads the raw rows, not the fact rows, so it also holds
members that only incomplete rows carry. ``distinct`` is planned as a
partial plus final hash aggregate, so repeated members collapse on the map
side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import filter_key_not_null, type_columns
from starmart.spec import CODES, DIMENSIONS


def dimension_members(rows: DataFrame, table: str) -> DataFrame:
    """Distinct typed members of one dimension from conformed raw rows."""
    _, cols = DIMENSIONS[table]
    return type_columns(filter_key_not_null(rows, cols).select(*cols), cols).distinct()


def all_dimensions(rows: DataFrame, skip: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The five dimensions but those in ``skip``, keyed by table name."""
    return {table: dimension_members(rows, table) for table in DIMENSIONS if table not in skip}


def distinct_codes(rows: DataFrame) -> DataFrame:
    """The different combinations of codes in conformed raw rows.

    There are far fewer of them than rows, and every dimension but the time
    one has the same members whether built from them or from the rows.
    """
    return rows.select(*CODES).distinct()


def approx_dimension_sizes(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated member count per dimension in one pass over the raw rows.

    HyperLogLog++ sketches per dimension are merged across partitions, so
    the work is one scan plus a single-row aggregate, whatever the sizes.
    """
    typed = type_columns(rows, [c for _, cols in DIMENSIONS.values() for c in cols])
    aggs = []
    for table, (short, cols) in DIMENSIONS.items():
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        member = F.struct(*cols) if len(cols) > 1 else F.col(cols[0])
        aggs.append(F.approx_count_distinct(F.when(cond, member), rsd).cast("double").alias(short))
    wide = typed.agg(*aggs)
    pairs = ", ".join(f"'{short}', `{short}`" for short, _ in DIMENSIONS.values())
    return wide.selectExpr(f"stack({len(DIMENSIONS)}, {pairs}) as (dimension, estimate)")
