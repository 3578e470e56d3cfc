"""From raw extract rows to typed, deduplicated fact rows.

The order of the steps is part of the meaning: NaN becomes NULL first, the
completeness filter comes before any cap, and the cap comes before the
first-arrival deduplication, so an incomplete row never displaces a
complete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.casts import (
    checked_int,
    checked_measure,
    measure_in_range,
    nan_to_null_column,
    present_sql,
    wall_clock,
)
from starmart.spec import ARRIVAL, CODES, KEY, MART_COLUMNS, MEASURES, RAW_TO_MART, TIMES

FLOATING = (T.DoubleType, T.FloatType)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; order, types and values stay."""
    return df.toDF(*[c.lower() for c in df.columns])


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOATING)


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every float and double column; nothing else changes."""
    return df.select(
        [nan_to_null_column(f.name).alias(f.name) if isinstance(f.dataType, FLOATING) else F.col(f.name)
         for f in df.schema.fields]
    )


def present(df: DataFrame, name: str) -> Column:
    """True when the column holds a value: not NULL and, for floats, not NaN."""
    return F.expr(present_sql(name, is_floating(df, name)))


def all_present(df: DataFrame, names: Sequence[str]) -> Column:
    """True when every column in ``names`` holds a value, as one expression."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.expr(" AND ".join(present_sql(n, isinstance(types[n], FLOATING)) for n in names))


def project_rename(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 17 mart columns under mart names, raw types, plus any ``keep`` columns.

    Raw names match case-insensitively; ``tpep_`` prefixes are dropped.
    """
    lower = {c.lower(): c for c in raw.columns}
    cols = [F.col(lower[src]).alias(dst) for src, dst in RAW_TO_MART]
    cols += [F.col(lower[k.lower()]).alias(k.lower()) for k in keep]
    return raw.select(cols)


def conformed(raw: DataFrame, keep: Sequence[str] = ARRIVAL) -> DataFrame:
    """Mart names with NaN stored as NULL: the input of every mart step."""
    return nan_to_null(project_rename(raw, [k for k in keep if k.lower() in {c.lower() for c in raw.columns}]))


def filter_key_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose own key columns are all present; other columns are ignored."""
    return rows.where(all_present(rows, columns))


def filter_complete_trips(rows: DataFrame) -> DataFrame:
    """Rows whose 17 mart columns are all present. Nothing else is cleaned."""
    return rows.where(all_present(rows, MART_COLUMNS))


def cap_source_rows(rows: DataFrame, n: int, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The first ``n`` rows in arrival order; planned as a distributed top-k."""
    return rows.orderBy(*order).limit(n)


def typed_column(name: str) -> Column:
    """One mart column cast to its mart type, with the cast checks."""
    if name in TIMES:
        return wall_clock(name).alias(name)
    if name in CODES:
        return checked_int(name).alias(name)
    return checked_measure(name).alias(name)


def type_columns(rows: DataFrame, names: Sequence[str] = MART_COLUMNS) -> DataFrame:
    """Cast ``names`` to their mart types; other columns pass through."""
    wanted = set(names)
    return rows.select([typed_column(c) if c in wanted else F.col(c) for c in rows.columns])


def check_measures(rows: DataFrame, names: Sequence[str] = MEASURES) -> DataFrame:
    """Fail on any measure that cannot become ``decimal(38,3)``, keeping the doubles."""
    wanted = set(names)
    return rows.select([measure_in_range(c).alias(c) if c in wanted else F.col(c) for c in rows.columns])


def first_arrival_per_key(
    rows: DataFrame,
    key: Sequence[str] = KEY,
    order: Sequence[str] = ARRIVAL,
    keep_order: bool = False,
) -> DataFrame:
    """One row per key: the first to arrive, even when the other columns differ.

    Written as a grouped ``min`` of a struct led by the order columns, so the
    map side already keeps one row per key and partition (a partial
    aggregate) and a key that holds a large share of all rows is collapsed
    before the shuffle. Without order columns the remaining values order the
    rows, which keeps the result deterministic.
    """
    key = list(key)
    order = [c for c in order if c in rows.columns]
    values = [c for c in rows.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + values])).alias("_first")
    out = rows.groupBy(*key).agg(first)
    cols = [F.col(c) for c in key] + [F.col(f"_first.{c}").alias(c) for c in values]
    if keep_order:
        cols += [F.col(f"_first.{c}").alias(c) for c in order]
    return out.select(cols)


def fact_rows(raw: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Typed fact rows of raw extract rows, with raw names in any letter case: complete ones, first per key."""
    return facts_of_complete(filter_complete_trips(conformed(raw, order)), order)


def first_of_complete(rows: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The first per key of conformed, complete rows: keys typed, measures checked but still as they came.

    For steps that store facts on the way to the mart: its decimals take far
    longer to write and read than doubles.
    """
    keyed = check_measures(type_columns(rows, KEY))
    return first_arrival_per_key(keyed, KEY, order).select(*MART_COLUMNS)


def facts_of_complete(rows: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Typed fact rows of conformed, complete rows: the first per key.

    Every complete row is checked, but only in the double domain (codes are
    cast, measures range-checked) before the first-arrival aggregate; the
    exact decimal conversion then runs after the shuffle, on the surviving
    rows, spread over all shuffle partitions.
    """
    return type_columns(first_of_complete(rows, order), MEASURES)

