"""Checked casts into the mart's types.

Every check stays a native expression (``CASE`` plus ``raise_error``) so the
casts run inside whole-stage code generation and behave the same whether or
not the session runs in ANSI mode. Each expression is written as one SQL
text, so building a plan costs one call per column, not one per operator.

Failure messages are constants that name the column, not the value. The JVM
compiles no method of more than 8,000 bytes, and the checks of all mart
columns share one generated method; with messages put together from values it
is longer than that and runs several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
MEASURE_SQL_TYPE = "DECIMAL(38,3)"
# A double at or above 1e35 prints with 36 integer digits, one more than
# decimal(38,3) keeps; the comparison is also true for both infinities.
MEASURE_LIMIT_SQL = "1.0E35"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _failure(name: str, problem: str) -> str:
    text = f"{name}: {problem}".replace("'", "''")
    return f"raise_error('{text}')"


def nan_to_null_column(name: str) -> Column:
    """A floating-point NaN becomes NULL; every other value is kept."""
    return F.expr(f"nanvl({_quoted(name)}, CAST(NULL AS DOUBLE))")


def present_sql(name: str, floating: bool) -> str:
    """SQL test that a column holds a value: not NULL and, for floats, not NaN."""
    c = _quoted(name)
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if floating else f"{c} IS NOT NULL"


def checked_int(name: str) -> Column:
    """Cast a code column to a 32-bit integer, failing the job on a fraction or overflow.

    NULL stays NULL. Integral doubles such as ``1.0`` are fine. The input
    must already have its NaN turned into NULL.
    """
    c = _quoted(name)
    return F.expr(
        f"CASE WHEN {c} IS NULL THEN CAST(NULL AS INT) "
        f"WHEN {c} <> floor({c}) OR {c} < {INT_MIN} OR {c} > {INT_MAX} "
        f"THEN CAST({_failure(name, 'a value is not a 32-bit integer code')} AS INT) "
        f"ELSE CAST({c} AS INT) END"
    )


def checked_measure(name: str) -> Column:
    """Cast a measure column to ``decimal(38,3)``, failing on infinity or overflow.

    A double is rounded from its shortest decimal text to three places,
    ties away from zero (2.0035 -> 2.004, -1.0005 -> -1.001). NULL stays
    NULL; NaN must already be NULL.
    """
    c = _quoted(name)
    return F.expr(
        f"coalesce(try_cast({c} AS {MEASURE_SQL_TYPE}), CASE WHEN {c} IS NOT NULL "
        f"THEN CAST({_failure(name, 'a value does not fit decimal(38,3)')} AS {MEASURE_SQL_TYPE}) END)"
    )


def measure_in_range(name: str) -> Column:
    """The double itself, failing the job if it cannot become ``decimal(38,3)``.

    Pure double comparisons, so every raw row can be checked cheaply before
    the exact decimal conversion runs on fewer rows. NULL stays NULL; NaN
    must already be NULL.
    """
    c = _quoted(name)
    return F.expr(
        f"CASE WHEN abs({c}) >= {MEASURE_LIMIT_SQL} "
        f"THEN CAST({_failure(name, 'a value does not fit decimal(38,3)')} AS DOUBLE) ELSE {c} END"
    )


def wall_clock(name: str) -> Column:
    """A zone-less timestamp holding the same wall-clock value."""
    return F.expr(f"CAST({_quoted(name)} AS TIMESTAMP_NTZ)")
