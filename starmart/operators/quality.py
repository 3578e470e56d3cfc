"""Data-quality views of the raw rows: what the fact load skips or loses."""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.months import file_month, month_text
from starmart.functions.casts import present_sql
from starmart.operators.conform import FLOATING, all_present, conformed, filter_complete_trips, type_columns
from starmart.spec import ARRIVAL, KEY, MART_COLUMNS, MEASURES


def rejected_rows(rows: DataFrame, keep: Sequence[str] = ARRIVAL) -> DataFrame:
    """Rows the fact load skips as incomplete, naming their missing mart columns.

    ``missing_columns`` lists the absent columns (NULL or NaN) in mart order,
    comma-separated; ``missing_count`` is their number.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    absent = {c: f"NOT {present_sql(c, isinstance(types[c], FLOATING))}" for c in MART_COLUMNS}
    names = ", ".join(f"CASE WHEN {test} THEN '{c}' END" for c, test in absent.items())
    count = " + ".join(f"CASE WHEN {test} THEN 1 ELSE 0 END" for test in absent.values())
    return rows.where(~all_present(rows, MART_COLUMNS)).select(
        *keep,
        F.expr(f"concat_ws(',', {names})").alias("missing_columns"),
        F.expr(f"CAST({count} AS INT)").alias("missing_count"),
    )


def key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys whose complete rows disagree on the (rounded) measures.

    Rounded tuples are counted first, then the tuples of each key. The first
    shuffle is by key and measures, which spreads a key with many versions
    over many tasks; the second moves only keys and counts. Measures that came
    as doubles are compared as doubles again once rounded: these are equal
    for equal decimals only, and take a third of the memory.
    """
    typed = type_columns(filter_complete_trips(rows).select(*MART_COLUMNS), [*KEY, *MEASURES])
    typed = typed.withColumns({c: F.col(c).cast("double") for c in MEASURES if isinstance(rows.schema[c].dataType, T.DoubleType)})
    versions = typed.groupBy(*KEY, *MEASURES).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("long").alias("rows")
    )
    return per_key.where(F.col("versions") >= 2)


def repeated_rows(raw: DataFrame, identity: Sequence[str] = ARRIVAL) -> DataFrame:
    """Row identities that occur more than once, with their number of copies."""
    return (
        raw.groupBy(*identity)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_rows(raw: DataFrame, pickup: str = "tpep_pickup_datetime", file_col: str = "source_file") -> DataFrame:
    """Rows per file and pickup month where the month differs from the file's month.

    Rows with no pickup time count under a NULL month.
    """
    lower = {c.lower(): c for c in raw.columns}
    month = month_text(F.col(lower[pickup.lower()]))
    fmonth = file_month(F.col(lower[file_col.lower()]))
    differs = month.isNull() | ~month.eqNullSafe(fmonth)
    return (
        raw.where(differs)
        .groupBy(F.col(lower[file_col.lower()]).alias("source_file"), month.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def schema_drift(old: T.StructType, new: T.StructType) -> list[tuple]:
    """Column-by-column comparison of two schemas, names compared in lower case.

    Returns rows of (column_name, type_v1, type_v2, pos_v1, pos_v2, drifted);
    a column drifts when one side lacks it or the types differ.
    """
    def index(schema: T.StructType) -> dict[str, tuple[str, int]]:
        return {f.name.lower(): (_type_name(f.dataType), i + 1) for i, f in enumerate(schema.fields)}

    a, b = index(old), index(new)
    names = list(a) + [n for n in b if n not in a]
    out = []
    for n in names:
        ta, pa = a.get(n, (None, None))
        tb, pb = b.get(n, (None, None))
        out.append((n, ta, tb, pa, pb, ta is None or tb is None or ta != tb))
    return out


SCHEMA_DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("type_v1", T.StringType()),
    T.StructField("type_v2", T.StringType()),
    T.StructField("pos_v1", T.IntegerType()),
    T.StructField("pos_v2", T.IntegerType()),
    T.StructField("drifted", T.BooleanType()),
])


def month_gaps(raw: DataFrame, pickup: str = "tpep_pickup_datetime", file_col: str = "source_file") -> DataFrame:
    """Rows per file and month gap: pickup month minus the file's month, in months.

    0 is a row of the file's own month, -1 a row of the month before. Rows
    without a pickup time or a dated file name are left out. The widest
    gaps tell how many months a merge of one file must read.
    """
    lower = {c.lower(): c for c in raw.columns}
    ts = F.col(lower[pickup.lower()])
    fmonth = file_month(F.col(lower[file_col.lower()]))
    file_index = F.substring(fmonth, 1, 4).cast("int") * 12 + F.substring(fmonth, 6, 2).cast("int")
    gap = (F.year(ts) * 12 + F.month(ts)) - file_index
    return (
        raw.where(ts.isNotNull() & fmonth.isNotNull())
        .groupBy(F.col(lower[file_col.lower()]).alias("source_file"), gap.alias("month_gap"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def matched_refunds(raw: DataFrame) -> DataFrame:
    """Complete trips charged and refunded with the same amount.

    Grouped by both times, both locations, vendor, rate code and the absolute
    total, whatever the payment type: a disputed refund carries another one.
    Rows loaded twice count once.
    """
    group = [c for c in KEY if c != "payment_type"]
    complete = filter_complete_trips(conformed(raw))
    once = type_columns(complete.select(*ARRIVAL, *KEY, "total_amount"), [*KEY, "total_amount"]).dropDuplicates(list(ARRIVAL))
    total = F.col("total_amount")
    counted = once.groupBy(*group, F.abs(total).alias("amount")).agg(
        F.count_if(total > 0).alias("charges"), F.count_if(total < 0).alias("refunds")
    )
    net = (F.col("amount") * (F.col("charges") - F.col("refunds")).cast("decimal(20,0)")).cast("decimal(38,3)")
    return counted.where("charges > 0 and refunds > 0").withColumn("net_amount", net)


def row_outcomes(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per extract, what becomes of its raw rows when they are merged into the ``stored`` facts.

    Each row counts once: as a copy of a row met before, as incomplete, as one
    whose key arrived earlier, as already stored, or as a new fact. Repeats are
    counted before they are compared, so a common key is no single task.
    """
    rows = conformed(raw)
    complete = all_present(rows, MART_COLUMNS)
    keyed = type_columns(rows.select(*ARRIVAL, complete.alias("complete"), *(F.when(complete, F.col(c)).alias(c) for c in KEY)), KEY)
    once = keyed.groupBy(*ARRIVAL, "complete", *KEY).agg(F.count(F.lit(1)).alias("rows"))
    per_file = once.groupBy("complete", *KEY, "source_file").agg(F.count(F.lit(1)).alias("different"), F.sum("rows").alias("rows"))
    first = F.row_number().over(Window.partitionBy("complete", *KEY).orderBy("source_file")) == 1
    known = stored.select(*KEY).distinct().withColumn("stored", F.lit(True))
    met = per_file.withColumn("first", (F.col("complete") & first).cast("long")).join(known, list(KEY), "left")
    return met.groupBy("source_file").agg(
        F.sum("rows").alias("rows_read"),
        F.sum(F.col("rows") - F.col("different")).alias("copies"),
        F.sum(F.when(F.col("complete"), 0).otherwise(F.col("different"))).alias("incomplete"),
        F.sum(F.when(F.col("complete"), F.col("different") - F.col("first")).otherwise(0)).alias("repeated_keys"),
        F.sum(F.when(F.col("stored"), F.col("first")).otherwise(0)).alias("already_stored"),
        F.sum(F.when(F.col("stored"), 0).otherwise(F.col("first"))).alias("new_facts"),
    )
