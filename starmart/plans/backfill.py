"""Loading a mart month file by month file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import fact_rows
from starmart.plans.mart import Mart, pickup_months
from starmart.plans.raw_load import FILE_COLUMN


def backfill_by_file(mart: Mart, raw: DataFrame, order: Sequence[str] = (FILE_COLUMN, "row_index")) -> DataFrame:
    """Merge the raw rows into the mart's fact table one source file at a time.

    Files are taken in name order; each iteration builds that file's fact
    rows, keeps those whose key is not stored yet (reading only the pickup
    months they touch) and appends them, so the table persists between
    iterations. The file list is the only thing collected: one name per
    file. Returns (source_file, rows_added, fact_rows_after).
    """
    spark = raw.sparkSession
    names = [r[0] for r in raw.select(FILE_COLUMN).distinct().orderBy(FILE_COLUMN).collect()]
    total = mart.table("fact_trip").count()
    out = []
    for name in names:
        rows = raw.where(F.col(FILE_COLUMN) == name)
        added = mart.merge_facts(fact_rows(rows, order=order), pickup_months(rows))
        total += added
        out.append((name, added, total))
    return spark.createDataFrame(out, "source_file string, rows_added long, fact_rows_after long")
