"""Month text of timestamps and of extract file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.spec import EXTRACT_PREFIX


def month_text(ts: Column) -> Column:
    """'YYYY-MM' of a zone-less timestamp's wall-clock value.

    Built from ``year`` and ``month`` so no session time zone is involved. A
    format string is parsed again for every row, so only years that don't
    have four digits go that way.
    """
    year, month = F.year(ts), F.month(ts)
    usual = F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    return F.when(year.between(1000, 9999), usual).when(ts.isNotNull(), F.format_string("%04d-%02d", year, month))


def file_month(name: Column, prefix: str = EXTRACT_PREFIX) -> Column:
    """The 'YYYY-MM' that follows ``prefix`` in a file name or path, else NULL."""
    found = F.regexp_extract(name, prefix.replace(".", r"\.") + r"(\d{4}-\d{2})", 1)
    return F.when(found != "", found)
