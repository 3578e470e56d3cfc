"""Zone-less times as numbers.

Spark turns a zone-less timestamp into a number by way of the session's time
zone, which moves values on days when clocks change. These expressions don't.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, as a long."""
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def wall_time(micros: Column) -> Column:
    """The zone-less timestamp so many microseconds after 1970-01-01 00:00."""
    rest = F.pmod(micros, F.lit(86_400_000_000))
    day = F.date_from_unix_date(((micros - rest) / 86_400_000_000).cast("int"))
    seconds = (rest.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
