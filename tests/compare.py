"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("trip_records", "trip_records_v2", "stored_fact", "extract_catalog", "landing_listing")


def data_dir(scale: str) -> str:
    """The folder of one scale, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0].lower() for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, 4))
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.001"))) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", "" if v is None else str(v)) if v is not None else ("n", "")


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    if len(spark_rows) != len(ref_rows):
        return [f"row count {len(spark_rows)} != {len(ref_rows)}"]
    key = lambda r: tuple(_norm(v) for v in r)
    a, b = sorted(spark_rows, key=key), sorted(ref_rows, key=key)
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            out.append(f"{ra} != {rb}")
            if len(out) >= limit:
                break
    return out
