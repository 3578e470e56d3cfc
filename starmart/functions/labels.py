"""Display labels of the report figures as native ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.spec import (
    COLOUR_FALLBACK,
    PAYMENT_FALLBACK,
    PAYMENT_LABELS,
    VENDOR_COLOURS,
    VENDOR_FALLBACK,
    VENDOR_LABELS,
)


def code_label(c: Column, labels: Mapping[int, str], fallback: str) -> Column:
    """Map codes to text; any other code, NULL included, gets ``fallback``."""
    expr = None
    for code, text in labels.items():
        expr = F.when(c == code, F.lit(text)) if expr is None else expr.when(c == code, F.lit(text))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def vendor_label(c: Column, labels: Mapping[int, str] = VENDOR_LABELS, fallback: str = VENDOR_FALLBACK) -> Column:
    return code_label(c, labels, fallback)


def payment_label(c: Column, labels: Mapping[int, str] = PAYMENT_LABELS, fallback: str = PAYMENT_FALLBACK) -> Column:
    return code_label(c, labels, fallback)


def bar_colour(c: Column, colours: Mapping[int, str] = VENDOR_COLOURS, fallback: str = COLOUR_FALLBACK) -> Column:
    return code_label(c, colours, fallback)
