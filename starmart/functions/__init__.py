"""Column expressions shared by the operators."""

from starmart.functions.casts import checked_int, checked_measure, nan_to_null_column, wall_clock
from starmart.functions.labels import bar_colour, code_label, payment_label, vendor_label
from starmart.functions.months import file_month, month_text

__all__ = [
    "bar_colour",
    "checked_int",
    "checked_measure",
    "code_label",
    "file_month",
    "month_text",
    "nan_to_null_column",
    "payment_label",
    "vendor_label",
    "wall_clock",
]
