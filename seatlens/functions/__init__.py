"""Column expressions shared by the operators.

Every helper returns a pyspark Column built from built-in functions, so the
work stays inside the JVM and whole-stage code generation.
"""

from seatlens.functions.dates import iso_date, month_offset, month_start, shift_months
from seatlens.functions.numbers import lenient_int, plain_number, truncate_to_long
from seatlens.functions.ids import padded_id
from seatlens.functions.ratios import rounded_percentage

__all__ = [
    "iso_date",
    "lenient_int",
    "month_offset",
    "month_start",
    "padded_id",
    "plain_number",
    "rounded_percentage",
    "shift_months",
    "truncate_to_long",
]
