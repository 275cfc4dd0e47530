"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """Date of text written exactly as yyyy-MM-dd that names a real calendar
    day; NULL for other layouts and impossible dates."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from `earlier` to `later`; days are ignored."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "MM")


def shift_months(d: Column | str, months: Column | int) -> Column:
    """First day of the month `months` after (or before, when negative) the month of d."""
    n = F.lit(months) if isinstance(months, int) else months
    return F.add_months(month_start(d), n)
