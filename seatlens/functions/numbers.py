"""Number parsing and casting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading ASCII white space, then an optional sign and a run of ASCII digits.
_INT_PREFIX = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)"
# Optional sign, ASCII digits, optional fraction; nothing else.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def lenient_int(text: Column | str) -> Column:
    """Integer value of text as a lenient SQL cast reads it.

    The integer prefix after leading white space and an optional sign gives the
    value; text without such digits gives 0; NULL stays NULL.  A prefix too long
    for a bigint saturates at the bigint bounds.
    """
    text = _col(text)
    prefix = F.regexp_extract(text, _INT_PREFIX, 1)
    parsed = prefix.try_cast("bigint")
    saturated = F.when(prefix.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    value = (
        F.when(prefix == "", F.lit(0).cast("bigint"))
        .when(parsed.isNull(), saturated)
        .otherwise(parsed)
    )
    return F.when(text.isNull(), F.lit(None).cast("bigint")).otherwise(value)


def plain_number(text: Column | str) -> Column:
    """Double value of text made of an optional sign, ASCII digits and an
    optional fraction after removing outer spaces; NULL for anything else."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def truncate_to_long(c: Column | str) -> Column:
    """Number truncated toward zero to a bigint; NULL stays NULL."""
    return _col(c).try_cast("bigint")
