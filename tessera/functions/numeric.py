"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col, strip_ws

# A plain decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_numeric(c) -> Column:
    """Text -> double after trimming white space; anything else -> NULL.

    The pattern check comes first because Spark's own cast also accepts forms
    such as 'Infinity', 'NaN' or a trailing 'd', which are not numbers here.
    """
    text = strip_ws(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_unparseable(c) -> Column:
    """True where text is present (not NULL, not blank) but is not a number."""
    text = strip_ws(c)
    return (text.isNotNull() & (text != "")) & ~text.rlike(DECIMAL_PATTERN)


def round_half_away(c, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(_col(c), digits)


def safe_ratio(num, den) -> Column:
    """num / den, NULL on a NULL operand or a zero divisor (never an error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rounded_mean(c, digits: int, scale: int = 2) -> Column:
    """Mean of values carrying ``scale`` decimals, rounded half away from zero.

    The mean is taken in decimal arithmetic, so a true tie such as 0.335 rounds
    up instead of falling on either side of it in binary floating point.
    """
    return F.round(F.avg(_col(c).cast(f"decimal(38,{scale})")), digits).cast("double")
