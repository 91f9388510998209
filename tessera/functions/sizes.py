"""Storage size text such as '24 kB', '1.5 MB' or '8192 bytes'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col

# A number, optional spaces and a unit; the unit is matched ignoring case.
SIZE_PATTERN = r"^\s*([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(?i)(bytes|kb|mb|gb)\s*$"

# Powers of 1024 per unit, lower-cased.
UNIT_FACTORS = {"bytes": 1, "kb": 1024, "mb": 1024 ** 2, "gb": 1024 ** 3}


def size_bytes_exact(c) -> Column:
    """Size text -> bytes as a double; NULL when the text is not a size."""
    text = _col(c)
    number = F.regexp_extract(text, SIZE_PATTERN, 1)
    unit = F.lower(F.regexp_extract(text, SIZE_PATTERN, 2))
    factor = F.coalesce(*[F.when(unit == k, F.lit(v)) for k, v in UNIT_FACTORS.items()])
    return F.when(text.rlike(SIZE_PATTERN), number.try_cast("double") * factor)


def size_to_bytes(c) -> Column:
    """Size text -> whole bytes (rounded down); other text or NULL -> 0."""
    return F.coalesce(F.floor(size_bytes_exact(c)).cast("bigint"), F.lit(0).cast("bigint"))


def bytes_to_mb_text(c) -> Column:
    """Bytes -> '<n> MB' with n rounded to 2 decimals; '0 MB' when not positive."""
    b = _col(c)
    mb = F.round(b.cast("double") / F.lit(1024.0 * 1024.0), 2)
    return F.when(b.isNull() | (b <= 0), F.lit("0 MB")).otherwise(
        # by way of a decimal, as large doubles turn into scientific notation
        F.concat(F.regexp_replace(mb.cast("decimal(38,2)").cast("string"), "0$", ""), F.lit(" MB")))
