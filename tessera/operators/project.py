"""Projections and row-level rewrites: renames, sentinels, default flags, filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, columns: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Ordered projection: one output column per (source, alias), in that order.

    Sources may be qualified names (``u.site``) so a join's name collisions are
    settled by the aliases.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(alias)
                       for src, alias in columns])


def null_if_sentinel(column: str, sentinel: object) -> Column:
    """``column`` with its missing-value sentinel turned into NULL, keeping the name."""
    return F.nullif(F.col(column), F.lit(sentinel)).alias(column)


def flag_or_default(column: str, value: bool = False) -> Column:
    """Boolean ``column`` with NULL (a left-join miss) replaced by ``value``."""
    return F.coalesce(F.col(column), F.lit(value)).alias(column)


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Turn each column's missing-value sentinel into NULL (``nullif``).

    Only the exact sentinel is replaced; applying it twice changes nothing.
    """
    return df.select(*[null_if_sentinel(c, sentinels[c]) if c in sentinels else F.col(c)
                       for c in df.columns])


def default_flags(df: DataFrame, columns: Iterable[str], value: bool = False) -> DataFrame:
    """Replace NULL with ``value`` in boolean flag columns (left-join misses)."""
    cols = set(columns)
    return df.select(*[flag_or_default(c, value) if c in cols else F.col(c)
                       for c in df.columns])


def presence_flags(spine: DataFrame, key: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Add a boolean per child table: does the child hold a row with this key?

    Each child is reduced to its distinct keys before the join, so repeated child
    rows never multiply spine rows, and a hot key is collapsed map-side.
    """
    out = spine
    for flag, child in children.items():
        keys = child.select(F.col(key)).where(F.col(key).isNotNull()).distinct() \
            .withColumn(flag, F.lit(True))
        out = out.join(keys, on=key, how="left")
    return default_flags(out, children.keys())


def filter_conjunction(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows where every condition is TRUE; a NULL test fails the row."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & F.coalesce(c, F.lit(False))
    return df.where(cond)


def conditional_overwrite(df: DataFrame, condition: Column, column: str, value) -> DataFrame:
    """Set ``column`` to the constant ``value`` where ``condition`` holds."""
    dtype = df.schema[column].dataType
    return df.withColumn(
        column,
        F.when(F.coalesce(condition, F.lit(False)), F.lit(value).cast(dtype))
        .otherwise(F.col(column)))
