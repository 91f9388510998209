"""Pivots and reshaping: indicator flags, cross-tabs, transposition, wide <-> long."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def indicator_pivot(bridge: DataFrame, key: str, code_col: str,
                    flags: Mapping[int, str]) -> DataFrame:
    """One row per key of a bridge, one boolean per listed code.

    A flag is TRUE when the key has at least one bridge row with that code, else
    FALSE (never NULL). Unlisted codes and repeated rows change nothing. This is
    a single hash aggregate with map-side partial aggregation, so a key holding a
    large share of the bridge is reduced before the shuffle.
    """
    code = F.col(code_col)
    aggs = [F.coalesce(F.bool_or(code == F.lit(k)), F.lit(False)).alias(name)
            for k, name in flags.items()]
    return bridge.groupBy(key).agg(*aggs)


def conditional_means(df: DataFrame, index: Sequence[str], column: str, value: str,
                      cells: Mapping[str, str], digits: int | None = None) -> DataFrame:
    """Cross-tab of means: one row per index value, one column per listed cell.

    ``cells`` maps a value of ``column`` to its output column name; a cell with no
    non-null value is NULL. Means are rounded to ``digits`` when given.
    """
    c, v = F.col(column), F.col(value)
    aggs = []
    for cell_value, name in cells.items():
        mean = F.avg(F.when(c == F.lit(cell_value), v))
        aggs.append((F.round(mean, digits) if digits is not None else mean).alias(name))
    return df.groupBy(*index).agg(*aggs)


def row_mean(df: DataFrame, columns: Sequence[str], mean_alias: str = "mean",
             count_alias: str = "cells") -> DataFrame:
    """Add the mean of the non-null values across ``columns`` and how many there were."""
    arr = F.filter(F.array(*[F.col(c).cast("double") for c in columns]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    n = F.size(arr)
    return df.withColumn(mean_alias, F.when(n > 0, total / n)).withColumn(count_alias, n)


def transpose(df: DataFrame, index: str, name_col: str = "metric") -> DataFrame:
    """Turn rows into columns: a (index x metric) matrix becomes (metric x index).

    Values are cast to double. One output column per distinct ``index`` value,
    named by it; Spark finds the distinct values itself.
    """
    metrics = [c for c in df.columns if c != index]
    long = df.select(F.col(index).cast("string").alias(index),
                     *[F.col(m).cast("double").alias(m) for m in metrics]) \
        .unpivot(index, metrics, name_col, "value")
    return long.groupBy(name_col).pivot(index).agg(F.first("value"))


def wide_to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                 drop_value=0, variable: str = "variable", value: str = "value") -> DataFrame:
    """Entity-attribute-value rows from wide columns.

    One row per input row and value column, except where the value equals
    ``drop_value``; a NULL value keeps its row, so absent and zero stay distinct.
    """
    long = df.unpivot(list(ids), list(values), variable, value)
    return long.where(F.col(value).isNull() | (F.col(value) != F.lit(drop_value)))


def long_to_wide(df: DataFrame, key: str, variable: str, value: str,
                 columns: Mapping[str, str], agg=F.min,
                 count_alias: str | None = None) -> DataFrame:
    """Pivot EAV rows to one column per listed variable, aggregated with ``agg``.

    ``columns`` maps a variable (matched exactly) to its output column; variables
    not listed are ignored except in the optional row count.
    """
    var = F.col(variable)
    aggs = [agg(F.when(var == F.lit(v), F.col(value))).alias(name) for v, name in columns.items()]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)


def restore_wide(long: DataFrame, ids: Sequence[str], values: Sequence[str],
                 variable: str = "variable", value: str = "value",
                 fill=0, row_id: str | None = None) -> DataFrame:
    """Inverse of :func:`wide_to_long`: absent cells come back as ``fill``.

    ``row_id`` identifies the original row when ids alone repeat.
    """
    group = list(ids) + ([row_id] if row_id else [])
    aggs: list[Column] = []
    for v in values:
        present = F.max(F.when(F.col(variable) == v, F.lit(1)))
        got = F.first(F.when(F.col(variable) == v, F.col(value)), ignorenulls=True)
        aggs.append(F.when(present.isNull(), F.lit(fill)).otherwise(got).alias(v))
    return long.groupBy(*group).agg(*aggs)
