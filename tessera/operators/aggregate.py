"""Aggregations: frequencies, group statistics, histograms, shares, common values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import rounded_mean
from tessera.operators.order import top_k_per_group


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for every table, all counted by one job.

    Each table contributes only a small integer tag per row, so the scans read
    no column; a partial aggregation leaves one count per table and task, and
    one small shuffle sums them. A table without rows counts 0.
    """
    tagged = None
    for tid, df in enumerate(tables.values()):
        t = df.select(F.lit(tid).alias("tid"))
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.groupBy("tid").agg(F.count(F.lit(1)).alias("rows"))
    names = tagged.sparkSession.createDataFrame(list(enumerate(tables)),
                                                "tid int, table_name string")
    # At most one count per table, a size known before the job runs.
    return names.join(F.broadcast(counts), "tid", "left").select(
        "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def group_stats(df: DataFrame, keys: Sequence[str], value: str, digits: int = 1) -> DataFrame:
    """Mean (rounded half away from zero), minimum and maximum of ``value`` per group."""
    return df.groupBy(*keys).agg(
        rounded_mean(value, digits, scale=0).alias("mean"),
        F.min(value).alias("min"), F.max(value).alias("max"))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Bins 1..``bins`` of equal width between the minimum and maximum.

    Bin i covers [lo, hi) with lo = min + (i-1)w and hi = min + i*w; the maximum
    goes into the last bin. Every bin appears, empty ones with n = 0. Values
    are counted per bin with a partial aggregation, so only ``bins`` rows per
    task reach the shuffle.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The bounds are scalar subqueries over one aggregate: Spark computes min and
    # max once and inlines them as constants in the counting stage.
    lo0 = values.select(F.min("v")).scalar()
    hi0 = values.select(F.max("v")).scalar()
    w = (hi0 - lo0) / F.lit(bins)
    v = F.col("v")
    guess = F.when(w == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((v - lo0) / w).cast("int") + 1))

    def lo_of(b):
        return lo0 + (b - 1) * w

    # Settle floating-point edge cases against the reported bin bounds.
    b = F.col("b0")
    fixed = F.when((b > 1) & (v < lo_of(b)), b - 1) \
        .when((b < bins) & (v >= lo_of(b + 1)) & (w > 0), b + 1).otherwise(b)
    counts = values.withColumn("b0", guess) \
        .select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin"), lo_of(F.col("bin")).alias("lo"), (lo0 + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def share_of_total(df: DataFrame, whole: Sequence[str], part: Sequence[str],
                   digits: int = 2) -> DataFrame:
    """Row count per (whole, part) group and its percentage of the whole's rows.

    Counting happens first, so the window that sums per whole runs over one row
    per group, not over the input rows.
    """
    counts = df.groupBy(*whole, *part).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*whole))
    return counts.withColumn("pct", F.round(F.col("n") * 100.0 / total, digits))


def most_common_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value.

    frequency = count / all rows of the frame. Columns are unpivoted into
    (column, value) pairs which a partial aggregation counts in the same task;
    the top-k per column is then taken on the counted values.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["column_name"], [F.col("n").desc(), F.col("value").asc()], k)
    return top.select(
        "column_name", F.col("position").cast("int"), "value", "n",
        (F.col("n") / total).alias("frequency"))
