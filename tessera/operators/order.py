"""Sorting, global ranks, top-k lists and arg-extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], alias: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    A window without PARTITION BY would pull every row into one task. Instead
    the rows are range-partitioned and sorted by Spark, the sorted partitions
    are pinned with a reliable checkpoint (range bounds come from sampling, so
    two evaluations could split rows differently), and each row's position is
    its partition's offset plus its index inside the partition. Only one count
    per partition travels to build the offsets. Rows equal in every order key
    get consecutive positions in an arbitrary order among themselves.
    """
    checkpoint_dir(df.sparkSession)
    pinned = df.orderBy(*order).checkpoint(eager=True)
    rid = F.monotonically_increasing_id()
    indexed = pinned.withColumn("__rid", rid)
    part = F.shiftright(F.col("__rid"), _ROW_BITS)
    local = F.col("__rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = indexed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    ranked = indexed.withColumn("__part", part).withColumn("__local", local) \
        .join(F.broadcast(offsets), "__part")
    return ranked.withColumn(alias, F.col("__offset") + F.col("__local") + 1) \
        .drop("__rid", "__part", "__local", "__offset")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    alias: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` with a group limit applied before the
    shuffle, so even a group holding most rows sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w)).where(F.col(alias) <= k)


def arg_extremes(df: DataFrame, label: str, value: str) -> DataFrame:
    """One row: (hi_label, hi_value, lo_label, lo_value) over non-null values.

    Ties go to the label that sorts first. ``min_by`` over a (value, label)
    struct makes this a single aggregate with partial aggregation.
    """
    v, lab = F.col(value).cast("double"), F.col(label)
    rows = df.where(F.col(value).isNotNull())
    return rows.agg(
        F.min_by(lab, F.struct(-v, lab)).alias("hi_label"), F.max(v).alias("hi_value"),
        F.min_by(lab, F.struct(v, lab)).alias("lo_label"), F.min(v).alias("lo_value"))
