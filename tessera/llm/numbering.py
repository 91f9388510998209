"""Number the rows of each group from 0 without gaps, without one task a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_SLICES = 4096  # slices of a group that are numbered side by side


def number_rows(df: DataFrame, group: str, alias: str) -> DataFrame:
    """Add ``alias``: the row's place in its ``group``, from 0 without gaps, in no set order.

    A group is cut into a fixed number of slices by a hash of the row's position, so a
    group that holds a third of all rows is spread too; slices are counted first and
    start where the one before ends. The rows are checkpointed once, since counting and
    numbering must see the same positions: pass narrow rows. A null group is a group.
    An input column named ``alias`` is replaced.
    """
    checkpoint_dir(df.sparkSession)
    pinned = df.withColumn(alias, F.monotonically_increasing_id()).checkpoint()
    sliced = pinned.withColumns({"__slice": F.pmod(F.xxhash64(alias), F.lit(_SLICES)),
                                 "__group": F.coalesce(F.xxhash64(group), F.lit(0))})
    before = Window.partitionBy("__group").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("__group", "__slice").agg(F.count(F.lit(1)).alias("__n")) \
        .select("__group", "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    rank = F.row_number().over(Window.partitionBy("__group", "__slice").orderBy(alias))
    return sliced.withColumn("__rank", rank).join(starts, ["__group", "__slice"]) \
        .withColumn(alias, F.col("__start") + F.col("__rank") - 1).select(*pinned.columns)
