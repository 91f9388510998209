"""Pair rows whose bounding boxes overlap, whatever the boxes' sizes.

Boxes are looked up in square cells of several sizes, each twice the one before. A box lies in
cells about as large as itself, so it touches four at most, and looks in every larger size that
the other side uses. One box of continental size adds one cell, not millions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINEST = 5  # the smallest cells measure 2^5 = 32 m


def box(min_x: Column | str, min_y: Column | str, max_x: Column | str, max_y: Column | str) -> Column:
    names = ("min_x", "min_y", "max_x", "max_y")
    return F.struct(*((F.col(c) if isinstance(c, str) else c).cast("double").alias(n)
                      for n, c in zip(names, (min_x, min_y, max_x, max_y), strict=True)))


def _with_level(df: DataFrame, column: str) -> DataFrame:
    b = F.col(column)
    side = F.greatest(b["max_x"] - b["min_x"], b["max_y"] - b["min_y"])
    return df.withColumn("__own", F.greatest(F.lit(FINEST), F.ceil(F.log2(F.when(side > 0, side)))).cast("int"))


def _in_cells(df: DataFrame, column: str, levels: Column, cut: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """A row for each cell that the box touches at each of the levels."""
    size = F.pow(F.lit(2.0), F.col("__level"))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(column)[low] / size), F.floor(F.col(column)[high] / size)))

    placed = df.withColumn("__level", F.explode(levels)).withColumn("__cx", cells("min_x", "max_x")) \
        .withColumn("__cy", cells("min_y", "max_y")).drop("__own")
    x, y = F.col("__cx"), F.col("__cy")
    return placed.withColumns(cut(box(x * size, y * size, (x + 1) * size, (y + 1) * size))) if cut else placed


def overlapping_boxes(left: DataFrame, right: DataFrame, left_box: str, right_box: str,
                      cut: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """Every pair of a left and a right row whose boxes overlap or touch, once.

    Column names of the two sides must differ. Rows without a finite box have no pairs.

    Where the left boxes are points, ``cut`` may shorten columns of the right side: it is given a
    cell's box, and returns what those columns have to hold for the points in that cell.
    """
    finite = " AND ".join("abs({0}." + c + ") < double('infinity')" for c in ("min_x", "min_y", "max_x", "max_y"))
    left = _with_level(left.where(finite.format(left_box)), left_box)
    right = _with_level(right.where(finite.format(right_box)), right_box)
    # at most one level for each power of two that a number can hold
    tagged = left.select("__own", F.lit(0).alias("side")).union(right.select("__own", F.lit(1))).distinct().collect()
    used = [sorted(r["__own"] for r in tagged if r["side"] == side) for side in (0, 1)]
    right = right.where(F.lit(bool(used[0])))  # without this, a side that meets nothing would still be sent out

    def coarser(levels: list[int], own_too: bool) -> Column:
        sizes = F.array(*map(F.lit, levels)).cast("array<int>")
        return F.filter(sizes, lambda s: s >= F.col("__own") if own_too else s > F.col("__own"))

    own = F.array("__own")
    small_left = _in_cells(left, left_box, coarser(used[1], True)), _in_cells(right, right_box, own, cut)
    small_right = _in_cells(left, left_box, own), _in_cells(right, right_box, coarser(used[0], False), cut)
    a, b = F.col(left_box), F.col(right_box)
    size = F.pow(F.lit(2.0), F.col("__level"))
    once = (F.floor(F.greatest(a["min_x"], b["min_x"]) / size) == F.col("__cx")) & \
        (F.floor(F.greatest(a["min_y"], b["min_y"]) / size) == F.col("__cy"))
    touch = (a["min_x"] <= b["max_x"]) & (b["min_x"] <= a["max_x"]) & (a["min_y"] <= b["max_y"]) & (b["min_y"] <= a["max_y"])

    def meet(sides: tuple[DataFrame, DataFrame]) -> DataFrame:
        return sides[0].join(sides[1], ["__level", "__cx", "__cy"]).where(touch & once).drop("__level", "__cx", "__cy")

    pairs = meet(small_left)
    return pairs.unionByName(meet(small_right)) if used[0] and used[1] and used[0][-1] > used[1][0] else pairs
