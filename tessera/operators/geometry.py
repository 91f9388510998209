"""Ring geometry as Spark column expressions.

A polygon is a ring column ``array<struct<x: double, y: double>>``. All
functions here build higher-order-function expressions (``transform``,
``aggregate``, ``exists``), so the geometry runs inside whole-stage code
generation with no Python on the row path.

A ring is taken as closed: the last vertex links back to the first, and a
repeated closing vertex adds nothing (:func:`open_ring` drops it).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_ring(ring) -> Column:
    """The ring without a repeated closing vertex."""
    r = _c(ring)
    n = F.size(r)
    closed = (n > 1) & (F.try_element_at(r, F.lit(-1)) == F.try_element_at(r, F.lit(1)))
    return F.when(closed, F.slice(r, 1, n - 1)).otherwise(r)


def ring_edges(ring) -> Column:
    """Edges of the closed ring: array<struct<i, ax, ay, bx, by>>, i from 0."""
    v = open_ring(ring)
    n = F.size(v)
    nxt = F.concat(F.slice(v, 2, F.greatest(n - 1, F.lit(0))), F.slice(v, 1, 1))
    return F.transform(F.arrays_zip(v.alias("a"), nxt.alias("b")), lambda e, i: F.struct(
        i.alias("i"), e["a"]["x"].alias("ax"), e["a"]["y"].alias("ay"),
        e["b"]["x"].alias("bx"), e["b"]["y"].alias("by")))


def _sum(edges: Column, term) -> Column:
    return F.aggregate(edges, F.lit(0.0), lambda acc, e: acc + term(e))


def signed_area(ring) -> Column:
    """Shoelace area, positive for counter-clockwise rings."""
    return _sum(ring_edges(ring), lambda e: e["ax"] * e["by"] - e["bx"] * e["ay"]) / 2.0


def area(ring) -> Column:
    return F.abs(signed_area(ring))


def perimeter(ring) -> Column:
    """Sum of edge lengths, closing edge included."""
    return _sum(ring_edges(ring), lambda e: F.sqrt(
        (e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2))


def centroid(ring) -> tuple[Column, Column]:
    """Area-weighted centroid; NULL when the area is 0."""
    edges = ring_edges(ring)

    def cross(e):
        return e["ax"] * e["by"] - e["bx"] * e["ay"]

    a6 = _sum(edges, cross) * 3.0
    cx = _sum(edges, lambda e: (e["ax"] + e["bx"]) * cross(e))
    cy = _sum(edges, lambda e: (e["ay"] + e["by"]) * cross(e))
    return F.when(a6 != 0, cx / a6), F.when(a6 != 0, cy / a6)


def shape_ratio(area_col, perimeter_col) -> Column:
    """4*pi*area / perimeter^2 (1 for a circle); NULL when the perimeter is 0."""
    p = _c(perimeter_col)
    return F.when(p != 0, F.lit(4 * math.pi) * _c(area_col) / (p * p))


def contains_point(edges, px, py) -> Column:
    """Even-odd rule: does the closed ring with these edges contain the point?

    Edges wholly above, below or left of the point don't matter and may be left out.
    """
    x, y = _c(px), _c(py)

    def crosses(e):
        straddles = (e["ay"] > y) != (e["by"] > y)
        x_at = (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return F.when(straddles & (x < x_at), F.lit(1)).otherwise(F.lit(0))

    hits = F.aggregate(_c(edges), F.lit(0), lambda acc, e: acc + crosses(e))
    return (hits % 2) == 1


def bbox(ring) -> dict[str, Column]:
    r = _c(ring)
    xs = F.transform(r, lambda p: p["x"])
    ys = F.transform(r, lambda p: p["y"])
    return {"min_x": F.array_min(xs), "max_x": F.array_max(xs),
            "min_y": F.array_min(ys), "max_y": F.array_max(ys)}


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.signum(v)


def segments_touch(e, f) -> Column:
    """Do segments e and f share at least one point (touching counts)?"""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    boxes = (F.least(e["ax"], e["bx"]) <= F.greatest(f["ax"], f["bx"])) & \
        (F.least(f["ax"], f["bx"]) <= F.greatest(e["ax"], e["bx"])) & \
        (F.least(e["ay"], e["by"]) <= F.greatest(f["ay"], f["by"])) & \
        (F.least(f["ay"], f["by"]) <= F.greatest(e["ay"], e["by"]))
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def self_crossing(ring) -> Column:
    """Do two non-adjacent edges of the closed ring touch or cross?

    Each ring is tested on its own row with nested ``exists``; edge pairs are
    never materialized as rows. The edges are bound once, as the only item of an
    array: named inside the tests, they would be built anew for every pair.
    """
    def meet(edges, e, f):
        closing = (e["i"] == 0) & (f["i"] == F.size(edges) - 1)
        return (f["i"] > e["i"] + 1) & ~closing & segments_touch(e, f)

    return F.exists(F.array(ring_edges(ring)), lambda edges: F.exists(
        edges, lambda e: F.exists(edges, lambda f: meet(edges, e, f))))


def clip_half_plane(points: Column, axis: str, bound: float | Column, keep_above: bool) -> Column:
    """One Sutherland-Hodgman step: the polygon clipped to x/y >= or <= bound."""
    b = bound if isinstance(bound, Column) else F.lit(float(bound))

    def inside(p):
        return p[axis] >= b if keep_above else p[axis] <= b

    def cross(p, q):
        other = "y" if axis == "x" else "x"
        t = (b - p[axis]) / (q[axis] - p[axis])
        o = p[other] + t * (q[other] - p[other])
        return F.struct(b.alias("x"), o.alias("y")) if axis == "x" else \
            F.struct(o.alias("x"), b.alias("y"))

    n = F.size(points)
    nxt = F.concat(F.slice(points, 2, F.greatest(n - 1, F.lit(0))), F.slice(points, 1, 1))
    pairs = F.arrays_zip(points.alias("p"), nxt.alias("q"))
    empty = F.array().cast("array<struct<x:double,y:double>>")

    def step(e):
        p, q = e["p"], e["q"]
        return F.when(inside(p) & inside(q), F.array(q)) \
            .when(inside(p) & ~inside(q), F.array(cross(p, q))) \
            .when(~inside(p) & inside(q), F.array(cross(p, q), q)) \
            .otherwise(empty)

    return F.flatten(F.transform(pairs, step))


def with_box_clip(df: DataFrame, ring: str, min_x, min_y, max_x, max_y,
                  alias: str = "clipped") -> DataFrame:
    """Add the closed ring clipped to an axis-aligned box (a convex clip window).

    For a simple ring the shoelace area of the result is the overlap area. Each
    of the four half-plane steps is its own projection, so every step reads the
    previous point list once instead of nesting four copies of it.
    """
    steps = [("x", min_x, True), ("x", max_x, False), ("y", min_y, True), ("y", max_y, False)]
    out = df.withColumn(alias, F.transform(open_ring(ring), lambda p: F.struct(
        p["x"].cast("double").alias("x"), p["y"].cast("double").alias("y"))))
    for axis, bound, above in steps:
        out = out.withColumn(alias, clip_half_plane(F.col(alias), axis,
                                                    _c(bound).cast("double"), above))
    return out
