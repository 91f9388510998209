"""Boxes of all sizes and shared polygon borders against brute force. Shapes are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.cells import box, overlapping_boxes
from tessera.plans import borders

POLYGON = "poly_id long, ring array<struct<x:double,y:double>>"


def test_boxes_of_all_sizes_meet_once(spark):
    draw = random.Random(2)

    def boxes(n: int, first: int) -> list[tuple]:
        out = [(first + i, x := draw.uniform(-500, 500), y := draw.uniform(-500, 500), x + draw.choice([0, 1, 40, 64, 900]),
                y + draw.choice([0, 3, 64, 300])) for i in range(n)]
        return [*out, (first + n, -1e9, 0.0, 10.0, 10.0), (first + n + 1, math.nan, 0.0, 1.0, 1.0), (first + n + 2, None, 0.0, 1.0, 1.0)]

    one, two = boxes(80, 0), boxes(60, 1000)
    tables = [spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
              .select(F.col("id").alias(name), box("a", "b", "c", "d").alias(f"{name}_box")) for name, rows in (("p", one), ("q", two))]
    got = [(r.p, r.q) for r in overlapping_boxes(*tables, "p_box", "q_box").collect()]
    want = {(p[0], q[0]) for p in one for q in two if None not in p + q
            and p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4]}
    assert len(got) == len(set(got)) and set(got) == want
    assert overlapping_boxes(tables[0].limit(0), tables[1], "p_box", "q_box").count() == 0


def shared(spark, rings: dict[int, list]) -> dict:
    table = spark.createDataFrame([(i, [(float(x), float(y)) for x, y in r]) for i, r in rings.items()], POLYGON)
    return {(r.poly_id, r.neighbour_id): (r.border_length, r.overlap_length) for r in borders.shared_borders(table).collect()}


def test_known_neighbours(spark):
    square = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    found = shared(spark, {
        1: square,
        2: [(10, 2), (20, 2), (20, 30), (10, 30), (10, 2)],  # right of it, with no vertex in common
        3: [(0, 0), (0, 10), (4, 10), (10, 10), (10, 0)],  # the same square, reversed, unclosed, with one more vertex
        4: [(10, 10), (20, 40), (5, 40), (10, 10)],  # touches in one point, and runs through 2
        5: [(5, 5), (15, 5), (15, 6), (5, 6), (5, 5)],  # only crosses
        6: [(2, 0), (8, 0), (8, 3), (2, 3), (2, 0)],  # inside along the lower side
        7: [(0, 0), (10, 10), (0, 10), (10, 0), (0, 0)],  # crosses itself
        8: [(-1e9, -5), (10, -5), (10, 0), (-3, 0), (-1e9, -5)],  # one vertex far off
    })
    want = {(1, 2): (8, 0), (2, 3): (8, 0), (1, 3): (0, 40), (1, 6): (0, 6), (3, 6): (0, 6), (1, 8): (10, 0), (3, 8): (10, 0), (6, 8): (6, 0)}
    assert found == {k: pytest.approx(v) for k, v in want.items()}


def test_turned_neighbours_and_split_edges(spark):
    """Two halves of a turned rectangle on coordinates of UTM size, one with vertices along the cut."""
    def at(u: float, v: float) -> tuple[float, float]:
        return 500_000 + 0.8 * u - 0.6 * v, 2_170_000 + 0.6 * u + 0.8 * v

    cut = [at(50, v) for v in (0, 7, 21.5, 40)]
    found = shared(spark, {1: [at(0, 0), *cut, at(0, 40)], 2: [at(50, 40), at(90, 40), at(90, 0), at(50, 0)]})
    assert found == {(1, 2): (pytest.approx(40, abs=1e-5), 0)}


def test_crowded_edges_are_not_all_compared(spark):
    draw, rings = random.Random(5), []
    for i in range(1500):  # small triangles on top of each other, none along another
        x, y = draw.uniform(0, 30), draw.uniform(0, 30)
        rings.append((i, [(x + 9 * math.cos(t), y + 9 * math.sin(t)) for t in (draw.uniform(k, k + 2) for k in (0, 2, 4))]))
    edges = borders._edges(spark.createDataFrame(rings, POLYGON)).checkpoint()
    assert edges.count() == 4500
    assert borders._near_edges(edges).where("one_id != two_id").count() < 4500


def test_short_edges_and_short_stretches(spark):
    """Borders made of millimetres, and edges that run together by their tips alone."""
    found = shared(spark, {
        1: [(0, 0), (1, 0), (1, 1), (0, 1)],
        2: [(1, 0), (2, 0), (2, 1), *((1, 1 - k * 0.004) for k in range(250))],
        3: [(2.004, -1), (2, -1), *((2, -1 + k * 0.006) for k in range(1, 334)), (2.004, 1.0)],
        4: [(0.993, 1), (1.5, 1), (1.5, 2), (0.993, 2)],
    })
    assert {k: v for k, v in found.items() if k in {(1, 2), (2, 3)}} == {(1, 2): (pytest.approx(1), 0), (2, 3): (pytest.approx(0.998), 0)}
    assert found[2, 4] == (pytest.approx(0.5), 0) and (1, 4) not in found  # 7 mm are too few
    tips = {1: [(0, 0), (1, 0), (1, 1), (0, 1)], 2: [(0.993, 1), (2, 1), (2, 0.5), (3, 0.5), (3, 3), (-2, 3), (-2, 1), (0.007, 1), (0.5, 2)]}
    assert shared(spark, tips) == {(1, 2): (pytest.approx(0.014), 0)}


def _together(one: list, two: list) -> tuple[float, float]:
    """Both lengths by cutting every edge of one ring at the other's vertices and looking at the middles."""
    def corners(ring: list) -> list:
        ring = [tuple(p) for p in ring]
        ring = ring[:-1] if ring[0] == ring[-1] else ring
        turn = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))
        return ring if turn > 0 else ring[::-1]

    sums, b = [0.0, 0.0], corners(two)
    a = corners(one)
    for p, q in zip(a, a[1:] + a[:1]):
        length = math.dist(p, q)
        if length:
            d = ((q[0] - p[0]) / length, (q[1] - p[1]) / length)
            cuts = sorted({0.0, length, *(t for v in b if 0 < (t := (v[0] - p[0]) * d[0] + (v[1] - p[1]) * d[1]) < length)})
            for s, t in zip(cuts, cuts[1:]):
                m = (p[0] + d[0] * (s + t) / 2, p[1] + d[1] * (s + t) / 2)
                for r, e in zip(b, b[1:] + b[:1]):
                    side = math.dist(r, e)
                    if side and abs(math.dist(r, m) + math.dist(m, e) - side) < 1e-9 and \
                            abs(d[0] * (e[1] - r[1]) - d[1] * (e[0] - r[0])) < 1e-7 * side:
                        sums[d[0] * (e[0] - r[0]) + d[1] * (e[1] - r[1]) > 0] += t - s
                        break
    return tuple(sums)


def test_borders_match_brute_force(spark, root):
    table = spark.read.parquet(f"{root}/arch_polygons.parquet")
    rings = {r.poly_id: r.ring for r in table.where(~borders.G.self_crossing("ring")).select("poly_id", "ring").collect()}
    want = {}
    for i in rings:
        for j in rings:
            if i < j:
                border, overlap = _together(rings[i], rings[j])
                if border + overlap > 0.01:
                    want[i, j] = (pytest.approx(border, abs=1e-4), pytest.approx(overlap, abs=1e-4))
    assert {(r.poly_id, r.neighbour_id): (r.border_length, r.overlap_length)
            for r in borders.polygon_adjacency(spark, root).collect()} == want


def test_edges_are_sent_out_once(spark):
    """Edges of one size meet each other in one exchange, and none is sent to look for short edges where there are none."""
    rings = [(i, [(40.0 * i, 0.0), (40.0 * i + 40, 0.0), (40.0 * i + 40, 30.0), (40.0 * i, 30.0)]) for i in range(50)]
    found = borders.shared_borders(spark.createDataFrame(rings, POLYGON))
    plan = found._jdf.queryExecution()
    assert {(r.poly_id, r.neighbour_id, r.border_length, r.overlap_length) for r in found.collect()} == {(i, i + 1, 30.0, 0.0) for i in range(49)}
    assert plan.executedPlan().toString().count("ReusedExchange") == 1
    assert "box" not in plan.optimizedPlan().toString()


def test_long_and_short_edges_meet(spark):
    """Edges from metres to kilometres along one line, some of them twice under one id."""
    rings = {1: [(0, 0), (3000, 0), (3000, 9), (0, 9)], 2: [(100, 0), (100, -5), (700, -5), (700, 0)], 3: [(300, 9), (310, 9), (310, 20), (300, 20)]}
    assert shared(spark, rings) == {(1, 2): (pytest.approx(600), 0), (1, 3): (pytest.approx(10), 0)}
    rows = [(i, [(float(x), float(y)) for x, y in r]) for i, r in rings.items()]
    found = borders.shared_borders(spark.createDataFrame([*rows, rows[1], (None, rows[2][1]), (4, None), (5, [])], POLYGON)).collect()
    assert {(r.poly_id, r.neighbour_id): r.border_length for r in found} == {(1, 2): pytest.approx(1200), (1, 3): pytest.approx(10)}
