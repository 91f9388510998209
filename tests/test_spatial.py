"""Spatial jobs against brute-force computations over all pairs, on small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import spatial as S

pytestmark = pytest.mark.filterwarnings("ignore")


def _points(root):
    u = pd.read_parquet(f"{root}/survey_units.parquet")
    ok = u.easting.notna() & u.northing.notna() & (u.easting != -999) & (u.northing != -999)
    u = u[ok]
    return u.ssn.to_numpy(), u.easting.to_numpy(float), u.northing.to_numpy(float), u


def _rings(root):
    p = pd.read_parquet(f"{root}/arch_polygons.parquet")
    rings = [np.array([[v["x"], v["y"]] for v in r], float) for r in p.ring]
    return p, rings


def _open(r):
    return r[:-1] if len(r) > 1 and (r[-1] == r[0]).all() else r


def _inside(r, x, y):
    r = _open(r)
    c = False
    for i in range(len(r)):
        ax, ay = r[i]
        bx, by = r[(i + 1) % len(r)]
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            c = not c
    return c


def _area(r):
    r = _open(r)
    if len(r) == 0:
        return 0.0
    x, y = r[:, 0], r[:, 1]
    return abs(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)) / 2


def test_spatial_join_brute_force(spark, root):
    ssn, xs, ys, _ = _points(root)
    p, rings = _rings(root)
    want = sorted((int(s), int(pid)) for s, x, y in zip(ssn, xs, ys)
                  for pid, r in zip(p.poly_id, rings) if _inside(r, x, y))
    got = sorted((r.ssn, r.poly_id) for r in S.spatial_join(spark, root).collect())
    assert got == want


def test_polygon_metrics_brute_force(spark, root):
    p, rings = _rings(root)
    got = {r.poly_id: r for r in S.polygon_metrics(spark, root).collect()}
    for pid, ring, rec in zip(p.poly_id, rings, p.recorded_area):
        g = got[pid]
        o = _open(ring)
        per = sum(math.dist(o[i], o[(i + 1) % len(o)]) for i in range(len(o))) if len(o) else 0
        assert g.area == pytest.approx(_area(ring), abs=1e-6)
        assert g.perimeter == pytest.approx(per, abs=1e-6)
        if rec is not None and not np.isnan(rec):
            assert g.area_mismatch == (abs(rec - g.area) > 0.01 * g.area)


def _seg_touch(a, b, c, d):
    def orient(p, q, r):
        return np.sign((q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0]))
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    box = (min(a[0], b[0]) <= max(c[0], d[0]) and min(c[0], d[0]) <= max(a[0], b[0]) and
           min(a[1], b[1]) <= max(c[1], d[1]) and min(c[1], d[1]) <= max(a[1], b[1]))
    return o1 * o2 <= 0 and o3 * o4 <= 0 and box


def test_topology_brute_force(spark, root):
    p, rings = _rings(root)
    got = {r.poly_id: r for r in S.topology_audit(spark, root).collect()}
    for pid, ring in zip(p.poly_id, rings):
        o = _open(ring)
        n = len(o)
        edges = [(o[i], o[(i + 1) % n]) for i in range(n)]
        cross = any(_seg_touch(*edges[i], *edges[j]) for i in range(n) for j in range(i + 2, n)
                    if not (i == 0 and j == n - 1))
        unclosed = len(ring) < 4 or not (ring[-1] == ring[0]).all()
        same = [q for q, r2 in zip(p.poly_id, rings) if q != pid and r2.shape == ring.shape
                and (r2 == ring).all()]
        g = got[pid]
        assert (g.unclosed, g.self_crossing) == (unclosed, cross), pid
        assert g.duplicate_of == (min(same) if same else None)


def test_proximity_brute_force(spark, root):
    ssn, xs, ys, _ = _points(root)
    d = np.hypot(xs[:, None] - xs[None, :], ys[:, None] - ys[None, :])
    np.fill_diagonal(d, np.inf)
    got = {r.ssn: r for r in S.proximity_join(spark, root).collect()}
    assert len(got) == len(ssn)
    for i, s in enumerate(ssn):
        g = got[int(s)]
        assert g.neighbours == int((d[i] <= 100).sum())
        if len(ssn) > 1:
            m = d[i].min()
            best = min(int(ssn[j]) for j in np.flatnonzero(d[i] == m))
            assert (g.nearest_ssn, g.nearest_distance) == (best, pytest.approx(m))


def test_kernel_density_brute_force(spark, small_root):
    _, xs, ys, _ = _points(small_root)
    got = {(r.cell_x, r.cell_y): r.density for r in S.kernel_density(spark, small_root).collect()}
    assert len(got) == 3600
    h = 100.0
    for (i, j) in [(0, 0), (10, 20), (30, 30), (59, 59), (5, 44)]:
        cx, cy = 50 * i + 25, 50 * j + 25
        d2 = (xs - cx) ** 2 + (ys - cy) ** 2
        want = float(np.sum(np.where(d2 <= 9 * h * h, np.exp(-d2 / (2 * h * h)), 0))) / (
            2 * math.pi * h * h)
        assert got[(i, j)] == pytest.approx(want, rel=1e-9, abs=1e-15)


def test_morans_i_brute_force(spark, root):
    ssn, xs, ys, u = _points(root)
    lith = pd.read_parquet(f"{root}/lithic_counts.parquet")
    lith = lith[lith.obsidian_total.notna() & (lith.obsidian_total != -1)]
    v = lith.groupby("ssn").obsidian_total.sum()
    keep = np.array([s in v.index for s in ssn])
    x = np.array([v[s] for s in ssn[keep]], float)
    px, py = xs[keep], ys[keep]
    w = (np.hypot(px[:, None] - px[None, :], py[:, None] - py[None, :]) <= 100).astype(float)
    np.fill_diagonal(w, 0)
    z = x - x.mean()
    want = len(x) / w.sum() * (z @ w @ z) / (z @ z)
    r = S.morans_i(spark, root).first()
    assert (r.n, r.w_sum) == (len(x), w.sum())
    assert r.morans_i == pytest.approx(want, rel=1e-9)


def _clip(poly, x0, y0, x1, y1):
    def clip(pts, inside, cross):
        out = []
        for i in range(len(pts)):
            p, q = pts[i], pts[(i + 1) % len(pts)]
            if inside(p) and inside(q):
                out.append(q)
            elif inside(p):
                out.append(cross(p, q))
            elif inside(q):
                out += [cross(p, q), q]
        return out

    def xcut(b):
        return lambda p, q: (b, p[1] + (b - p[0]) / (q[0] - p[0]) * (q[1] - p[1]))

    def ycut(b):
        return lambda p, q: (p[0] + (b - p[1]) / (q[1] - p[1]) * (q[0] - p[0]), b)

    pts = [tuple(v) for v in _open(poly)]
    for inside, cross in [(lambda p: p[0] >= x0, xcut(x0)), (lambda p: p[0] <= x1, xcut(x1)),
                          (lambda p: p[1] >= y0, ycut(y0)), (lambda p: p[1] <= y1, ycut(y1))]:
        pts = clip(pts, inside, cross) if pts else pts
    return _area(np.array(pts)) if pts else 0.0


def test_classify_by_overlap_brute_force(spark, small_root):
    ssn, xs, ys, _ = _points(small_root)
    p, rings = _rings(small_root)
    topo = {r.poly_id: r.self_crossing for r in S.topology_audit(spark, small_root).collect()}
    feats = [(c, r) for pid, c, lay, r in zip(p.poly_id, p.poly_class, p.layer, rings)
             if lay == "arch_features" and not topo[pid]]
    got = {r.ssn: r for r in S.classify_by_overlap(spark, small_root).collect()}
    assert len(got) == len(ssn)
    for s, x, y in zip(ssn, xs, ys):
        per = {}
        for c, r in feats:
            per[c] = per.get(c, 0.0) + _clip(r, x, y, x + 50, y + 50)
        total = sum(per.values())
        g = got[int(s)]
        assert g.coverage == pytest.approx(total / 2500, abs=1e-9)
        if total > 0:
            top = min(per, key=lambda c: (-per[c], c))
            assert g.top_class == top and g.top_area == pytest.approx(per[top])
        else:
            assert g.top_class is None and g.top_area == 0.0


def test_layer_summary_and_density(spark, small_root):
    p, rings = _rings(small_root)
    rows = {r.layer: r for r in S.layer_summary(spark, small_root).collect()}
    for layer, g in p.groupby("layer", dropna=False):
        r = rows[layer]
        assert r.features == len(g) and r.vertices == sum(len(x) for x in g.ring)
    dens = {r.poly_id: r for r in S.spatial_density(spark, small_root).collect()}
    pairs = S.spatial_join(spark, small_root).groupBy("poly_id").count().collect()
    for r in pairs:
        assert dens[r.poly_id].units == r["count"]


def test_export_features(spark, small_root, tmp_path):
    import json
    out = S.export_features(spark, small_root, str(tmp_path / "f")).collect()
    p, rings = _rings(small_root)
    by_id = dict(zip(p.poly_id, rings))
    for r in out:
        f = json.loads(r.feature)
        ring = f["geometry"]["coordinates"][0]
        assert f["id"] == r.poly_id and ring[0] == ring[-1]
        assert len(ring) in (len(by_id[r.poly_id]), len(by_id[r.poly_id]) + 1)
    assert spark.read.text(str(tmp_path / "f" / "features_geojson")).count() == len(out)
    cols = spark.read.option("header", "true").csv(str(tmp_path / "f" / "attributes_csv")).columns
    assert cols == ["poly_id", "poly_class", "layer", "recorded_a"]


def test_utm_round_trip(spark):
    df = spark.createDataFrame([(500000.0, 1700000.0), (612345.6, 1800123.4)], "e double, n double")
    from pyspark.sql import functions as F
    lon, lat = S.utm_to_wgs84(F.col("e"), F.col("n"), 16)
    back_e, back_n = S.wgs84_to_utm(lon, lat, 16)
    for r in df.select("e", "n", back_e.alias("e2"), back_n.alias("n2"), lon.alias("lon")).collect():
        assert r.e2 == pytest.approx(r.e, abs=1e-3) and r.n2 == pytest.approx(r.n, abs=1e-3)
    assert df.select(lon.alias("lon")).first().lon == pytest.approx(-87.0)


def test_zonal_statistics_brute_force(spark, small_root):
    ssn, xs, ys, _ = _points(small_root)
    p, rings = _rings(small_root)
    crossing = {r.poly_id: r.self_crossing for r in S.topology_audit(spark, small_root).collect()}
    lith = pd.read_parquet(f"{small_root}/lithic_counts.parquet").set_index("ssn")
    values = lith.where(lith != -1).groupby(level=0).sum(min_count=1)
    got = {(r.poly_id, r.measure): r for r in S.zonal_statistics(spark, small_root).collect()}
    assert len(got) == len(values.columns) * sum(not c for c in crossing.values())
    for pid, ring in zip(p.poly_id, rings):
        if crossing[pid]:
            continue
        shares = {s: a for s, x, y in zip(ssn, xs, ys) if (a := _clip(ring, x, y, x + 50, y + 50)) > 0.01}
        for measure in values.columns:
            v = values[measure].dropna()
            v = v[v.index.isin(list(shares))]
            a = np.array([shares[s] for s in v.index])
            r = got[pid, measure]
            assert r.units == len(v)
            want = (None,) * 4 if not len(v) else (pytest.approx((v * a).sum() / 2500), pytest.approx((v * a).sum() / a.sum()), v.min(), v.max())
            assert (r.total, r.mean, r.minimum, r.maximum) == want


def test_a_far_vertex_does_not_stall_the_join(spark):
    points = spark.range(20_000).selectExpr("id AS ssn", "id % 200 * 10D AS x", "id div 200 * 10D AS y")
    rings = [(1, "wall", [(-1e9, 5.0), (95.0, 5.0), (95.0, 25.0)]), (2, "pit", [(0.0, 0.0), (15.0, 0.0), (15.0, 15.0), (0.0, 15.0)])]
    polys = spark.createDataFrame(rings, "poly_id long, poly_class string, ring array<struct<x:double,y:double>>")
    found = S.location_polygon_pairs(points, polys).groupBy("poly_id").count().collect()
    assert {r.poly_id: r["count"] for r in found} == {1: 20, 2: 4}


def test_pairs_of_a_unit_stand_together(spark, tmp_path):
    spark.createDataFrame([(i, 50 * (i % 20), 0) for i in range(400)], "ssn bigint, easting int, northing int") \
        .write.parquet(f"{tmp_path}/survey_units.parquet")
    spark.createDataFrame([(i, "wall", [(-9.0, -9.0 - i), (999.0, -9.0 - i), (999.0, 9.0), (-9.0, 9.0)]) for i in range(50)],
                          "poly_id bigint, poly_class string, ring array<struct<x: double, y: double>>") \
        .write.parquet(f"{tmp_path}/arch_polygons.parquet")
    ssn = S.spatial_join(spark, str(tmp_path)).toPandas().ssn
    assert len(ssn) == 400 * 50
    assert (ssn != ssn.shift()).sum() == 400


def test_density_counts_units_once_for_each_site(spark, tmp_path):
    units = [(1, "a", 5, 5), (2, "a", 5, 5), (3, None, 5, 5), (4, "b", 6, 5), (5, "b", 25, 5), (6, None, 45, 5), (7, "a", None, 5), (8, "a", -999, 5)]
    spark.createDataFrame(units, "ssn bigint, site string, easting int, northing int").write.parquet(f"{tmp_path}/survey_units.parquet")

    def square(x: float) -> list[tuple]:
        return [(x, 0.0), (x + 10, 0.0), (x + 10, 10.0), (x, 10.0)]

    # 4 comes twice, and 5 has no area
    rings = [(1, square(0.0)), (2, square(20.0)), (3, square(40.0)), (4, square(0.0)), (4, square(20.0)), (5, [(0.0, 0.0)]), (6, square(60.0)), (None, square(0.0))]
    spark.createDataFrame(rings, "poly_id bigint, ring array<struct<x: double, y: double>>") \
        .selectExpr("poly_id", "'wall' AS poly_class", "ring").write.parquet(f"{tmp_path}/arch_polygons.parquet")
    found = S.spatial_density(spark, str(tmp_path))

    def entropy(*counts: int) -> object:
        return pytest.approx(-sum(k / sum(counts) * math.log(k / sum(counts)) for k in counts))

    twice = (4, 5, 500.0, entropy(2, 2))
    want = [(1, 4, 400.0, entropy(2, 1)), (2, 1, 100.0, 0.0), (3, 1, 100.0, None), twice, twice, (5, 0, None, None), (6, 0, 0.0, None), (None, 0, 0.0, None)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0] or 99) == want
    # areas, units with their sites, and each table once more to find the pairs
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4


def test_points_in_odd_rings_on_several_cells(spark):
    rings = [
        [(-200.0, -70.0), (190.0, -64.0), (200.0, 130.0), (32.0, 64.0), (-128.0, 190.0), (-200.0, -70.0)],  # closed by its last vertex
        [(0.0, 0.0), (96.0, 96.0), (0.0, 96.0), (96.0, 0.0)],  # crosses itself
        [(-64.0, -64.0), None, (64.0, 64.0), (-64.0, 64.0), (None, 10.0), (-90.0, None), (-64.0, 0.0)],
        [(0.0, 0.0), (64.0, 64.0)], [(32.0, 32.0)], [], None, [None],
        [(-1e9, 10.0), (40.0, -20.0), (1e9, 100.0), (0.0, 70.0)], [(math.nan, 0.0), (64.0, 0.0), (64.0, 64.0)],
    ]
    polys = spark.createDataFrame([(i, "wall", r) for i, r in enumerate([*rings, rings[0]])],
                                  "poly_id long, poly_class string, ring array<struct<x: double, y: double>>")
    points = [(float(x), float(y)) for x in range(-224, 225, 16) for y in range(-224, 225, 16)]
    found = S.location_polygon_pairs(spark.createDataFrame([*points, *points[:9]], "x double, y double"), polys)

    def meets(a: tuple | None, b: tuple | None, x: float, y: float) -> bool:
        return None not in (a, b) and None not in (*a, *b) and (a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]

    def reaches(ring: list, axis: int, v: float) -> bool:  # a missing vertex leaves a gap, through which the inside must not leak
        known = [p[axis] for p in ring if p and p[axis] is not None]
        return bool(known) and min(known) <= v <= max(known)

    want = [(x, y, i) for i, r in enumerate([*rings[:9], None, rings[0]]) if r for x, y in points
            if reaches(r, 0, x) and reaches(r, 1, y) and sum(meets(a, b, x, y) for a, b in zip(r, r[1:] + r[:1])) % 2]
    assert sorted((r.x, r.y, r.poly_id) for r in found.collect()) == sorted(want)
    # edges are built before pairs are made, not for each pair
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert joins and not any("arrays_zip" in line for line in joins)
