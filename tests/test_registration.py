"""Map registration against numpy's least squares and known distortions."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import registration as R
from tessera.plans import spatial

POINT = "point_id long, sheet string, map_x double, map_y double, ground_x double, ground_y double"


@pytest.fixture(scope="module")
def made_up(spark):
    """Sheets with a bend, with few points, with points on a line or at one place, and with none that count."""
    draw = random.Random(1)

    def bent(i: int, sheet: str) -> tuple:
        x, y = draw.uniform(0, 1000), draw.uniform(0, 800)
        return (i, sheet, x, y, 500_000 + 3 * x + 0.4 * y + 0.002 * x * y, 2_170_000 - 0.3 * x + 3 * y + 0.001 * x * x)

    rows = [bent(i, "bent") for i in range(60)] + [(i, "line", i - 60.0, 2.0 * i, float(i), 5.0) for i in range(60, 80)]
    rows += [bent(i, "seven") for i in range(80, 87)] + [(i, "place", 5.0, 5.0, 7.0 + i, 8.0) for i in range(90, 95)]
    rows += [(100, "none", None, 1.0, 1.0, 1.0), (101, "none", math.nan, 1.0, 1.0, 1.0), (102, None, 1.0, 1.0, 1.0, math.inf)]
    rows += [(*bent(i, "three")[:4], 500.0 + i, 900.0 - i * i) for i in (110, 111, 112)]
    rows += [(113, "three", *rows[-1][2:4], 500.0, 900.0)]  # a second ground position for one map position
    return spark.createDataFrame(rows, POINT)


def test_fit_control_points_matches_numpy(spark, root):
    cp = pd.read_parquet(f"{root}/control_points.parquet").dropna(
        subset=["map_x", "map_y", "ground_x", "ground_y"])
    got = {r.sheet: r for r in R.fit_control_points(spark, root).collect()}
    for sheet, g in cp.groupby("sheet"):
        used = np.ones(len(g), bool)
        A = np.c_[np.ones(len(g)), g.map_x, g.map_y]
        gx, gy = g.ground_x.to_numpy(), g.ground_y.to_numpy()
        for k in range(10):
            ca = np.linalg.lstsq(A[used], gx[used], rcond=None)[0]
            cb = np.linalg.lstsq(A[used], gy[used], rcond=None)[0]
            res = np.hypot(A @ ca - gx, A @ cb - gy)
            rmse = math.sqrt(np.mean(res[used] ** 2))
            drop = used & (res > 3 * rmse)
            if k == 9 or not drop.any():
                break
            used &= ~drop
        r = got[sheet]
        assert (r.used, r.outliers) == (int(used.sum()), int((~used).sum()))
        assert r.rmse == pytest.approx(rmse, rel=1e-6)
        assert [r.a0, r.a1, r.a2] == pytest.approx(list(ca), rel=1e-6, abs=1e-6)


def _held_out(g: pd.DataFrame, degree: int) -> float | None:
    x, y = g.map_x - g.map_x.mean(), g.map_y - g.map_y.mean()
    terms = np.column_stack([x ** 0, x, y] + ([x * x, x * y, y * y] if degree == 2 else []))
    terms = terms / np.maximum(np.abs(terms).max(0), 1e-300)
    ground = g[["ground_x", "ground_y"]].to_numpy() - g[["ground_x", "ground_y"]].to_numpy().mean(0)
    squares = []
    for fold in range(5):
        out = (g.point_id % 5 == fold).to_numpy()
        if out.any():
            if np.linalg.matrix_rank(terms[~out], tol=1e-8) < terms.shape[1]:
                return None
            squares.extend(((terms[out] @ np.linalg.lstsq(terms[~out], ground[~out], rcond=None)[0] - ground[out]) ** 2).sum(1))
    return math.sqrt(np.mean(squares)) if squares else None


def _check_validation(points) -> dict:
    table = points.toPandas()
    usable = table[np.isfinite(table[["map_x", "map_y", "ground_x", "ground_y"]].astype(float)).all(axis=1)]
    rows = {(r.sheet, r.model): r for r in R.validate_transforms(points).collect()}
    assert {s for s, _ in rows} == {None if pd.isna(s) else s for s in table.sheet} and len(rows) == 2 * table.sheet.nunique(dropna=False)
    for (sheet, model), r in rows.items():
        g = usable[usable.sheet.isna() if sheet is None else usable.sheet == sheet]
        want = _held_out(g, R.MODELS[model]) if len(g) else None
        assert r.points == len(g)
        assert r.rmse == (None if want is None else pytest.approx(want, rel=1e-6, abs=1e-6)), (sheet, model)
    return rows


def test_validation_matches_numpy(spark, root):
    rows = _check_validation(spark.read.parquet(f"{root}/control_points.parquet"))
    for sheet in {s for s, _ in rows}:
        assert sum(rows[sheet, m].chosen for m in R.MODELS) == 1


def test_validation_of_odd_sheets(made_up):
    rows = _check_validation(made_up)
    assert rows["bent", "quadratic"].chosen and rows["bent", "quadratic"].rmse < 1e-6 < 1 < rows["bent", "affine"].rmse
    assert rows["seven", "affine"].chosen and rows["seven", "quadratic"].rmse is None
    assert not any(rows[s, m].chosen for s in ("line", "place", "none", None) for m in R.MODELS)
    moved = made_up.withColumns({"ground_x": F.col("ground_x") + 3e6, "ground_y": F.col("ground_y") - 1e6})
    for r in R.validate_transforms(moved).collect():
        assert r.rmse == (rows[r.sheet, r.model].rmse and pytest.approx(rows[r.sheet, r.model].rmse, rel=1e-6, abs=1e-6))


def test_every_sheet_has_a_fit_row(made_up):
    rows = {r.sheet: r for r in R.fit_control_points_of(made_up).collect()}
    assert set(rows) == {"bent", "line", "seven", "place", "none", "three", None}
    assert (rows["none"].used, rows["none"].outliers, rows["none"].rmse, rows["none"].a0) == (0, 0, None, None)
    assert (rows["line"].used, rows["line"].outliers, rows["line"].rmse) == (20, 0, None)
    assert R.fit_control_points_of(made_up.limit(0)).count() == R.validate_transforms(made_up.limit(0)).count() == 0


def test_shift_grid_recovers_a_smooth_distortion(made_up):
    grid, report = (t.toPandas() for t in R.shift_grid(made_up))
    assert set(grid.sheet) == {"bent", "seven", "three"} and (grid.groupby("sheet").size() == 441).all()
    bent = grid[grid.sheet == "bent"]
    inner = bent[bent.node_i.between(4, 16) & bent.node_j.between(4, 16)]
    x, y = inner.map_x, inner.map_y
    assert np.abs(x + inner.shift_x - (500_000 + 3 * x + 0.4 * y + 0.002 * x * y)).max() < 15  # the bend spans 1,600 m
    used = made_up.where("sheet = 'bent'").toPandas()
    spline = R.thin_plate_spline(used[["map_x", "map_y"]].to_numpy(), used[["ground_x", "ground_y"]].to_numpy())
    assert np.abs(spline(used[["map_x", "map_y"]].to_numpy()) - used[["ground_x", "ground_y"]].to_numpy()).max() < 1e-6
    rows = {r.sheet: r for r in report.itertuples()}
    assert rows["three"].positions == 3 and rows["three"].has_grid and not rows["line"].has_grid and not rows["none"].has_grid
    assert 0 < rows["bent"].held_out_rmse < 100 and pd.isna(rows["three"].held_out_rmse)


def test_shift_grid_is_written_with_its_report(spark, small_root, tmp_path):
    grid = R.build_shift_grid(spark, small_root, str(tmp_path / "grid"))
    sheets = spark.read.parquet(f"{small_root}/control_points.parquet").select("sheet").distinct().count()
    assert grid.count() == 441 * sheets
    assert spark.read.parquet(str(tmp_path / "grid" / "sheet_report")).count() == sheets


def test_vertices_move_by_the_shift_between_nodes(spark):
    grid = spark.createDataFrame([(i, j, 10.0 * i, 2.0 * j) for i in range(4) for j in range(4)], "i long, j long, dx double, dy double")
    points = spark.createDataFrame([(1, 0, 250.0, 130.0), (2, 0, 9000.0, 0.0)], "poly_id long, pos int, x double, y double")
    rows = {r.poly_id: r for r in spatial.apply_shift_grid(points, grid, 100.0).collect()}
    assert (rows[1].shift_x, rows[1].shift_y) == (pytest.approx(25.0), pytest.approx(2.6))
    assert (rows[2].shift_x, rows[2].shift_y) == (0.0, 0.0)


def test_features_reach_the_ground(spark, small_root):
    rows = spatial.transform_coordinates(spark, small_root).collect()
    assert any(r.shift_x for r in rows) and all(-100 < r.lon < -98 and 19 < r.lat < 20 for r in rows)
