"""Map registration: from digitized sheet positions to ground positions.

Control points tie a sheet to the ground. Fits are least squares over sums of products, so each
sheet is summed in parts wherever its points lie, and leaving a fold out is a subtraction. Both
positions are measured from the middle of their sheet first: ground positions are in the millions
while residuals are metres, and sums of raw squares would lose the difference.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera import catalog
from tessera.session import checkpoint_dir, work_dir
from tessera.sources.tables import write_tables

AFFINE = ("a0", "a1", "a2", "b0", "b1", "b2")
MODELS = {"affine": 1, "quadratic": 2}  # degree of the polynomial in map_x and map_y
FOLDS = 5
GRID_NODES = 21  # nodes along each side of a shift grid
_TIE = 1e-6
_NOISE = 1e-9  # metres; residuals of an exact fit aren't outliers
_COEFFICIENTS = "array<array<double>>"


def _powers(degree: int) -> list[tuple[int, int]]:
    """Exponents of x and y of all terms up to a degree: 1, x, y, x², xy, y², ..."""
    return [(d - k, k) for d in range(degree + 1) for k in range(d + 1)]


def _power(base: Column, exponent: int) -> Column:
    out = F.lit(1.0)
    for _ in range(exponent):
        out = out * base
    return out


def _terms(degree: int) -> list[Column]:
    return [_power(F.col("u"), i) * _power(F.col("v"), j) for i, j in _powers(degree)]


def _moments(degree: int) -> Column:
    """All sums that a fit of this degree needs, as one array; arrays of several parts add up."""
    return F.array(*map(F.sum, _terms(2 * degree)), *(F.sum(t * F.col(g)) for g in ("gx", "gy") for t in _terms(degree)))


def solve_moments(sums: np.ndarray, degree: int, summed: int) -> list[list[float]] | None:
    """Coefficients of both ground coordinates, from sums for degree ``summed``.

    None if the points don't determine them uniquely.
    """
    place = {p: k for k, p in enumerate(_powers(2 * summed))}
    terms = _powers(degree)
    normal = np.array([[sums[place[a + c, b + d]] for c, d in terms] for a, b in terms])
    if sums[0] < len(terms):
        return None
    spread = np.linalg.eigvalsh(normal / sums[0])
    if spread[0] <= 1e-12 * spread[-1]:
        return None
    size = len(_powers(summed))
    right = sums[len(place):].reshape(2, size)[:, :len(terms)]
    return np.linalg.solve(normal, right.T).T.tolist()


def centred_points(points: DataFrame) -> DataFrame:
    """Points with four finite coordinates, measured from the middle of their sheet.

    Adds u, v (map position, -1 to 1), gx, gy (ground position in metres) and the sheet's
    ``map_mid_x``, ``map_mid_y``, ``scale``, ``mid_x``, ``mid_y`` to undo it.
    """
    places = ("map_x", "map_y", "ground_x", "ground_y")
    usable = points.where(" AND ".join(f"abs({c}) < double('infinity')" for c in places)) \
        .select("point_id", "sheet", *places)

    def middle(c: str) -> Column:
        return (F.min(c) + F.max(c)) / 2

    half = F.greatest(*(F.max(c) - F.min(c) for c in places[:2])) / 2
    sheets = usable.groupBy("sheet").agg(middle("map_x").alias("map_mid_x"), middle("map_y").alias("map_mid_y"),
                                         F.when(half > 0, half).otherwise(1.0).alias("scale"),
                                         middle("ground_x").alias("mid_x"), middle("ground_y").alias("mid_y"))
    return usable.join(sheets, usable.sheet.eqNullSafe(sheets.sheet)).drop(sheets.sheet).withColumns({
        "u": (F.col("map_x") - F.col("map_mid_x")) / F.col("scale"), "v": (F.col("map_y") - F.col("map_mid_y")) / F.col("scale"),
        "gx": F.col("ground_x") - F.col("mid_x"), "gy": F.col("ground_y") - F.col("mid_y")})


def _squared_miss(coefficients: Column, degree: int) -> Column:
    """Squared distance between predicted and given ground position; null without a fit."""
    def predicted(k: int) -> Column:
        return sum((coefficients[k][i] * t for i, t in enumerate(_terms(degree))), F.lit(0.0))

    return (predicted(0) - F.col("gx")) ** 2 + (predicted(1) - F.col("gy")) ** 2


def _affine_fits(moments: pa.Array) -> pa.Array:
    return pa.array([solve_moments(np.array(m), 1, 1) for m in moments.to_pylist()], pa.list_(pa.list_(pa.float64())))


def _kept(placed: DataFrame, history: DataFrame, fits: Column, k: float) -> DataFrame:
    """The points within ``k`` times the error of all these fits of their sheet ``s``."""
    near = F.forall(fits, lambda f: F.coalesce(F.sqrt(_squared_miss(f["c"], 1)) <= k * f["rmse"] + _NOISE, F.lit(True)))
    return placed.join(history.withColumnRenamed("sheet", "s"), F.col("sheet").eqNullSafe(F.col("s"))).where(near)


def _rejecting_fits(placed: DataFrame, max_fits: int, k: float) -> DataFrame:
    """(sheet, fits, used): all fits of each sheet in order, and how many points the last one used.

    Those are the points that the fits before it kept, so rounds pass on a row for each sheet,
    not the points.
    """
    solve = arrow_udf(_affine_fits, _COEFFICIENTS)
    placed = placed.persist()
    history = placed.select("sheet").distinct() \
        .withColumn("fits", F.array().cast(f"array<struct<c:{_COEFFICIENTS},rmse:double>>"))
    before = -1
    for _ in range(max_fits):
        left = _kept(placed, history.select("sheet", "fits"), F.col("fits"), k)
        fit = left.groupBy("s").agg(_moments(1).alias("m")).select(F.col("s").alias("t"), solve("m").alias("c"))
        error = left.join(fit, F.col("s").eqNullSafe(F.col("t"))).groupBy("s", "fits", "c") \
            .agg(F.sqrt(F.avg(_squared_miss(F.col("c"), 1))).alias("rmse"), F.count(F.lit(1)).alias("used"))
        latest = error.select(F.col("s").alias("sheet"), "used",
                              F.concat("fits", F.array(F.struct("c", "rmse"))).alias("fits")).checkpoint()
        total = latest.agg(F.sum("used")).first()[0]
        if total == before:  # nothing was dropped: the fits before stand
            break
        history, before = latest, total
    placed.unpersist()
    return history


def _summary(points: DataFrame, placed: DataFrame, fits: DataFrame) -> DataFrame:
    """The last fit of every sheet of ``points``, in map and ground coordinates."""
    middles = placed.groupBy("sheet").agg(F.count(F.lit(1)).alias("points"), *(
        F.first(c).alias(c) for c in ("map_mid_x", "map_mid_y", "scale", "mid_x", "mid_y")))
    last = fits.select(F.col("sheet").alias("s"), "used", F.element_at("fits", -1).alias("f"))
    shifted = {}
    for name, part, mid in (("a", 0, "mid_x"), ("b", 1, "mid_y")):
        c = F.col("f.c")[part]
        shifted |= {f"{name}1": c[1] / F.col("scale"), f"{name}2": c[2] / F.col("scale")}
        shifted[f"{name}0"] = F.col(mid) + c[0] - (c[1] * F.col("map_mid_x") + c[2] * F.col("map_mid_y")) / F.col("scale")
    figures = middles.join(last, F.col("sheet").eqNullSafe(F.col("s"))).select(
        F.col("sheet").alias("t"), "used", (F.col("points") - F.col("used")).alias("outliers"),
        F.col("f.rmse").alias("rmse"), *(shifted[c].alias(c) for c in AFFINE))
    none = F.lit(0).cast("long")
    return points.select("sheet").distinct().join(figures, F.col("sheet").eqNullSafe(F.col("t")), "left").select(
        "sheet", F.coalesce("used", none).alias("used"), F.coalesce("outliers", none).alias("outliers"), "rmse", *AFFINE)


def fit_control_points_of(points: DataFrame, max_fits: int = 10, k: float = 3.0) -> DataFrame:
    """Affine map-to-ground fit of each sheet, refitted without outliers.

    Points further than ``k`` times the root mean square residual from their fit are dropped and
    the rest fitted again, until none is dropped or ``max_fits`` fits are done.

    Columns: sheet, used, outliers, rmse, a0-a2 and b0-b2. A sheet whose used points don't span a
    plane has null figures, one without usable points has 0 used and 0 outliers.
    """
    checkpoint_dir(points.sparkSession)
    placed = centred_points(points)
    return _summary(points, placed, _rejecting_fits(placed, max_fits, k))


def fit_control_points(spark: SparkSession, root: str) -> DataFrame:
    """Affine map-to-ground fit per map sheet with outlier rejection."""
    return fit_control_points_of(catalog.read_table(spark, root, "control_points"))


def _fold_fits(sums: pa.Array) -> pa.Array:
    """For each sheet and model: coefficients fitted without each fold that has points."""
    out, top = [], max(MODELS.values())
    for parts in sums.to_pylist():
        folds = {p["fold"]: np.array(p["m"]) for p in parts}
        total = sum(folds.values())
        out.append([{"model": name, "fold": fold, "c": solve_moments(total - m, degree, top)}
                    for name, degree in MODELS.items() for fold, m in folds.items()])
    return pa.array(out, pa.list_(pa.struct([("model", pa.string()), ("fold", pa.int32()), ("c", pa.list_(pa.list_(pa.float64())))])))


def validate_transforms(points: DataFrame) -> DataFrame:
    """Error of each model on control points that its fit has not seen, for every sheet.

    A point's fold is its id modulo 5. Each fold is predicted by a fit of all others, which is the
    sheet's sums less the fold's own. ``rmse`` is over all usable points, outliers included, and
    null if some fit isn't determined. The model with the smaller error is chosen, the affine one
    if they hardly differ.

    Columns: sheet, model, points, rmse, chosen.
    """
    placed = centred_points(points).withColumn("fold", F.pmod("point_id", F.lit(FOLDS)).cast("int"))
    top = max(MODELS.values())
    solve = arrow_udf(_fold_fits, f"array<struct<model:string,fold:int,c:{_COEFFICIENTS}>>")
    fits = placed.groupBy("sheet", "fold").agg(_moments(top).alias("m")) \
        .groupBy("sheet").agg(F.collect_list(F.struct("fold", "m")).alias("parts")) \
        .select(F.col("sheet").alias("s"), F.explode(solve("parts")).alias("f")).select("s", "f.*") \
        .withColumnRenamed("fold", "without")
    miss = F.coalesce(*(F.when(F.col("model") == name, _squared_miss(F.col("c"), degree)) for name, degree in MODELS.items()))
    errors = placed.join(fits, F.col("sheet").eqNullSafe(F.col("s")) & (F.col("fold") == F.col("without"))) \
        .groupBy("s", "model").agg(F.count(F.lit(1)).alias("n"), F.when(
            F.count(miss) == F.count(F.lit(1)), F.sqrt(F.avg(miss))).alias("rmse")) \
        .groupBy("s").agg(F.max("n").alias("points"), *(
            F.max(F.when(F.col("model") == name, F.col("rmse"))).alias(name) for name in MODELS))
    affine, quadratic = F.col("affine"), F.col("quadratic")
    best = F.when(affine.isNull() & quadratic.isNull(), None) \
        .when(affine.isNull() | (quadratic < affine - _TIE), "quadratic").otherwise("affine")
    rows = points.select("sheet").distinct().join(errors, F.col("sheet").eqNullSafe(F.col("s")), "left") \
        .withColumn("best", best)
    return rows.select("sheet", F.coalesce("points", F.lit(0)).cast("long").alias("points"), "best", F.explode(F.array(*(
        F.struct(F.lit(name).alias("model"), F.col(name).alias("rmse")) for name in MODELS))).alias("m")) \
        .select("sheet", "m.model", "points", "m.rmse", F.coalesce(F.col("m.model") == F.col("best"), F.lit(False)).alias("chosen"))


def validate_map_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Choose each sheet's transform by its error on held-out points; see :func:`validate_transforms`."""
    return validate_transforms(catalog.read_table(spark, root, "control_points"))


def _bend(distance_squared: np.ndarray) -> np.ndarray:
    """r² ln r, 0 at 0."""
    return 0.5 * distance_squared * np.log(np.where(distance_squared > 0, distance_squared, 1.0))


def thin_plate_spline(at: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray] | None:
    """The smoothest surface through ``values`` at distinct positions; None if they lie on one line."""
    if len(at) < 3:
        return None
    middle, size = at.mean(0), float(np.ptp(at, axis=0).max()) or 1.0

    def plane(p: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(p)), (p - middle) / size])

    def bends(p: np.ndarray) -> np.ndarray:
        q, o = (p - middle) / size, (at - middle) / size
        return _bend((q[:, None, 0] - o[:, 0]) ** 2 + (q[:, None, 1] - o[:, 1]) ** 2)

    flat = plane(at)
    if np.linalg.svd(flat, compute_uv=False)[-1] < 1e-6:
        return None
    system = np.block([[bends(at), flat], [flat.T, np.zeros((3, 3))]])
    offset = values.mean(0)
    weights = np.linalg.solve(system, np.vstack([values - offset, np.zeros((3, values.shape[1]))]))
    return lambda p: np.hstack([bends(p), plane(p)]) @ weights + offset


def _grid_of(points: pd.DataFrame) -> pd.DataFrame:
    at, ground = points[["map_x", "map_y"]].to_numpy(), points[["ground_x", "ground_y"]].to_numpy()
    spline = thin_plate_spline(at, ground)
    columns = ["sheet", "node_i", "node_j", "map_x", "map_y", "shift_x", "shift_y"]
    if spline is None:
        return pd.DataFrame(columns=columns)
    i, j = (n.ravel() for n in np.mgrid[:GRID_NODES, :GRID_NODES])
    low, high = at.min(0), at.max(0)
    nodes = low + (high - low) * np.column_stack([i, j]) / (GRID_NODES - 1)
    shift = spline(nodes) - nodes
    return pd.DataFrame(dict(zip(columns, [points.sheet.iloc[0], i, j, *nodes.T, *shift.T], strict=True)))


def _held_out_error(points: pd.DataFrame) -> pd.DataFrame:
    at, ground = points[["map_x", "map_y"]].to_numpy(), points[["ground_x", "ground_y"]].to_numpy()
    misses: list[np.ndarray] = []
    for fold in sorted(points.fold.unique()):
        out = (points.fold == fold).to_numpy()
        spline = thin_plate_spline(at[~out], ground[~out])
        misses.append(np.full(out.sum(), np.nan) if spline is None else ((spline(at[out]) - ground[out]) ** 2).sum(1))
    error = float(np.sqrt(np.concatenate(misses).mean()))
    return pd.DataFrame({"s": [points.sheet.iloc[0]], "positions": [len(points)],
                         "has_grid": [thin_plate_spline(at, ground) is not None],
                         "held_out_rmse": [None if np.isnan(error) else error]})


def shift_grid(points: DataFrame, max_fits: int = 10, k: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """(shift grids, sheet report) from a thin-plate spline through each sheet's control points.

    Only points that the affine fit keeps count; those at one map position become one, at their
    mean ground position. The spline passes through all of them, so the whole of a sheet's points
    is solved together: n points take 8 n² bytes in one task. Sheets hold a few hundred points.

    A grid spans the points' map positions with 21 x 21 nodes and tells how far ground and map
    position lie apart at each. The report has a row for every sheet: its control positions, whether
    it has a grid (at least three points that are not on one line), and the spline's error on
    positions held out from it, a fifth at a time.
    """
    checkpoint_dir(points.sparkSession)
    placed = centred_points(points)
    fits = _rejecting_fits(placed, max_fits, k)
    earlier = F.slice("fits", 1, F.size("fits") - 1)
    used = _kept(placed, fits, earlier, k).groupBy("sheet", "map_x", "map_y").agg(
        (F.avg("gx") + F.first("mid_x")).alias("ground_x"), (F.avg("gy") + F.first("mid_y")).alias("ground_y"),
        F.pmod(F.min("point_id"), F.lit(FOLDS)).alias("fold"))
    grid = used.groupBy("sheet").applyInPandas(
        _grid_of, "sheet string, node_i int, node_j int, map_x double, map_y double, shift_x double, shift_y double")
    errors = used.groupBy("sheet").applyInPandas(
        _held_out_error, "s string, positions long, has_grid boolean, held_out_rmse double")
    report = points.select("sheet").distinct().join(errors, F.col("sheet").eqNullSafe(F.col("s")), "left").select(
        "sheet", F.coalesce("positions", F.lit(0)).alias("positions"),
        F.coalesce("has_grid", F.lit(False)).alias("has_grid"), "held_out_rmse")
    return grid, report


def build_shift_grid(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the shift grids and the sheet report under ``target``, and return the grids."""
    grid, report = shift_grid(catalog.read_table(spark, root, "control_points"))
    paths = write_tables({"shift_grid": grid, "sheet_report": report}, target or work_dir(spark, "registration"))
    return spark.read.parquet(paths["shift_grid"])
