"""Spatial enrichment of the survey: polygons, unit points and map registration.

Survey units are points (easting, northing) on a local metric grid, or 50 m
squares with that south-west corner; mapped features are polygon rings.

Pairing work never compares everything with everything. Points, squares and
polygons meet by their bounding boxes in grid cells of several sizes, and are
then tested exactly (even-odd rule, box clipping). Identical point
locations are collapsed first, so a location holding many units is tested once
and its units are joined back afterwards. Nearest neighbours are searched in
rounds of doubling cell size; each round settles every point whose nearest
candidate lies within the round's radius.

Geometry runs as Spark higher-order functions (see ``tessera.operators.geometry``).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators import geometry as G
from tessera.operators.cells import box, overlapping_boxes
from tessera.plans.registration import AFFINE, fit_control_points_of
from tessera.session import checkpoint_dir, work_dir
from tessera.sources.tables import write_table

UNIT_SIZE = 50.0      # survey unit square side (m)
MISSING = -999        # coordinate sentinel


def unit_points(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Spine rows with a point: (ssn, x, y, ...); NULL or -999 coordinates have none."""
    spine = catalog.read_table(spark, root, "survey_units")
    ok = F.col("easting").isNotNull() & F.col("northing").isNotNull() & \
        (F.col("easting") != MISSING) & (F.col("northing") != MISSING)
    return spine.where(ok).select("ssn", F.col("easting").cast("double").alias("x"),
                                  F.col("northing").cast("double").alias("y"), *extra)


def _polygons(spark: SparkSession, root: str) -> DataFrame:
    return catalog.read_table(spark, root, "arch_polygons")


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _with_box(polys: DataFrame) -> DataFrame:
    return polys.withColumn("poly_box", box(**G.bbox("ring")))


def location_polygon_pairs(points: DataFrame, polys: DataFrame) -> DataFrame:
    """(x, y, poly_id, poly_class) for every distinct point location inside a polygon.

    A polygon's edges are built once, and each cell gets only those that decide about its points.
    """
    def deciding(cell: Column) -> dict[str, Column]:
        def met(e: Column, c: Column) -> Column:  # by a ray to the right, with a metre to spare for rounding
            return ((e["ay"] < c["max_y"]) | (e["by"] < c["max_y"])) & ((e["ay"] > c["min_y"]) | (e["by"] > c["min_y"])) & \
                ((e["ax"] > c["min_x"] - 1) | (e["bx"] > c["min_x"] - 1))

        # the only item of an array, so that the cell's box is worked out once
        return {"edges": F.transform(F.array(cell), lambda c: F.filter("edges", lambda e: met(e, c)))[0]}

    locs = points.select("x", "y").distinct().withColumn("at", box("x", "y", "x", "y"))
    edges = F.transform(G.ring_edges("ring"), lambda e: e.dropFields("i"))
    outlines = _with_box(polys.select("poly_id", "poly_class", "ring")).withColumn("edges", edges).drop("ring")
    return overlapping_boxes(locs, outlines, "at", "poly_box", deciding) \
        .where(G.contains_point("edges", F.col("x"), F.col("y"))) \
        .select("x", "y", "poly_id", "poly_class")


def square_overlaps(points: DataFrame, polys: DataFrame) -> DataFrame:
    """(x0, y0, poly_id, poly_class, shared): the area that each distinct survey square shares with a polygon.

    ``points`` holds south-west corners (x, y); rings must not cross themselves.
    """
    squares = points.select(F.col("x").alias("x0"), F.col("y").alias("y0")).distinct() \
        .withColumn("square", box("x0", "y0", F.col("x0") + UNIT_SIZE, F.col("y0") + UNIT_SIZE))
    met = overlapping_boxes(squares, _with_box(polys.select("poly_id", "poly_class", "ring")), "square", "poly_box")
    clipped = G.with_box_clip(met, "ring", *(F.col(f"square.{c}") for c in ("min_x", "min_y", "max_x", "max_y")))
    return clipped.select("x0", "y0", "poly_id", "poly_class", G.area("clipped").alias("shared"))


def spatial_join(spark: SparkSession, root: str) -> DataFrame:
    """Each survey unit's point paired with every polygon containing it.

    Where many units and many polygons meet there are far more pairs than input rows. A merge
    join puts out a location's pairs unit by unit, each with the same polygons in the same
    order, and such repetitions take little room in a file.
    """
    points = unit_points(spark, root)
    pairs = location_polygon_pairs(points, _polygons(spark, root))
    return points.join(pairs.hint("merge"), ["x", "y"]).select("ssn", "poly_id", "poly_class")


def polygon_metrics_of(polys: DataFrame) -> DataFrame:
    """Area, perimeter, centroid, shape ratio and recorded-area mismatch per polygon."""
    cx, cy = G.centroid("ring")
    out = polys.select("poly_id", "recorded_area", G.area("ring").alias("area"),
                       G.perimeter("ring").alias("perimeter"), cx.alias("centroid_x"),
                       cy.alias("centroid_y"))
    mismatch = F.abs(F.col("recorded_area") - F.col("area")) > F.col("area") * 0.01
    return out.select("poly_id", "area", "perimeter", "centroid_x", "centroid_y",
                      G.shape_ratio("area", "perimeter").alias("shape_ratio"),
                      F.when(F.col("recorded_area").isNotNull(), mismatch).alias("area_mismatch"))


def polygon_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Shoelace area, perimeter, centroid and shape of each mapped polygon."""
    return polygon_metrics_of(_polygons(spark, root))


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Feature counts, classes, vertices and extent per map layer."""
    polys = _polygons(spark, root)
    box = G.bbox("ring")
    return polys.groupBy("layer").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_distinct("poly_class").alias("classes"),
        F.sum(F.coalesce(F.size("ring"), F.lit(0))).cast("bigint").alias("vertices"),
        F.min(box["min_x"]).alias("min_x"), F.max(box["max_x"]).alias("max_x"),
        F.min(box["min_y"]).alias("min_y"), F.max(box["max_y"]).alias("max_y"))


def topology_audit(spark: SparkSession, root: str) -> DataFrame:
    """Unclosed rings, self-crossing rings and duplicate polygons.

    Duplicates group identical rings: the smallest and the second smallest id
    of each ring come from two aggregations, so no group is ever collected.
    """
    polys = _polygons(spark, root).select("poly_id", "ring")
    n = F.size("ring")
    unclosed = (n < 4) | (F.try_element_at("ring", F.lit(-1)) != F.try_element_at("ring", F.lit(1)))
    firsts = polys.groupBy("ring").agg(F.min("poly_id").alias("m1"))
    seconds = polys.join(firsts, "ring").where(F.col("poly_id") != F.col("m1")) \
        .groupBy("ring").agg(F.min("poly_id").alias("m2"))
    dup = polys.join(firsts, "ring").join(seconds, "ring", "left").select(
        "poly_id", "ring",
        F.when(F.col("poly_id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1"))
        .alias("duplicate_of"))
    return dup.select("poly_id", F.coalesce(unclosed, F.lit(True)).alias("unclosed"),
                      G.self_crossing("ring").alias("self_crossing"), "duplicate_of")


def classify_by_overlap(spark: SparkSession, root: str, layer: str = "arch_features") -> DataFrame:
    """Class of the feature covering most of each unit's 50 m square."""
    points = unit_points(spark, root)
    polys = _polygons(spark, root).where((F.col("layer") == layer) & ~G.self_crossing("ring"))
    overlaps = square_overlaps(points, polys).withColumnRenamed("shared", "a")
    per_class = overlaps.groupBy("x0", "y0", "poly_class").agg(F.sum("a").alias("a"))
    per_loc = per_class.groupBy("x0", "y0").agg(
        F.sum("a").alias("total"),
        F.min_by("poly_class", F.struct(-F.col("a"), F.col("poly_class"))).alias("top_class"),
        F.max("a").alias("top_area"))
    out = points.join(per_loc, (points.x == per_loc.x0) & (points.y == per_loc.y0), "left")
    coverage = F.coalesce(F.col("total"), F.lit(0.0)) / (UNIT_SIZE * UNIT_SIZE)
    return out.select("ssn", F.when(F.col("total") > 0, F.col("top_class")).alias("top_class"),
                      F.when(F.col("total") > 0, F.col("top_area")).otherwise(F.lit(0.0))
                      .alias("top_area"),
                      coverage.alias("coverage"))


def zonal_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Lithic finds within each mapped polygon, a row for each polygon and count column.

    A unit's finds spread evenly over its square, so a polygon gets the share it covers:
    ``total`` sums value times covered share, ``mean`` weighs values by covered area. ``minimum``
    and ``maximum`` are over the values of all units covered by more than 0.01 m². Missing counts
    are left out; rings that cross themselves have no rows.

    Units are summed by square before polygons are looked at, so many units on one square cost
    no more than one.
    """
    lithics = catalog.read_table(spark, root, "lithic_counts")
    measures = [c for c in lithics.columns if c != "ssn"]
    known = lithics.groupBy("ssn").agg(*(F.sum(F.when(F.col(c) != -1, F.col(c))).alias(c) for c in measures))
    points = unit_points(spark, root).join(known, "ssn")
    by_square = points.groupBy("x", "y").agg(*(
        F.struct(F.count(c).alias("n"), F.sum(c).alias("sum"), F.min(c).alias("low"), F.max(c).alias("high")).alias(c)
        for c in measures))
    polys = _polygons(spark, root).where(~G.self_crossing("ring"))
    # a filter on the area would be pushed below the clipping steps and repeat them all
    found = square_overlaps(by_square, polys).select("x0", "y0", "poly_id", "shared", (F.col("shared") > 0.01).alias("counts")) \
        .join(by_square, (F.col("x0") == F.col("x")) & (F.col("y0") == F.col("y")))

    def over(aggregate: Callable, value: Column) -> Column:
        return aggregate(F.when(F.col("counts"), value))

    figures = found.groupBy(F.col("poly_id").alias("covered")).agg(*(F.struct(
        over(F.sum, F.col(f"{c}.n")).alias("units"), over(F.sum, F.col(f"{c}.sum") * F.col("shared")).alias("weighed"),
        over(F.sum, F.when(F.col(f"{c}.n") > 0, F.col(f"{c}.n") * F.col("shared"))).alias("weight"),
        over(F.min, F.col(f"{c}.low")).alias("minimum"), over(F.max, F.col(f"{c}.high")).alias("maximum")).alias(c) for c in measures))
    m = F.col("m")
    return polys.select("poly_id").join(figures, F.col("poly_id") == F.col("covered"), "left") \
        .select("poly_id", F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("of")) for c in measures))).alias("m")) \
        .select("poly_id", "m.measure", F.coalesce(m["of"]["units"], F.lit(0)).alias("units"),
                (m["of"]["weighed"] / UNIT_SIZE ** 2).alias("total"), (m["of"]["weighed"] / m["of"]["weight"]).alias("mean"),
                m["of"]["minimum"].alias("minimum"), m["of"]["maximum"].alias("maximum"))


def spatial_density(spark: SparkSession, root: str) -> DataFrame:
    """Per polygon: units inside, units per hectare and the entropy of their sites.

    Units of one site at one location are counted before they meet the polygons, so a crowded
    location costs no more than its number of sites. With k units of each site and n in all, the
    entropy is ln n - sum(k ln k) / n, so the counts are read once and no shares are kept.
    """
    points = unit_points(spark, root, extra=("site",))
    polys = _polygons(spark, root)
    counts = points.groupBy("x", "y", "site").agg(F.count(F.lit(1)).alias("k"))
    per_site = counts.join(location_polygon_pairs(points, polys), ["x", "y"]) \
        .groupBy("poly_id", "site").agg(F.sum("k").alias("k"))
    k = F.when(F.col("site").isNotNull(), F.col("k"))
    inside = per_site.groupBy("poly_id").agg(F.sum("k").alias("units"), F.sum(k).alias("sited"), F.max(k).alias("largest"),
                                             F.sum(k * F.log(k)).alias("k_log_k"))
    entropy = F.when(F.col("largest") == F.col("sited"), F.lit(0.0)) \
        .otherwise(F.log("sited") - F.col("k_log_k") / F.col("sited"))
    n = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return polys.select("poly_id", G.area("ring").alias("area")).join(inside, "poly_id", "left") \
        .select("poly_id", n.alias("units"), F.when(F.col("area") > 0, n / (F.col("area") / 10000.0)).alias("density"),
                entropy.alias("site_entropy"))


def kernel_density(spark: SparkSession, root: str, bandwidth: float = 100.0,
                   cell: float = 50.0, cells: int = 60) -> DataFrame:
    """Gaussian kernel density of unit points at the centres of a square grid.

    Each distinct location (weighted by its unit count) spreads to the cells
    within 3 bandwidths; cells are summed with a partial aggregation and the
    full grid is completed with zeros.
    """
    h = bandwidth
    reach = 3 * h
    locs = unit_points(spark, root).groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))

    def index_range(v):
        lo = F.greatest(F.lit(0), F.ceil((v - reach - cell / 2) / cell).cast("int"))
        hi = F.least(F.lit(cells - 1), F.floor((v + reach - cell / 2) / cell).cast("int"))
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    spread = locs.withColumn("cell_x", F.explode(index_range(F.col("x")))) \
        .withColumn("cell_y", F.explode(index_range(F.col("y"))))
    d2 = (F.col("cell_x") * cell + cell / 2 - F.col("x")) ** 2 + \
        (F.col("cell_y") * cell + cell / 2 - F.col("y")) ** 2
    k = F.exp(-d2 / (2 * h * h)) / (2 * math.pi * h * h)
    sums = spread.where(d2 <= reach * reach).groupBy("cell_x", "cell_y") \
        .agg(F.sum(F.col("w") * k).alias("density"))
    grid = spark.range(cells * cells).select(
        (F.col("id") % cells).cast("int").alias("cell_x"),
        (F.col("id") / cells).cast("int").alias("cell_y"))
    return grid.join(sums, ["cell_x", "cell_y"], "left").select(
        "cell_x", "cell_y", F.coalesce(F.col("density"), F.lit(0.0)).alias("density"))


def _locations(points: DataFrame) -> DataFrame:
    """Distinct locations with their unit count and two smallest unit ids."""
    first = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("ssn").alias("m1"))
    second = points.join(first, ["x", "y"]).where(F.col("ssn") != F.col("m1")) \
        .groupBy("x", "y").agg(F.min("ssn").alias("m2"))
    return first.join(second, ["x", "y"], "left")


def _near_pairs(locs: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """Location pairs (including a location with itself) within ``radius``.

    Both sides are keyed by cells of side ``radius``; each location looks up
    its own and the eight surrounding cells.
    """
    a = locs.withColumn("cx", _cell(F.col("x"), radius)).withColumn("cy", _cell(F.col("y"), radius))
    shifts = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1)])
    a = a.withColumn("__shift", F.explode(shifts)) \
        .withColumn("cx", F.col("cx") + F.col("__shift.dx")) \
        .withColumn("cy", F.col("cy") + F.col("__shift.dy")).drop("__shift")
    b = others.select(*[F.col(c).alias(f"o_{c}") for c in others.columns]) \
        .withColumn("cx", _cell(F.col("o_x"), radius)).withColumn("cy", _cell(F.col("o_y"), radius))
    pairs = a.join(b, ["cx", "cy"]).drop("cx", "cy")
    d = F.sqrt((F.col("x") - F.col("o_x")) ** 2 + (F.col("y") - F.col("o_y")) ** 2)
    return pairs.withColumn("d", d).where(F.col("d") <= radius)


def proximity_join(spark: SparkSession, root: str, radius: float = 100.0) -> DataFrame:
    """Per unit with a point: other units within ``radius``, and the nearest other unit.

    Neighbour counts come from location pairs within the radius. Nearest units
    at the same location come from the location's two smallest ids; for the
    rest the search radius doubles each round, and a location is settled as
    soon as a candidate lies within the current radius (nothing outside it can
    be nearer). Settled rounds are checkpointed to keep lineage short.
    """
    checkpoint_dir(spark)
    points = unit_points(spark, root)
    locs = _locations(points)
    near = _near_pairs(locs.select("x", "y"), locs.select("x", "y", "n"), radius)
    counts = near.groupBy("x", "y").agg(F.sum("o_n").alias("within"))

    # Nearest other location, by rounds of doubling radius.
    ext = locs.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    span = math.hypot((ext[1] or 0) - (ext[0] or 0), (ext[3] or 0) - (ext[2] or 0))
    rounds = max(1, math.ceil(math.log2(max(span, radius) / radius)) + 1)
    pending = locs.select("x", "y")
    settled = []
    r = radius
    for i in range(rounds):
        cand = _near_pairs(pending, locs.select("x", "y", "m1"), r) \
            .where((F.col("x") != F.col("o_x")) | (F.col("y") != F.col("o_y")))
        best = cand.groupBy("x", "y").agg(
            F.min_by(F.struct("d", "o_m1"), F.struct("d", "o_m1")).alias("b"))
        best = best.select("x", "y", F.col("b.d").alias("nd"), F.col("b.o_m1").alias("nid"))
        if i < rounds - 1:
            best = best.checkpoint()
            pending = pending.join(best, ["x", "y"], "left_anti").checkpoint()
        settled.append(best)
        r *= 2
    nearest = settled[0]
    for s in settled[1:]:
        nearest = nearest.unionByName(s)

    unit = points.join(locs, ["x", "y"]).join(counts, ["x", "y"], "left") \
        .join(nearest, ["x", "y"], "left")
    same = F.when(F.col("n") >= 2, F.when(F.col("ssn") == F.col("m1"), F.col("m2"))
                  .otherwise(F.col("m1")))
    return unit.select(
        "ssn", (F.coalesce(F.col("within"), F.lit(0)) - 1).cast("bigint").alias("neighbours"),
        F.when(same.isNotNull(), same).otherwise(F.col("nid")).alias("nearest_ssn"),
        F.when(same.isNotNull(), F.lit(0.0)).otherwise(F.col("nd")).alias("nearest_distance"))


def morans_i(spark: SparkSession, root: str, radius: float = 100.0) -> DataFrame:
    """Moran's I of obsidian totals over units with neighbours within ``radius``.

    With z = x - mean and locations L, M within the radius (L = M included),
    sum_{i != j} w_ij z_i z_j = sum_{L,M} s_L s_M - sum_i z_i^2 and
    W = sum_{L,M} n_L n_M - N, where s_L and n_L are the sum of z and the count
    of units at L. Units never pair individually.
    """
    lith = catalog.read_table(spark, root, "lithic_counts") \
        .where(F.col("obsidian_total").isNotNull() & (F.col("obsidian_total") != -1)) \
        .groupBy("ssn").agg(F.sum("obsidian_total").cast("double").alias("v"))
    units = unit_points(spark, root).join(lith, "ssn")
    # Global count and mean: scalar subqueries over one aggregate, inlined as constants.
    n_units = units.select(F.count(F.lit(1))).scalar()
    mean = units.select(F.avg("v")).scalar()
    z = units.withColumn("z", F.col("v") - mean)
    locs = z.groupBy("x", "y").agg(F.sum("z").alias("s"), F.count(F.lit(1)).alias("k"))
    pairs = _near_pairs(locs, locs, radius)
    zz = z.select(F.sum(F.col("z") * F.col("z"))).scalar()
    out = pairs.agg(F.sum(F.col("s") * F.col("o_s")).alias("ss"),
                    F.sum(F.col("k") * F.col("o_k")).alias("kk"))
    w_sum = (F.coalesce(F.col("kk"), F.lit(0)) - n_units).cast("double")
    num = F.coalesce(F.col("ss"), F.lit(0.0)) - F.coalesce(zz, F.lit(0.0))
    value = F.when((w_sum != 0) & (zz != 0), n_units / w_sum * num / zz)
    return out.select(n_units.cast("bigint").alias("n"), w_sum.alias("w_sum"),
                      value.alias("morans_i"))


# Transverse Mercator on the WGS 84 ellipsoid (UTM): semi-major axis, flattening,
# scale factor on the central meridian, false easting and false northing (north).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0


def utm_to_wgs84(e: Column, n: Column, zone: int, north: bool = True) -> tuple[Column, Column]:
    """Inverse UTM (series of Snyder, 'Map Projections: A Working Manual', 1987)."""
    a, f, k0 = WGS84_A, WGS84_F, UTM_K0
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    lon0 = math.radians((zone - 1) * 6 - 180 + 3)
    x = e - UTM_FALSE_EASTING
    y = n if north else n - 10000000.0
    m = y / k0
    mu = m / (a * (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256))
    phi1 = (mu + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
            + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + (151 * e1 ** 3 / 96) * F.sin(6 * mu) + (1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c1 = ep2 * cos1 * cos1
    t1 = tan1 * tan1
    n1 = a / F.sqrt(1 - e2 * sin1 * sin1)
    r1 = a * (1 - e2) / F.pow(1 - e2 * sin1 * sin1, 1.5)
    d = x / (n1 * k0)
    lat = phi1 - (n1 * tan1 / r1) * (
        d ** 2 / 2 - (5 + 3 * t1 + 10 * c1 - 4 * c1 ** 2 - 9 * ep2) * d ** 4 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 ** 2 - 252 * ep2 - 3 * c1 ** 2) * d ** 6 / 720)
    lon = lon0 + (d - (1 + 2 * t1 + c1) * d ** 3 / 6
                  + (5 - 2 * c1 + 28 * t1 - 3 * c1 ** 2 + 8 * ep2 + 24 * t1 ** 2) * d ** 5 / 120
                  ) / cos1
    return F.degrees(lon), F.degrees(lat)


def wgs84_to_utm(lon: Column, lat: Column, zone: int, north: bool = True) -> tuple[Column, Column]:
    """Forward UTM (Snyder's series)."""
    a, f, k0 = WGS84_A, WGS84_F, UTM_K0
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    lon0 = math.radians((zone - 1) * 6 - 180 + 3)
    phi, lam = F.radians(lat), F.radians(lon)
    sinp, cosp, tanp = F.sin(phi), F.cos(phi), F.tan(phi)
    nn = a / F.sqrt(1 - e2 * sinp * sinp)
    t = tanp * tanp
    c = ep2 * cosp * cosp
    aa = cosp * (lam - lon0)
    m = a * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * F.sin(2 * phi)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * F.sin(4 * phi)
             - (35 * e2 ** 3 / 3072) * F.sin(6 * phi))
    east = UTM_FALSE_EASTING + k0 * nn * (
        aa + (1 - t + c) * aa ** 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa ** 5 / 120)
    north_ = k0 * (m + nn * tanp * (aa ** 2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa ** 4 / 24
                                    + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa ** 6 / 720))
    return east, (north_ if north else north_ + 10000000.0)


def shift_grid_from_control_points(control: DataFrame, spacing: float = 500.0) -> DataFrame:
    """A distortion grid: mean fit residual vector of the control points per node.

    Residuals of the per-sheet affine fit (ground minus fitted position) are
    averaged at the nearest grid node, giving (i, j, dx, dy).
    """
    fit = fit_control_points_of(control)
    pts = control.join(fit.select("sheet", *AFFINE), "sheet").where(
        F.col("ground_x").isNotNull() & F.col("ground_y").isNotNull() & F.col("a0").isNotNull())
    fx = F.col("a0") + F.col("a1") * F.col("map_x") + F.col("a2") * F.col("map_y")
    fy = F.col("b0") + F.col("b1") * F.col("map_x") + F.col("b2") * F.col("map_y")
    return pts.select(F.round(F.col("ground_x") / spacing).cast("long").alias("i"),
                      F.round(F.col("ground_y") / spacing).cast("long").alias("j"),
                      (F.col("ground_x") - fx).alias("dx"), (F.col("ground_y") - fy).alias("dy")) \
        .groupBy("i", "j").agg(F.avg("dx").alias("dx"), F.avg("dy").alias("dy"))


def apply_shift_grid(points: DataFrame, grid: DataFrame, spacing: float,
                     x: str = "x", y: str = "y", key: tuple[str, ...] = ("poly_id", "pos")
                     ) -> DataFrame:
    """Bilinear interpolation of grid shifts at every point; missing nodes weigh 0.

    Each point looks up the four corners of its grid cell by an equi-join on
    the node index, so the grid itself is never broadcast whole.
    """
    fx = F.col(x) / spacing
    fy = F.col(y) / spacing
    base = points.withColumn("__i0", F.floor(fx).cast("long")) \
        .withColumn("__j0", F.floor(fy).cast("long")) \
        .withColumn("__u", fx - F.floor(fx)).withColumn("__v", fy - F.floor(fy))
    corners = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di in (0, 1)
                        for dj in (0, 1)])
    exp = base.withColumn("__c", F.explode(corners)) \
        .withColumn("i", F.col("__i0") + F.col("__c.di")) \
        .withColumn("j", F.col("__j0") + F.col("__c.dj"))
    wgt = F.when(F.col("__c.di") == 1, F.col("__u")).otherwise(1 - F.col("__u")) * \
        F.when(F.col("__c.dj") == 1, F.col("__v")).otherwise(1 - F.col("__v"))
    joined = exp.join(grid, ["i", "j"], "left").withColumn("__w", wgt)
    has = F.col("dx").isNotNull()
    agg = joined.groupBy(*key).agg(
        F.sum(F.when(has, F.col("__w") * F.col("dx"))).alias("__sx"),
        F.sum(F.when(has, F.col("__w") * F.col("dy"))).alias("__sy"),
        F.sum(F.when(has, F.col("__w"))).alias("__sw"))
    shift_x = F.coalesce(F.try_divide(F.col("__sx"), F.col("__sw")), F.lit(0.0))
    shift_y = F.coalesce(F.try_divide(F.col("__sy"), F.col("__sw")), F.lit(0.0))
    return points.join(agg, list(key)).withColumn("shift_x", shift_x) \
        .withColumn("shift_y", shift_y).drop("__sx", "__sy", "__sw")


def place_vertices(polys: DataFrame, control: DataFrame, zone: int, origin_easting: float,
                   origin_northing: float, spacing: float = 500.0) -> DataFrame:
    """Every polygon vertex in UTM and WGS 84, corrected by the control points' shift grid.

    ``origin_easting`` and ``origin_northing`` say where the local grid starts in the UTM ``zone``.
    """
    vertices = polys.select("poly_id", F.posexplode("ring").alias("pos", "p")) \
        .select("poly_id", "pos", F.col("p.x").alias("x"), F.col("p.y").alias("y")) \
        .withColumns({"e": F.col("x") + origin_easting, "n": F.col("y") + origin_northing})
    shifted = apply_shift_grid(vertices, shift_grid_from_control_points(control, spacing), spacing, x="e", y="n")
    e, n = F.col("e") + F.col("shift_x"), F.col("n") + F.col("shift_y")
    lon, lat = utm_to_wgs84(e, n, zone)
    return shifted.select("poly_id", "pos", "x", "y", "shift_x", "shift_y", e.alias("easting"),
                          n.alias("northing"), lon.alias("lon"), lat.alias("lat"))


def transform_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The mapped features' vertices on the ground, in UTM zone 14 north, and in WGS 84."""
    return place_vertices(_polygons(spark, root), catalog.read_table(spark, root, "control_points"), zone=14,
                          origin_easting=500_000.0, origin_northing=2_171_000.0)


# Field names of the linked attribute table, cut to ten characters.
def short_field_names(names: list[str], width: int = 10) -> dict[str, str]:
    out, used = {}, set()
    for name in names:
        short = name[:width]
        k = 1
        while short in used:
            suffix = str(k)
            short = name[: width - len(suffix)] + suffix
            k += 1
        used.add(short)
        out[name] = short
    return out


def geojson_features(polys: DataFrame, digits: int = 1) -> DataFrame:
    """(poly_id, feature) with a GeoJSON Feature per polygon as JSON text.

    Coordinates are rounded half away from zero; the ring is closed by
    repeating its first vertex when it was not closed already.
    """
    r = F.col("ring")
    closed = (F.size(r) > 0) & (F.try_element_at(r, F.lit(-1)) == F.try_element_at(r, F.lit(1)))
    ring = F.when(closed | (F.size(r) == 0), r).otherwise(F.concat(r, F.slice(r, 1, 1)))
    coords = F.transform(ring, lambda p: F.array(F.round(p["x"], digits), F.round(p["y"], digits)))
    feature = F.struct(
        F.lit("Feature").alias("type"), F.col("poly_id").alias("id"),
        F.struct(F.lit("Polygon").alias("type"), F.array(coords).alias("coordinates"))
        .alias("geometry"),
        F.struct("poly_class", "layer", "recorded_area").alias("properties"))
    return polys.select("poly_id", F.to_json(feature, {"ignoreNullFields": "false"})
                        .alias("feature"))


def export_features(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write polygons as GeoJSON text, a linked attribute CSV and the field crosswalk."""
    polys = _polygons(spark, root)
    features = geojson_features(polys)
    target = target or work_dir(spark, "features")
    write_table(features.select("feature"), f"{target}/features_geojson", fmt="text")
    names = short_field_names(["poly_id", "poly_class", "layer", "recorded_area"])
    attrs = polys.select(*[F.col(k).alias(v) for k, v in names.items()])
    attrs.write.mode("overwrite").option("header", "true").csv(f"{target}/attributes_csv")
    crosswalk = spark.createDataFrame(list(names.items()), "field string, short_name string")
    crosswalk.write.mode("overwrite").option("header", "true").csv(f"{target}/field_crosswalk")
    return features
