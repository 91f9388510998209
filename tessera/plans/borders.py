"""Which mapped polygons border each other, found from the edges that run together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators import geometry as G
from tessera.operators.cells import box, overlapping_boxes
from tessera.session import checkpoint_dir

APART = 1e-6  # metres between two borders that count as one line
SHORTEST = 0.01  # metres that polygons must run together
TELLING = 0.01  # metres from which on the direction of an edge tells what can run along it
TURN = 3 * APART / TELLING  # radians at most between two edges that run together for so long
DIRECTIONS = int(math.pi / (10 * TURN))  # ten times as wide as the turn, so few edges belong to two
FINEST = 8  # the smallest cells for lines measure 2^8 = 256 m


def _length(e: Column) -> Column:
    return F.sqrt((e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2)


def _edges(polys: DataFrame) -> DataFrame:
    """Edges of simple rings with the polygon's inside on their left: id, edge, number."""
    e = F.col("edge")
    back = F.struct(*(e[f"{old}{c}"].alias(f"{new}{c}") for old, new in ("ba", "ab") for c in "xy"))
    finite = " AND ".join(f"abs(edge.{c}) < double('infinity')" for c in ("ax", "ay", "bx", "by"))
    return polys.where(~G.self_crossing("ring")) \
        .select(F.col("poly_id").alias("id"), (G.signed_area("ring") < 0).alias("clockwise"), G.ring_edges("ring").alias("edges")) \
        .select("id", "clockwise", F.explode("edges").alias("edge")).where(finite).where((e["ax"] != e["bx"]) | (e["ay"] != e["by"])) \
        .select("id", F.when(F.col("clockwise"), back).otherwise(F.struct("edge.ax", "edge.ay", "edge.bx", "edge.by")).alias("edge")) \
        .withColumn("number", F.monotonically_increasing_id())


def _box(e: Column) -> Column:
    return box(F.least(e["ax"], e["bx"]) - APART, F.least(e["ay"], e["by"]) - APART,
               F.greatest(e["ax"], e["bx"]) + APART, F.greatest(e["ay"], e["by"]) + APART)


def _bins(low: Column, high: Column, size: Column | float) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _by_line(edges: DataFrame, levels: Column) -> DataFrame:
    """Edges with keys of the lines they lie on, within each cell they touch at the levels.

    A line is known by its direction and its distance from the cell's centre. Edges that run
    together for ``TELLING`` metres have a key in common.
    """
    e, b, size = F.col("edge"), _box(F.col("edge")), F.pow(F.lit(2.0), F.col("level"))
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    angle = F.pmod(F.atan2(dy, dx), F.lit(math.pi))
    wide = math.pi / DIRECTIONS
    off = ((e["ay"] - (F.col("cy") + 0.5) * size) * dx - (e["ax"] - (F.col("cx") + 0.5) * size) * dy) / _length(e)
    ahead = F.floor(F.atan2(dy, dx) / math.pi) % 2 == 0  # else the angle is that of the way back
    past = (F.col("way") < 0) | (F.col("way") >= DIRECTIONS)  # a half turn on, where left and right change places
    off = F.when(ahead == past, -off).otherwise(off)
    slack = size * TURN + 2 * APART
    return edges.withColumn("level", F.explode(levels)) \
        .withColumn("cx", _bins(b["min_x"], b["max_x"], size)).withColumn("cy", _bins(b["min_y"], b["max_y"], size)) \
        .withColumn("way", _bins(angle - TURN / 2, angle + TURN / 2, wide)).withColumn("off", off) \
        .withColumn("off", _bins(F.col("off") - slack / 2, F.col("off") + slack / 2, slack * 10)) \
        .select(F.xxhash64("level", "cx", "cy", F.pmod("way", F.lit(DIRECTIONS)), "off").alias("key"), "id", "edge", "number")


def _by_end(edges: DataFrame) -> DataFrame:
    """Edges with keys of the places of their ends; ends less than ``TELLING`` apart have one in common."""
    e, end, reach = F.col("edge"), F.col("end"), TELLING / 2 + APART
    ends = F.array(*(F.struct(e[f"{p}x"].alias("x"), e[f"{p}y"].alias("y")) for p in "ab"))
    return edges.withColumn("end", F.explode(ends)) \
        .withColumn("cx", _bins(end["x"] - reach, end["x"] + reach, 10 * TELLING)) \
        .withColumn("cy", _bins(end["y"] - reach, end["y"] + reach, 10 * TELLING)) \
        .select(F.xxhash64("cx", "cy").alias("key"), "id", "edge", "number")


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select(*(F.col(c).alias(c if c == "key" else f"{side}_{c}") for c in df.columns))


def _near_edges(edges: DataFrame) -> DataFrame:
    """Pairs of edges among which are all that run together, some of them several times.

    Two edges that run together do so for ``TELLING`` metres, and then lie on one line; or for
    less, and then an end of one is near an end of the other; or one of them is shorter than that.
    So crowded edges are not all compared with each other, only the very short ones with all near them.
    """
    size = F.log2(F.greatest(*(F.abs(F.col("edge")[f"b{c}"] - F.col("edge")[f"a{c}"]) + 2 * APART for c in "xy")))
    telling = edges.where(_length(F.col("edge")) >= TELLING).withColumn("own", F.greatest(F.lit(FINEST), F.ceil(size)).cast("int"))
    # at most one level for each power of two that a number can hold
    levels = sorted(r["own"] for r in telling.select("own").distinct().collect())
    keyed = _by_line(telling, F.array("own")).unionByName(_by_end(telling))  # meets itself, so it is sent out once
    alike = _side(keyed, "one").join(_side(keyed, "two"), "key").where("one_number < two_number")
    coarser = F.filter(F.array(*map(F.lit, levels)).cast("array<int>"), lambda level: level > F.col("own"))
    longer = _by_line(telling.where(F.col("own") > min(levels, default=FINEST)), F.array("own"))
    unlike = _side(longer, "one").join(_side(_by_line(telling, coarser), "two"), "key")
    boxed = edges.withColumn("box", _box(F.col("edge")))
    short = overlapping_boxes(_side(boxed.where(_length(F.col("edge")) < TELLING), "one"), _side(boxed, "two"), "one_box", "two_box")
    return alike.unionByName(unlike).drop("key").unionByName(short.drop("one_box", "two_box"))


def _shared_length(line: Column, other: Column) -> Column:
    """Metres of ``line`` along which ``other`` lies on it, 0 if they only cross or touch."""
    dx, dy = line["bx"] - line["ax"], line["by"] - line["ay"]
    length = F.sqrt(dx * dx + dy * dy)

    def along(end: str) -> Column:
        return ((other[end + "x"] - line["ax"]) * dx + (other[end + "y"] - line["ay"]) * dy) / length

    def beside(end: str) -> Column:
        return ((other[end + "y"] - line["ay"]) * dx - (other[end + "x"] - line["ax"]) * dy) / length

    def together(at: Column) -> Column:
        a, b = at["a"], at["b"]
        low, high = F.greatest(F.least(a, b), F.lit(0.0)), F.least(F.greatest(a, b), at["length"])

        def gap(place: Column) -> Column:
            return F.abs(at["beside_a"] + (at["beside_b"] - at["beside_a"]) * (place - a) / (b - a))

        return F.when((a != b) & (high > low), F.when((gap(low) <= APART) & (gap(high) <= APART), high - low)).otherwise(0.0)

    # the only item of an array, so that each figure is worked out once
    figures = F.struct(along("a").alias("a"), along("b").alias("b"), beside("a").alias("beside_a"), beside("b").alias("beside_b"), length.alias("length"))
    return F.transform(F.array(figures), together)[0]


def shared_borders(polys: DataFrame) -> DataFrame:
    """Pairs of polygons whose borders run together, and for how many metres.

    ``border_length`` counts stretches with the two polygons on opposite sides, as neighbours have
    them, ``overlap_length`` those with both on the same side, as copies have them. Vertices need
    not coincide. Rings that cross themselves are left out.

    Only edges that may lie on one line are compared, and rings never travel with them.
    """
    checkpoint_dir(polys.sparkSession)
    edges = _edges(polys).checkpoint()  # testing rings for crossings costs far more than keeping their edges
    pairs = _near_edges(edges).where("one_id != two_id")
    one, two = F.col("one_edge"), F.col("two_edge")

    def squared(e: Column) -> Column:
        return (e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2

    longer = (squared(one) > squared(two)) | ((squared(one) == squared(two)) & (F.col("one_id") < F.col("two_id")))
    metres = F.coalesce(F.when(longer, _shared_length(one, two)).otherwise(_shared_length(two, one)), F.lit(0.0))
    same_way = (one["bx"] - one["ax"]) * (two["bx"] - two["ax"]) + (one["by"] - one["ay"]) * (two["by"] - two["ay"]) > 0
    each = [F.least("one_number", "two_number").alias("first"), F.greatest("one_number", "two_number").alias("second")]
    return pairs.select(F.least("one_id", "two_id").alias("poly_id"), F.greatest("one_id", "two_id").alias("neighbour_id"),
                        *each, metres.alias("metres"), same_way.alias("same_way")) \
        .where("metres > 0").dropDuplicates(["first", "second"]).groupBy("poly_id", "neighbour_id") \
        .agg(F.sum(F.when(~F.col("same_way"), F.col("metres")).otherwise(0.0)).alias("border_length"),
             F.sum(F.when(F.col("same_way"), F.col("metres")).otherwise(0.0)).alias("overlap_length")) \
        .where(F.col("border_length") + F.col("overlap_length") > SHORTEST)


def polygon_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Which mapped polygons of all layers border or overlap along their edges."""
    return shared_borders(catalog.read_table(spark, root, "arch_polygons"))
