"""Link near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import checkpoint_dir

BLOCK_VECTORS = 1024
_AXES = 4  # leading principal directions that order and bound the vectors
_FAN = 16  # intervals that one interval of the next level holds


def principal_axes(vectors: DataFrame, embedding: str, sample: int = 20_000) -> np.ndarray:
    """Leading principal directions of at most ``sample`` vectors.

    They decide how much the join can skip, never what it finds.
    """
    rows = [r[0] for r in vectors.select(embedding).limit(sample).toLocalIterator()]
    size = max(map(len, rows), default=1)
    x = np.array([r for r in rows if len(r) == size], float).reshape(-1, size)
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    return np.linalg.eigh(np.cov(x.T).reshape(size, size) if len(x) > 1 else np.eye(size))[1][:, ::-1][:, :_AXES]


def _directions(data: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision; scaled first so that squares neither vanish nor overflow."""
    x = data.astype(float)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the axes; the distance between places never exceeds that of the vectors."""
    k = min(x.shape[1], len(axes))
    return np.pad(x[:, :k] @ axes[:k], ((0, 0), (0, _AXES - axes.shape[1])))


def _links(a: np.ndarray, b: np.ndarray | None, cosine: float) -> np.ndarray:
    """Square link matrix over the vectors of one block, or of two (links across only)."""
    if b is None:
        near = a @ a.T >= cosine
        np.fill_diagonal(near, False)
        return near
    near = np.zeros((len(a) + len(b),) * 2, bool)
    near[:len(a), len(a):] = a @ b.T >= cosine
    return near | near.T


def _roots(near: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches."""
    root = np.arange(len(near))
    todo = near.any(1)
    for start in range(len(near)):
        if todo[start]:
            reached = front = np.arange(len(near)) == start
            while front.any():
                front = near[front].any(0) & ~reached
                reached = reached | front
            root[reached] = start
            todo &= ~reached
    return root


def link_vectors(vectors: DataFrame, cosine: float, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: vectors with equal labels are linked
    if their cosine in double precision is at least ``cosine``.

    Equal vectors are joined once and counted as often as they occur. The distinct ones are
    sorted by the grid cell (of the width of the largest linked distance) that holds their
    leading principal coordinates, and the order is cut into blocks. Starting with whole
    labels, pairs of intervals are split into pairs of their parts, and pairs whose bounds
    are farther apart than linked vectors can be are skipped. What is left is compared
    block by block; a block pair reports counts and a spanning star for each linked group,
    not its single links. Vectors that are null, empty or zero, hold a null or a non-finite
    component or lack a label or an id link with nothing.
    """
    checkpoint_dir(vectors.sparkSession)
    width = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("v"))
    sound = F.expr("id is not null and label is not null and coalesce(exists(v, x -> x != 0) and "
                   "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')), false)")
    distinct = rows.where(sound).groupBy("label", "v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")).checkpoint()
    axes = principal_axes(distinct, "v")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = [np.floor(_place(_directions(np.array([v], float)), axes)[0] / width).astype(np.int64).tolist()
                    for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "cell"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def close() -> pa.RecordBatch:
            x = _directions(np.array([r["v"] for r in held], float))
            place = _place(x, axes)
            return pa.RecordBatch.from_pydict({
                "label": pa.array([held[0]["label"]], batch.schema.field("label").type), "dims": [x.shape[1]],
                "low": [place.min(0)], "high": [place.max(0)], "ids": [[r["rep"] for r in held]],
                "copies": [[r["copies"] for r in held]], "data": [x.tobytes()]})

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == BLOCK_VECTORS or row["label"] != held[0]["label"] or len(row["v"]) != len(held[0]["v"])):
                    yield close()
                    held.clear()
                held.append(row)
        if held:
            yield close()

    kind = dict(rows.dtypes)["label"]
    order = [F.col("label"), F.size("v"), F.col("cell")]
    ordered = distinct.mapInArrow(cells, f"label {kind}, v array<double>, rep long, copies long, cell array<long>") \
        .repartitionByRange(*order, "rep").sortWithinPartitions(*order)
    data = ordered.mapInArrow(blocks, f"label {kind}, dims long, low array<double>, high array<double>, "
                                      "ids array<long>, copies array<long>, data binary") \
        .withColumn("block", F.monotonically_increasing_id()).checkpoint()

    pairs = _near_blocks(data.select("label", "dims", "low", "high", "block"), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                a, b = (np.frombuffer(r[f"data_{k}"]).reshape(len(r[f"ids_{k}"]), -1) for k in "ab")
                same = r["a"] == r["b"]
                near = _links(a, None if same else b, cosine)
                ids = np.array(r["ids_a"] + ([] if same else r["ids_b"]))
                copies = np.array(r["copies_a"] + ([] if same else r["copies_b"]), float)
                hit = np.flatnonzero(near.any(1))
                yield pa.RecordBatch.from_pydict({"rep": ids[hit], "n": (near[hit] @ copies).astype(np.int64),
                                                  "root": ids[_roots(near)[hit]]})

    def side(k: str) -> DataFrame:
        return data.select(F.col("block").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in ("ids", "copies", "data")))

    found = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "rep long, n long, root long").checkpoint()
    figures = distinct.join(found.groupBy("rep").agg(F.sum("n").alias("n")), "rep", "left") \
        .join(connected_components(found, "rep", "root").withColumnRenamed("node", "rep"), "rep", "left") \
        .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    # an unsound vector's key is null, which joins with nothing
    return rows.withColumn("v", F.when(sound, F.col("v"))).join(figures, ["label", "v"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def _near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """(a, b) with a <= b: blocks of one label that may hold vectors ``width`` apart or less."""
    group = ["label", "dims"]
    number = F.row_number().over(Window.partitionBy(*group).orderBy("block")) - 1
    levels = [blocks.withColumn("at", number).checkpoint()]
    while levels[-1].where("at > 0").take(1):
        levels.append(levels[-1].groupBy(*group, F.floor(F.col("at") / _FAN).alias("at")).agg(
            F.array(*(F.min(F.get("low", F.lit(k))) for k in range(_AXES))).alias("low"),
            F.array(*(F.max(F.get("high", F.lit(k))) for k in range(_AXES))).alias("high")))
    pairs = levels[-1].select(*group, F.col("at").alias("a"), F.col("at").alias("b"))

    def part(level: DataFrame, k: str) -> DataFrame:
        return level.select(*group, F.floor(F.col("at") / _FAN).alias(k), F.col("at").alias(f"{k}2"),
                            F.col("low").alias(f"low_{k}"), F.col("high").alias(f"high_{k}"))

    gap = sum((F.pow(F.greatest(F.lit(0.0), F.get("low_a", F.lit(k)) - F.get("high_b", F.lit(k)),
                                F.get("low_b", F.lit(k)) - F.get("high_a", F.lit(k))), 2) for k in range(_AXES)), F.lit(0.0))
    for level in reversed(levels[:-1]):
        pairs = pairs.join(part(level, "a"), [*group, "a"]).join(part(level, "b"), [*group, "b"]) \
            .where((F.col("a2") <= F.col("b2")) & (gap <= width * width)) \
            .select(*group, F.col("a2").alias("a"), F.col("b2").alias("b"))
    number_of = levels[0].select(*group, "at", "block")
    return pairs.join(number_of.withColumnsRenamed({"at": "a", "block": "block_a"}), [*group, "a"]) \
        .join(number_of.withColumnsRenamed({"at": "b", "block": "block_b"}), [*group, "b"]) \
        .select(F.col("block_a").alias("a"), F.col("block_b").alias("b"))


def deduplicate_embeddings(spark: SparkSession, root: str, cosine: float = 0.93) -> DataFrame:
    """Group all embeddings of equal label whose cosine is 0.93 or more; see :func:`link_vectors`."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), cosine)
