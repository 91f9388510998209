"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Each positive admits negatives within a share of its own score, so an anchor's positives ask
for overlapping windows of scores. Their upper limits cut the scores into disjoint slots. The
best few rows of every slot are kept, first per block of rows, then overall; read from the
highest slot down, what is kept answers every window from its own limit on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

ROW_BLOCK = 16_384  # rows and anchors that meet in one task at a time
ANCHOR_BLOCK = 4_096
_CELLS = 1 << 21  # scores held at a time
_SCORED = "anchor_id long, slot int, vec_id long, score long"


def quantized(vector: Column, steps: int = 256) -> Column:
    """Whole-number components ``floor(steps * x)``; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """(first anchor, inner products of some anchors with all rows), exact in either number type."""
    width = max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (anchors, rows))
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2.0 ** 53:
        a, b = a.astype(float), b.astype(float)  # sums of whole numbers below 2^53 are exact
    step = max(1, _CELLS // len(b))
    for i in range(0, len(a), step):
        yield i, a[i:i + step] @ b.T


def _take_best(scores: np.ndarray, count: int, above: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``count`` times (lines, columns, scores) of each line's highest score over ``above``; taken
    scores are blanked. Of equal scores the first column comes first."""
    lines = np.arange(len(scores))
    for _ in range(count):
        best = scores.argmax(1)
        top = scores[lines, best]
        found = top > above
        if not found.any():
            return
        scores[lines[found], best[found]] = _least(scores)
        yield lines[found], best[found], top[found]


def _least(scores: np.ndarray) -> float | int:
    return -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``count`` best rows for each anchor but itself; all have one label."""
        parts = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            for i, scores in _scores(anchors, rows):
                mine = own[i:i + len(scores)]
                scores[mine[:, None] == ids] = _least(scores)
                parts += [(mine[at], np.zeros(len(at)), ids[to], top)
                          for at, to, top in _take_best(scores, count, np.full(len(mine), _least(scores)))]
        return _scored(parts)
    return best


def _slot_negatives(count: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``count`` best rows of another label for each anchor and slot."""
        parts = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            own, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            given = [sorted({high * p // 100 for p in s}, reverse=True) for s in anchors["positive_scores"].to_pylist()]
            slots = max(map(len, given))
            for i, scores in _scores(anchors, rows):
                low = _least(scores)
                scores[own_label[i:i + len(scores), None] == labels] = low
                # an anchor's slot k reaches from limit k down to limit k + 1; unused slots are empty
                limits = np.array([g + [low] * (slots + 1 - len(g)) for g in given[i:i + len(scores)]], scores.dtype)
                for k in range(slots):
                    scores[scores > limits[:, k, None]] = low
                    parts += [(own[i + at], np.full(len(at), k), ids[to], top)
                              for at, to, top in _take_best(scores, count, limits[:, k + 1])]
        return _scored(parts)
    return best


def _scored(parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * 4
    return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int32, np.int64, np.int64), strict=True)],
                    names=["anchor_id", "slot", "vec_id", "score"])


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], pick: Callable) -> DataFrame:
    """Run ``pick`` on every block of anchors with every block of rows that has equal ``keys``.

    Both sides carry ``row_blocks`` and ``anchor_blocks``, the numbers of blocks under their keys.
    """
    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    left = anchors.withColumn("a", block("anchor_blocks")).withColumn("r", every("row_blocks"))
    right = rows.withColumn("r", block("row_blocks")).withColumn("a", every("anchor_blocks"))
    right = right.toDF(*right.columns)  # new column ids, since both sides come from one table
    return left.groupBy(*keys, "a", "r").cogroup(right.groupBy(*keys, "a", "r")).applyInArrow(pick, _SCORED)


def _first(scored: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _block_counts(is_anchor: Column) -> list[Column]:
    return [F.ceil(F.count(F.lit(1)) / ROW_BLOCK).alias("row_blocks"),
            F.ceil(F.greatest(F.count_if(is_anchor), F.lit(1)) / ANCHOR_BLOCK).alias("anchor_blocks")]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` holds vec_id (long), label (whole number) and vector (whole numbers); a score is
    the inner product with the anchor and must fit 64 bits. An anchor's positives are its
    ``positives`` best rows of the same label; a positive's negatives are the ``negatives`` best
    rows of other labels that score from ``low`` to ``high`` percent of the positive. Equal
    scores go by the smaller vec_id.

    Rows with a null id, label or vector take no part; of several rows with one id, that with the
    smallest label and vector does. Missing components count as 0. Other columns are ignored.
    All anchors meet all rows, block by block, so no task holds a whole label or table.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL") \
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")) \
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                            F.col("vector").cast("array<long>").alias("vector"))).alias("v")) \
        .select("vec_id", "v.*", is_anchor.alias("is_anchor")).checkpoint()

    by_label = rows.join(rows.groupBy("label").agg(*_block_counts(F.col("is_anchor"))), "label") \
        .select("vec_id", "label", "vector", "row_blocks", "anchor_blocks", "is_anchor")
    near = _meet(by_label.where("is_anchor").drop("is_anchor"), by_label.drop("is_anchor"), ["label"], _positives(positives))
    near = _first(near, ["anchor_id"], positives).groupBy("anchor_id") \
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")).checkpoint()

    blocks = rows.agg(*_block_counts(F.col("is_anchor"))).first()
    sized = rows.withColumns({n: F.lit(max(1, blocks[n])) for n in ("row_blocks", "anchor_blocks")}).drop("is_anchor")
    asking = sized.join(near.select(F.col("anchor_id").alias("vec_id"), F.col("positives.score").alias("positive_scores")), "vec_id")
    slots = _first(_meet(asking, sized, [], _slot_negatives(negatives, high)), ["anchor_id", "slot"], negatives)
    falling = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("minus"), "vec_id", "score"))).alias("falling"))

    def window(p: Column) -> Column:
        """The first few from the positive's upper limit on, without those under its lower one."""
        first = F.slice(F.filter("falling", lambda n: 100 * n["score"] <= high * p), 1, negatives)
        return F.filter(first, lambda n: 100 * n["score"] >= low * p)

    return near.join(falling, "anchor_id").select("anchor_id", "falling", F.explode("positives").alias("p")) \
        .select("anchor_id", "p", F.posexplode(window(F.col("p.score"))).alias("place", "n")) \
        .select("anchor_id", F.col("p.vec_id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
                F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"),
                F.col("n.score").alias("negative_score"))
