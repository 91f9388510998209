"""Toxicity: a linear classifier of character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.labelled import fold, training_rows
from tessera.llm.words import text_buffer

GRAMS = range(4, 11)  # bytes of lower-cased text; long enough for a common stem and what follows it
REPEATS = (1, 2, 3, 5)  # an n-gram has a feature for each: it occurs at least so often
_BITS = 20
_SLICE_BYTES = 1 << 18  # bytes turned to n-grams at a time
_HELD = 1 << 20  # (text, feature) pairs summed at a time
_RANGE = 1 << 18  # features counted in one message

# Letters keep their place (A-Z lower-cased); all other ASCII bytes count as one separator.
_CODE = np.array([b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 97 <= b <= 122 else 32
                  for b in range(256)], np.uint32)


def gram_rows(texts: pa.Array, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(text number, its distinct features among the ``wanted``), once for each text that has any.

    Feature ``bucket * len(REPEATS) + k`` says that an n-gram occurs ``REPEATS[k]`` times or
    more. A text longer than a slice is read in several, and its counts are carried along.
    """
    data, offsets = text_buffer(texts)
    sought = wanted.reshape(-1, len(REPEATS)).any(1)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[end])
        pairs = np.zeros(0, np.int64)
        for at in range(lo, hi, _SLICE_BYTES):
            to = min(hi, at + _SLICE_BYTES + max(GRAMS) - 1)
            owner = np.repeat(np.arange(row, end, dtype=np.int64), np.diff(np.clip(offsets[row:end + 1], at, to)))
            found = [pairs]
            for n, h in _grams(data[at:to]):
                hit = np.flatnonzero(sought[h[:_SLICE_BYTES]])  # the next slice has the later ones
                hit = hit[owner[hit] == owner[hit + n - 1]]
                found.append((owner[hit] << _BITS) | h[hit])
            pairs = np.concatenate(found)
            pairs.sort()
            pairs = pairs[np.append(np.ones(min(len(pairs), REPEATS[-1]), bool), pairs[REPEATS[-1]:] != pairs[:-REPEATS[-1]])]
        features = pairs[:0]
        if len(pairs):
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            times = np.diff(np.append(starts, len(pairs)))
            features = np.concatenate([pairs[starts[times >= r]] * len(REPEATS) + k for k, r in enumerate(REPEATS)])
            features = features[wanted[features % len(wanted)]]
            features.sort()
        who = features // len(wanted)
        for part in np.split(features, np.flatnonzero(np.diff(who)) + 1) if len(features) else ():
            yield int(part[0]) // len(wanted), part % len(wanted)
        row = end


def _grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(n, the bucket of the n-gram at each byte) for all sizes; each goes on from the one before."""
    code, h = _CODE[data], np.full(len(data), 0x811C9DC5, np.uint32)
    for n in range(1, min(max(GRAMS), len(data)) + 1):
        h = (h[:len(data) - n + 1] ^ code[n - 1:]) * np.uint32(0x01000193)
        if n in GRAMS:
            yield n, ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # those that tell something, rising
    weights: np.ndarray  # a weight for each of them
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        wanted = np.zeros(len(REPEATS) << _BITS, bool)
        wanted[self.features] = True
        for row, grams in gram_rows(texts, wanted):
            total[row] += self.weights[np.searchsorted(self.features, grams)].sum()
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit_toxicity(rows: DataFrame, features: int = 10_000, tasks: int = 8) -> ToxicityModel:
    """Fit on (text, label) rows; pass a bounded number of them.

    Spark tasks count how many texts of each class have a feature (an n-gram that occurs
    once, or repeatedly). The ratio of the smoothed, normalised counts gives each feature
    its log-count ratio, and the ``features`` that separate the classes best are kept. A
    logistic regression then learns weights for "has it times ratio". Tasks do both, so only
    the chosen features and their weights reach the driver. Without rows of both classes every
    text scores the share of label 1 (0 without rows).
    """
    rows = rows.repartition(tasks).persist()  # dealt evenly, however many texts are alike
    size = len(REPEATS) << _BITS
    texts = np.zeros(2)
    for label, n in rows.groupBy("label").count().collect():
        texts[label] = n
    if not texts.all():
        rows.unpersist()
        share = texts[1] / max(texts.sum(), 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((share + 1e-6) / (1 - share + 1e-6))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, every = np.zeros((2, size), np.float32), np.ones(size, bool)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for row, grams in gram_rows(batch.column("text"), every):
                seen[label[row], grams] += 1
        for k in (0, 1):
            for low in range(0, size, _RANGE):
                at = np.flatnonzero(seen[k, low:low + _RANGE]) + low
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array([k], pa.int32()),
                    "at": [at.astype(np.int32).tobytes()], "n": [seen[k, at].astype(np.int32).tobytes()]})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ones((2, size), np.float32)
        for batch in batches:
            for label, at, n in zip(*batch.select(["label", "at", "n"]).columns, strict=True):
                counts[label.as_py(), np.frombuffer(at.as_py(), np.int32)] += np.frombuffer(n.as_py(), np.int32)
        for low in range(0, size, _RANGE):  # in place, so that no more arrays of this size are held
            clean, toxic = counts[:, low:low + _RANGE]
            common = np.minimum(clean + toxic - 2, texts.min().astype(np.float32))
            toxic[:] = np.log(toxic / np.float32(texts[1] + 2)) - np.log(clean / np.float32(texts[0] + 2))
            clean[:] = -np.abs(toxic) * np.sqrt(common)
        best = np.argpartition(counts[0], features)[:features]
        best = np.sort(best[counts[0, best] < 0])
        yield pa.RecordBatch.from_pydict({"best": [best.tobytes()], "ratio": [counts[1, best].tobytes()]})

    # counts are as many as there are features, whatever the number of texts: one task adds them up
    chosen, = rows.mapInArrow(count, "label int, at binary, n binary").repartition(1) \
        .mapInArrow(choose, "best binary, ratio binary").collect()
    best, ratio = np.frombuffer(chosen.best, np.int64), np.frombuffer(chosen.ratio, np.float32)
    number = np.min_scalar_type(len(best))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(size, bool)
        wanted[best] = True
        for batch in batches:
            found = [b""] * batch.num_rows
            for row, grams in gram_rows(batch.column("text"), wanted):
                found[row] = np.searchsorted(best, grams).astype(number).tobytes()
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "grams": pa.array(found, pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # sorted, so that sums don't depend on the order in which texts arrive
        found = sorted((g, y) for b in batches for g, y in zip(b["grams"].to_pylist(), b["label"].to_pylist(), strict=True))
        weights, bias = _logistic([np.frombuffer(g, number) for g, _ in found], np.array([y for _, y in found], float), ratio)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    learned, = rows.mapInArrow(select, "label int, grams binary").repartition(1) \
        .mapInArrow(learn, "weights binary, bias double").collect()
    rows.unpersist()
    return ToxicityModel(best, np.frombuffer(learned.weights), learned.bias)


class _Sums:
    """Sums of runs of looked-up values, a bounded number of values at a time."""

    def __init__(self, at: np.ndarray, run: np.ndarray):
        """``at`` says which value each entry stands for, ``run`` (rising) which sum it adds to."""
        starts = np.flatnonzero(np.append(np.ones(min(len(run), 1), bool), run[1:] != run[:-1]))
        after = np.searchsorted(starts, np.arange(0, len(run), _HELD))  # parts end where a run does
        cuts = np.unique([*starts[after[after < len(starts)]], len(run)])
        self._at, self.runs = at, run[starts]
        self._parts = [(a, b, starts[np.searchsorted(starts, a):np.searchsorted(starts, b)] - a)
                       for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.add.reduceat(values[self._at[a:b]], starts) for a, b, starts in self._parts])


def _logistic(grams: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, steps: int = 400,
              penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights (ratio folded in) of a logistic regression on "has it times ratio", by Adam.

    Both classes weigh the same in all, so that the rarer one isn't given up for the other.
    """
    row = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])
    column = np.concatenate(grams)
    grams.clear()  # the caller's list held as much again
    scale = ratio.astype(float)
    by_text = _Sums(column, row)
    pairs = column.astype(np.int64)
    pairs <<= 32
    pairs |= row
    del row
    pairs.sort()
    by_column = _Sums(pairs.astype(np.int32), pairs >> 32)
    del pairs
    w, down = np.zeros(len(scale) + 1), np.zeros(len(scale))
    m, v = np.zeros_like(w), np.zeros_like(w)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for t in range(1, steps + 1):
        z = np.full(len(y), w[-1])
        if len(column):
            z[by_text.runs] += by_text(w[:-1] * scale)
        miss = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - y) * weight
        if len(column):
            down[by_column.runs] = by_column(miss)
        slope = np.append(penalty * w[:-1] + scale * down, miss.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
    return w[:-1] * scale, float(w[-1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How probable (0 to 1) it is that a text is toxic, were half of all texts so; null and empty texts score the bias."""
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch))

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out third."""
    return fit_toxicity(training_rows(docs, labels, "toxic", fold(F.col("doc_id"), 3) != 1, max_rows))


def score_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score all documents: doc_id, held_out (a third whose labels are never learned), score, predicted."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                       toxicity_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
