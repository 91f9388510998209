"""Text quality learned from trusted good texts and unlabelled ones (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.labelled import fold, training_rows
from tessera.llm.words import text_buffer, word_hashes

_BINS = 24
_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, *range(9, 14)),
          "mark": b".,;:!?'\"()-", "high": range(128, 256)}
_KIND = np.zeros(256, np.uint8)
for _k, _bytes in enumerate(_KINDS.values(), 1):
    _KIND[list(_bytes)] = _k


def text_traits(texts: pa.Array) -> np.ndarray:
    """One row a text of whole-text measures that don't depend on its language.

    Shares of capitals among letters, of signs other than ordinary punctuation, of
    punctuation, digits and white space; bytes a word; the share of words that repeat
    the word before, and the share that occurred earlier in the text.
    """
    data, offsets = text_buffer(texts)
    size = np.maximum(np.diff(offsets), 1)
    count = np.zeros((len(texts), 7))
    for lo in range(0, len(data), 1 << 20):
        hi = min(lo + (1 << 20), len(data))
        a, b = np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, hi)
        kind = _KIND[data[lo:hi]]
        inner = np.clip(offsets[a:b + 1], lo, hi) - lo
        for k in range(7):
            count[a:b, k] += np.diff(np.concatenate([[0], np.cumsum(kind == k)])[inner])
    words, at = word_hashes(texts)
    n = np.diff(at)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.array([len(np.unique(words[lo:hi])) for lo, hi in zip(at[:-1], at[1:], strict=True)], float)
    other, upper, lower, digit, space, mark, high = count.T
    some = np.maximum(n, 1)
    return np.column_stack([upper / np.maximum(upper + lower + high / 2, 1), other / size, mark / size, digit / size,
                            space / size, (size - space) / some, np.bincount(owner[again].astype(np.int64),
                                                                             minlength=len(texts)) / some,
                            1 - distinct / some])


@dataclass(frozen=True)
class QualityModel:
    edges: np.ndarray  # bin edges of each trait
    weights: np.ndarray  # a weight for each trait's bin
    bias: float

    def scores(self, traits: np.ndarray) -> np.ndarray:
        z = self.bias + sum(self.weights[k][np.searchsorted(self.edges[k], traits[:, k])] for k in range(traits.shape[1]))
        return 1 / (1 + np.exp(-z))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk of an additive logistic model.

    With R+ and R- the mean losses of calling texts bad and good, the risk is
    prior * R+(good) + max(0, R-(unlabelled) - prior * R-(good)). Where the second part
    falls below zero the model has begun to fit single texts; that step then goes the
    other way. ``prior`` is the share of good texts among the unlabelled.
    """
    both = np.concatenate([good, unlabelled])
    edges = np.stack([np.quantile(t, np.linspace(0, 1, _BINS + 1)[1:-1]) for t in both.T])
    # rare extremes deserve bins of their own: quantiles of the outer tenths
    tails = np.stack([np.quantile(t, [0.01, 0.02, 0.94, 0.97, 0.985]) for t in both.T])
    edges = np.sort(np.concatenate([edges, tails], 1), 1)
    width = edges.shape[1] + 1

    def cells(traits: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges[k], traits[:, k]) + k * width for k in range(len(edges))], 1)

    g, u = cells(good), cells(unlabelled)
    w = np.zeros(len(edges) * width + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)

    def slope(c: np.ndarray, by: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(c.ravel(), np.repeat(by, c.shape[1]), len(w) - 1), by.sum())

    for t in range(1, steps + 1):
        zg, zu = w[:-1][g].sum(1) + w[-1], w[:-1][u].sum(1) + w[-1]
        pg, pu = 1 / (1 + np.exp(-zg)), 1 / (1 + np.exp(-zu))
        rest = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zg).mean()
        down = slope(u, pu / len(u)) - slope(g, prior * pg / len(g))
        d = slope(g, prior * (pg - 1) / len(g)) + down if rest >= 0 else -down
        d[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * d, 0.99 * v + 0.01 * d ** 2
        w -= 0.03 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
    return QualityModel(edges, w[:-1].reshape(len(edges), width), float(w[-1]))


def _traits(text: Column) -> Column:
    @arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(text_traits(batch)), pa.list_(pa.float64()))

    return measure(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good; a null is scored as an empty text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(text_traits(batch)))

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out fifth.

    Texts labelled good are the trusted positives. All chosen texts, their labels
    unseen, are the unlabelled sample, and the class prior is the share of good labels.
    Without good texts every text scores about a half.
    """
    rows = [(r.label, r.t) for r in training_rows(docs, labels, "quality", fold(F.col("doc_id"), 5) != 0, max_rows)
            .select("label", _traits(F.col("text")).alias("t")).collect()]
    good = np.array([y == 1 for y, _ in rows], bool)
    if not good.any():
        return QualityModel(np.zeros((8, 1)), np.zeros((8, 2)), 0.0)
    everything = np.array([t for _, t in rows])
    return fit_quality(everything[good], everything, min(float(good.mean()), 0.99))


def score_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents: doc_id, held_out (a fifth whose labels are never learned), score, predicted."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                       quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
