"""Labelled training rows for classifiers, bounded in number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The row's fold: CRC-32 of its id as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, keep: Column, max_rows: int,
                  doc_id: str = "doc_id") -> DataFrame:
    """(text, label) of at most about ``max_rows`` labelled rows that ``keep`` admits.

    The choice depends on a hash of the id alone, so it is the same on every run and
    independent of label and text. Labels other than 0 and 1 are ignored, and of
    several labels for one id the smallest counts.
    """
    known = labels.where(F.col(label).isin(0, 1) & keep).groupBy(doc_id).agg(F.min(label).cast("int").alias("label"))
    rows = known.count()
    if rows > max_rows:
        share = int(max_rows / rows * (1 << 20))
        known = known.where(F.pmod(F.xxhash64(F.lit("training"), doc_id), F.lit(1 << 20)) < share)
    return docs.select(doc_id, "text").join(known, doc_id).select("text", "label")
