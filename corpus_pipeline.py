"""Turn raw documents into packed training sequences, one written stage after another.

Poor texts go first, then toxic ones, then all but one of each group of near copies, then
those with benchmark passages; what is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jaccard_join, packing, quality, toxicity
from tessera.session import work_dir


def _tables(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in names]


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at least 0.3."""
    model = quality.fit_on_labels(*_tables(spark, sf_dir, "documents", "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is under 0.7."""
    model = toxicity.fit_on_labels(*_tables(spark, sf_dir, "documents", "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id.

    Rows without a doc_id stay, and so do rows that repeat a kept doc_id.
    """
    copies = jaccard_join.link_texts(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of whose words less than a twentieth come from the benchmark."""
    return decontamination.drop_contaminated(docs, *_tables(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents; a row for each piece."""
    return packing.pack_texts(docs)


STAGES = [("quality", drop_poor), ("toxicity", drop_toxic), ("near copies", drop_near_copies),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    folder, (docs,) = work_dir(spark, "corpus"), _tables(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
