"""Per-dataset metric files: ``<dataset>_<kind>.csv`` or ``.json`` in one folder.

Writing groups a metric frame by dataset so each dataset's rows land in one
task and become one named file; a dataset without rows gets no file. Reading
discovers files by name, assigns each to the longest known kind that its name
ends with, prefers CSV over JSON for the same dataset and kind, and reads each
kind's files in one Spark scan, skipping files that cannot be parsed.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of metric files: header line, '"' quotes doubled inside fields, text kept with
# its spaces, NULL as an empty field and empty text as "", ISO timestamps.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"',
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "multiLine": "true"}


# On reading, an empty field becomes this mark, which no text equals, and then NULL.
_NULL_MARK = "\N{NULL}null\N{NULL}"
MOVES = 16  # files moved to their final names at a time
_log = logging.getLogger(__name__)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _replace(spark: SparkSession, source, target) -> None:
    """Move a file to its final name in one step, over an earlier one; raises if that fails."""
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), context._jsc.hadoopConfiguration())
    files.rename(source, files.makeQualified(target), options)


def write_metrics(df: DataFrame, kind: str, folder: str, dataset_col: str = "dataset",
                  fmt: str = "csv") -> DataFrame:
    """Write one ``<dataset>_<kind>.<fmt>`` file per dataset that has rows.

    Returns (dataset, file_name, rows) per written file. Rows of one dataset
    are sent to one task (hash partitioning on the dataset), written by Spark
    into a staging folder made for this call, then moved to their final names,
    where they replace files of an earlier write; the staging folder is removed
    afterwards.
    """
    spark = df.sparkSession
    counts = df.groupBy(dataset_col).agg(F.count(F.lit(1)).alias("rows"))
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    part_col = "__metric_dataset"
    writer = df.withColumn(part_col, F.col(dataset_col)).repartition(part_col) \
        .write.mode("overwrite").partitionBy(part_col)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, nullValue="").csv(staging)
    else:
        writer.json(staging)
    jvm, fs, _ = _jvm_fs(spark, staging)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    target, staging_path = jvm.org.apache.hadoop.fs.Path(folder), jvm.org.apache.hadoop.fs.Path(staging)

    def publish(directory) -> tuple[str, str]:
        dataset = unescape(directory.getName()[len(part_col) + 1:])
        parts = [p for p in (s.getPath() for s in fs.listStatus(directory)) if p.getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for dataset {dataset}, found {len(parts)}")
        file_name = f"{dataset}_{kind}.{fmt}"
        final = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
        # replacing a file takes far longer than moving one to a free name
        if file_name in there or not fs.rename(parts[0], final):
            _replace(spark, parts[0], final)
        return dataset, file_name

    written = []
    if fs.exists(staging_path):
        there = {s.getPath().getName() for s in fs.listStatus(target)}
        directories = [p for p in (s.getPath() for s in fs.listStatus(staging_path)) if p.getName().startswith(f"{part_col}=")]
        with ThreadPoolExecutor(MOVES) as pool:
            written = list(pool.map(publish, directories))
        fs.delete(staging_path, True)
    names = spark.createDataFrame(written, f"{dataset_col} string, file_name string")
    return names.join(counts, dataset_col).select(
        F.col(dataset_col).alias("dataset"), "file_name", F.col("rows").cast("bigint"))


@dataclass(frozen=True)
class MetricFile:
    path: str
    dataset: str
    kind: str
    fmt: str


def discover_metric_files(spark: SparkSession, folder: str,
                          kinds: Sequence[str]) -> list[MetricFile]:
    """Name ``<dataset>_<kind>.<csv|json>`` files; longest kind wins; CSV beats JSON.

    Only file names are listed (no data is read); unknown names are skipped.
    """
    jvm, fs, root = _jvm_fs(spark, folder)
    if not fs.exists(root):
        return []
    by_length = sorted(kinds, key=len, reverse=True)
    found: dict[tuple[str, str], MetricFile] = {}
    for status in fs.listStatus(root):
        if status.isDirectory():
            continue
        name = status.getPath().getName()
        m = re.fullmatch(r"(.+)\.(csv|json)", name)
        if not m:
            continue
        stem, fmt = m.group(1), m.group(2)
        kind = next((k for k in by_length if stem.endswith(f"_{k}")), None)
        if kind is None:
            continue
        dataset = stem[: -len(kind) - 1]
        key = (dataset, kind)
        if key not in found or (fmt == "csv" and found[key].fmt == "json"):
            found[key] = MetricFile(status.getPath().toString(), dataset, kind, fmt)
    return sorted(found.values(), key=lambda f: (f.kind, f.dataset))


def _load(reader: DataFrameReader, folder: str, ending: str, paths: list[str], names: set[str] | None) -> DataFrame:
    """Read files of the folder whose names have that ending.

    Spark looks up named files one by one, so a folder is listed instead when most of its files
    with the ending are wanted. ``names`` holds all its files, or is None if it has folders within.
    """
    wanted = {p.rsplit("/", 1)[-1] for p in paths}
    others = [] if names is None else [n for n in names if n.endswith(ending) and n not in wanted]
    if names is None or len(others) >= len(paths):
        return reader.load(paths)
    found = reader.option("pathGlobFilter", "*" + re.sub(r"([\\*?\[\]{}])", r"\\\1", ending)).load(folder)
    return found.where(~F.col("_metadata.file_name").isin(others)) if others else found


def _json_forms(spark: SparkSession, paths: list[str], folder: str, ending: str, names: set[str] | None) -> tuple[list[str], list[str]]:
    """The files with a JSON value on each line, and those that are one sound document."""
    if not paths:
        return [], []
    path = F.col("_metadata.file_path")

    def sound(df: DataFrame) -> set[str]:
        return {spark.sparkContext._jvm.org.apache.hadoop.fs.Path(r[0]).toString() for r in df.collect()}

    first = _load(spark.read.format("text"), folder, ending, paths, names).where("trim(value) != ''") \
        .select(path.alias("path"), "value", F.monotonically_increasing_id().alias("line")) \
        .groupBy("path").agg(F.min_by("value", "line").alias("value"))
    lines = sound(first.where(F.try_parse_json("value").isNotNull()).select("path"))
    rest = [p for p in paths if p not in lines]
    documents = sound(spark.read.text(rest, wholetext=True).where(F.try_parse_json("value").isNotNull())
                      .select(path)) if rest else set()
    for p in rest:
        if p not in documents:
            _log.warning("skipped %s: not readable as JSON", p)
    return [p for p in paths if p in lines], [p for p in rest if p in documents]


def read_metric_files(spark: SparkSession, folder: str, kinds: Sequence[str],
                      baseline_prefix: str | None = None,
                      schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Read every discovered metric kind into one frame with dataset columns.

    Each kind's files of one form are read in one scan. JSON files may hold a record a
    line or one (indented) document, an object or an array of them; a document that
    cannot be parsed is skipped with a warning. The dataset name comes from the file
    name, and ``is_baseline`` marks datasets whose name starts with ``baseline_prefix``.
    """
    files = discover_metric_files(spark, folder, kinds)
    _, fs, root = _jvm_fs(spark, folder)
    listed = list(fs.listStatus(root)) if files else []
    names = None if any(s.isDirectory() for s in listed) else {s.getPath().getName() for s in listed}
    out: dict[str, DataFrame] = {}
    for kind in sorted({f.kind for f in files}):
        frames = []
        csv = [f.path for f in files if f.kind == kind and f.fmt == "csv"]
        lines, documents = _json_forms(spark, [f.path for f in files if f.kind == kind and f.fmt == "json"],
                                       folder, f"_{kind}.json", names)
        for fmt, paths, options in (("csv", csv, CSV_OPTIONS | {"nullValue": _NULL_MARK, "emptyValue": ""}),
                                    ("json", lines, {"mode": "DROPMALFORMED"}),
                                    ("json", documents, {"multiLine": "true"})):
            if not paths:
                continue
            reader = spark.read.options(**options)
            if schemas and kind in schemas:
                reader = reader.schema(schemas[kind])
            df = _load(reader.format(fmt), folder, f"_{kind}.{fmt}", paths, names)
            pattern = rf"^(.*)_{re.escape(kind)}\.{fmt}$"
            df = df.withColumn("source_dataset",
                               F.regexp_extract(F.col("_metadata.file_name"), pattern, 1)) \
                .withColumn("file_format", F.lit(fmt))
            frames.append(df)
        if not frames:
            continue
        combined = frames[0]
        for f in frames[1:]:
            combined = combined.unionByName(f, allowMissingColumns=True)
        flag = F.col("source_dataset").startswith(baseline_prefix) if baseline_prefix \
            else F.lit(False)
        out[kind] = combined.withColumn("is_baseline", flag)
    return out
