"""Keep a current-state table of survey units as new versions arrive.

State is two tables: ``current`` (one row per unit: its latest version) and
``seen`` (every distinct (ssn, record_id) applied so far, for the version
count). Merging a batch is a join-semilattice step: the winner per unit is the
maximum of (loaded_at, record_id) and ``seen`` is a set union, so applying
batches in any split and any order, or applying one twice, gives the same
state. Late rows (older loaded_at) and repeated rows therefore never win.

Each merge writes a new generation folder next to the previous ones and never
modifies an existing generation; a generation counts only once both of its
tables are committed. A run stopped midway leaves at most an uncommitted
generation, which is ignored; restarting re-applies the batch, which is
harmless. :func:`run_upsert_stream` drives the merges from a folder of arriving
Parquet files with Structured Streaming; its checkpoint records which files
have been processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera import catalog
from tessera.catalog import SURVEY_SCHEMAS
from tessera.session import work_dir
from tessera.sources.tables import is_committed, write_table

UNIT_SOURCES = ("field_notes", "lab_catalog")
STATE_COLUMNS = ("ssn", "record_id", "source", "site", "subsite", "unit", "northing", "easting",
                 "collection_year", "loaded_at")


def _eligible(batch: DataFrame, sources: Sequence[str]) -> DataFrame:
    return batch.where(F.col("source").isin(list(sources)) & F.col("ssn").isNotNull()) \
        .select(*STATE_COLUMNS)


def merge_state(current: DataFrame | None, seen: DataFrame | None, batch: DataFrame,
                sources: Sequence[str] = UNIT_SOURCES) -> tuple[DataFrame, DataFrame]:
    """(new current, new seen) after applying ``batch`` to the state."""
    rows = _eligible(batch, sources)
    candidates = rows if current is None else current.select(*STATE_COLUMNS).unionByName(rows)
    best = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "ssn"]),
                    F.struct("loaded_at", "record_id"))
    new_current = candidates.groupBy("ssn").agg(best.alias("v")).select("ssn", "v.*")
    ids = rows.select("ssn", "record_id")
    new_seen = (ids if seen is None else seen.unionByName(ids)).distinct()
    return new_current, new_seen


def current_table(current: DataFrame, seen: DataFrame) -> DataFrame:
    """The current-state table with the number of distinct versions per unit."""
    versions = seen.groupBy("ssn").agg(F.count(F.lit(1)).alias("versions"))
    return current.join(versions, "ssn").select(*STATE_COLUMNS, "versions")


def _generation_path(state_dir: str, gen: int) -> str:
    return f"{state_dir.rstrip('/')}/generation={gen:08d}"


def latest_generation(spark: SparkSession, state_dir: str) -> int | None:
    """Number of the newest generation whose tables are both committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    gens = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("generation="):
            gen = int(name.split("=", 1)[1])
            path = _generation_path(state_dir, gen)
            if is_committed(spark, f"{path}/current") and is_committed(spark, f"{path}/seen"):
                gens.append(gen)
    return max(gens) if gens else None


def read_state(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    gen = latest_generation(spark, state_dir)
    if gen is None:
        return None, None
    path = _generation_path(state_dir, gen)
    return spark.read.parquet(f"{path}/current"), spark.read.parquet(f"{path}/seen")


def upsert_batch(spark: SparkSession, state_dir: str, batch: DataFrame,
                 sources: Sequence[str] = UNIT_SOURCES) -> int:
    """Merge ``batch`` into the state under ``state_dir``; returns the new generation.

    The new generation is written beside the old one (never over it), current
    first and seen second, each replaced whole; until both are committed the
    previous generation stays the visible state.
    """
    gen = latest_generation(spark, state_dir)
    current, seen = read_state(spark, state_dir)
    new_current, new_seen = merge_state(current, seen, batch, sources)
    nxt = 0 if gen is None else gen + 1
    path = _generation_path(state_dir, nxt)
    write_table(new_current, f"{path}/current")
    write_table(new_seen, f"{path}/seen")
    return nxt


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The committed current-state table (with version counts)."""
    current, seen = read_state(spark, state_dir)
    if current is None:
        empty = spark.createDataFrame([], SURVEY_SCHEMAS["unit_versions"])
        current, seen = merge_state(None, None, empty)
    return current_table(current, seen)


def run_upsert_stream(spark: SparkSession, incoming_dir: str, state_dir: str,
                      checkpoint: str, schema: T.StructType = SURVEY_SCHEMAS["unit_versions"],
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply every file arriving in ``incoming_dir`` to the state, batch by batch.

    Runs with an available-now trigger: processes what has arrived, then
    stops. The checkpoint makes a restarted stream continue with the files it
    has not yet committed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(incoming_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, state_dir, batch)

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def upsert_unit_versions(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Apply the unit versions table as one batch to a state table and return it."""
    state_dir = state_dir or work_dir(spark, "unit_state")
    upsert_batch(spark, state_dir, catalog.read_table(spark, root, "unit_versions"))
    return current_state(spark, state_dir)

