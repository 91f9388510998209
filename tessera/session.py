"""Session settings and the shared work folder.

Jobs that must write (wide tables, metric files, quarantines, state tables) put
their output under the folder the cluster names in ``spark.checkpoint.dir``. It is
read from the session; only when it is unset (a laptop or a test) do we create
one, and record it on the session so every later job shares it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a Spark user sets for these jobs: adaptive execution so shuffle
# partitions coalesce and skewed join partitions split at run time, and the
# version 1 file committer so a failed job never leaves half-moved output.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a local one only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not current:
        current = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's output under the shared checkpoint folder.

    With ``fresh`` every call gets its own sub-folder, so concurrent or repeated
    runs never overwrite each other and nothing has to be deleted.
    """
    base = checkpoint_dir(spark).rstrip("/")
    leaf = f"{name}/{uuid.uuid4().hex}" if fresh else name
    path = f"{base}/tessera/{leaf}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
