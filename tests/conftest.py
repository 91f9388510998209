"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls and repeated keys when present).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tessera.session import RECOMMENDED_CONF


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    builder = (SparkSession.builder.master("local[*]").appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


def table_roots() -> list[str]:
    """Folders the oracle tests run over: the two small scales and the odd copy."""
    base = _data_dir()
    roots = [f"{base}/sf0.001", f"{base}/sf0.01"]
    odd = f"{base}/odd"
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.fixture(scope="session", params=table_roots(), ids=lambda p: os.path.basename(p))
def root(request) -> str:
    return request.param


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return f"{data_dir}/sf0.001"
