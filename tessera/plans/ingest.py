"""Getting survey tables in and metrics out.

* load the raw tables into a target with their declared schemas, verified and
  resumable (a rerun skips what is already loaded);
* expose a table under a named schema and run a parameterized extraction;
* save per-dataset metric files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera import catalog
from tessera.session import work_dir
from tessera.sources.metrics import write_metrics
from tessera.sources.tables import extract_query, load_tables, register_in_schema


def load_survey_tables(spark: SparkSession, root: str, target: str | None = None,
                       force: bool = False,
                       tables: Sequence[str] = catalog.SURVEY_TABLES) -> DataFrame:
    """Load the survey tables from ``root`` into ``target`` and report each action."""
    sources = {t: (catalog.table_path(root, t), catalog.SURVEY_SCHEMAS[t]) for t in tables}
    if target is None:
        # One stable target per source folder, so a rerun finds its earlier load.
        digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]
        target = work_dir(spark, f"loaded/{digest}", fresh=False)
    return load_tables(spark, sources, target, force=force)


def extract_northern_units(spark: SparkSession, root: str, schema: str = "legacy_survey",
                           min_northing: int = 1500) -> DataFrame:
    """Register the spine under ``schema`` and extract units north of a line.

    The schema name is bound as an identifier, never spliced into the SQL
    text; a name the catalog cannot hold (spaces, dots, quotes) fails cleanly.
    """
    path = catalog.table_path(root, "survey_units")
    # A name of its own for each source, so no other table of the schema is touched.
    table = f"survey_units_{hashlib.sha1(path.encode('utf-8')).hexdigest()[:12]}"
    register_in_schema(spark, schema, table, path, work_dir(spark, "schemas"))
    return extract_query(spark, schema, min_northing, table)


def write_table_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save the table statistics as one '<dataset>_table_metrics.csv' per dataset."""
    folder = folder or work_dir(spark, "metric_files")
    return write_metrics(catalog.read_table(spark, root, "table_stats"), "table_metrics", folder)


# Reference SQL (DuckDB), used by the tests.
NORTHERN_UNITS_SQL = "SELECT ssn, site, unit FROM survey_units WHERE northing > 1500"

TABLE_METRICS_FILES_SQL = """
SELECT dataset, dataset || '_table_metrics.csv' AS file_name, count(*) AS rows
FROM table_stats GROUP BY dataset
"""
