"""The survey dataset: its tables, declared schemas, keys and foreign keys.

Parquet carries no keys, so they are declared here and checked against the data
by the profiling jobs. Tables are read from a folder holding one
``<table>.parquet`` file or directory per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SURVEY_DATASET = "survey"

# The twelve tables of the survey dataset, in profiling order.
SURVEY_TABLES = (
    "survey_units", "unit_admin", "lithic_counts", "unit_personnel", "code_lookups",
    "artifact_facts", "unit_attributes", "unit_versions", "arch_polygons",
    "control_points", "query_runs", "table_stats",
)

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# Declared column names and types of every survey table.
SURVEY_SCHEMAS: dict[str, T.StructType] = {
    "survey_units": T.StructType([
        T.StructField("ssn", T.LongType()), T.StructField("site", T.StringType()),
        T.StructField("subsite", T.StringType()), T.StructField("unit", T.StringType()),
        T.StructField("northing", T.IntegerType()), T.StructField("easting", T.IntegerType()),
    ]),
    "unit_admin": T.StructType([
        T.StructField("ssn", T.LongType()),
        T.StructField("collection_year", T.IntegerType()),
        T.StructField("collection_quarter", T.IntegerType()),
        T.StructField("analysis_year", T.IntegerType()),
        T.StructField("analysis_quarter", T.IntegerType()),
        T.StructField("zone_code", T.IntegerType()), T.StructField("period_code", T.IntegerType()),
    ]),
    "lithic_counts": T.StructType([
        T.StructField("ssn", T.LongType()),
        *[T.StructField(c, T.IntegerType()) for c in (
            "flakes", "blades", "cores", "bifaces", "scrapers", "lithic_total", "obsidian_total")],
    ]),
    "unit_personnel": T.StructType([
        T.StructField("ssn", T.LongType()), T.StructField("personnel_code", T.IntegerType()),
    ]),
    "code_lookups": T.StructType([
        T.StructField("lookup", T.StringType()), T.StructField("code", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]),
    "artifact_facts": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ssn", T.LongType()),
        T.StructField("art_code1", T.IntegerType()), T.StructField("art_code2", T.IntegerType()),
        T.StructField("art_code3", T.IntegerType()), T.StructField("item_count", T.IntegerType()),
        T.StructField("where_text", T.StringType()),
    ]),
    "unit_attributes": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ssn", T.LongType()),
        T.StructField("kind", T.StringType()), T.StructField("variable", T.StringType()),
        T.StructField("code", T.IntegerType()), T.StructField("where_text", T.StringType()),
    ]),
    "unit_versions": T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("source", T.StringType()),
        T.StructField("ssn", T.LongType()), T.StructField("lot_no", T.IntegerType()),
        T.StructField("site", T.StringType()), T.StructField("subsite", T.StringType()),
        T.StructField("unit", T.StringType()), T.StructField("northing", T.IntegerType()),
        T.StructField("easting", T.IntegerType()), T.StructField("collection_year", T.IntegerType()),
        T.StructField("ceramic_total", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "arch_polygons": T.StructType([
        T.StructField("poly_id", T.LongType()), T.StructField("poly_class", T.StringType()),
        T.StructField("layer", T.StringType()), T.StructField("ring", T.ArrayType(_POINT)),
        T.StructField("recorded_area", T.DoubleType()),
    ]),
    "control_points": T.StructType([
        T.StructField("point_id", T.LongType()), T.StructField("sheet", T.StringType()),
        T.StructField("map_x", T.DoubleType()), T.StructField("map_y", T.DoubleType()),
        T.StructField("ground_x", T.DoubleType()), T.StructField("ground_y", T.DoubleType()),
    ]),
    "query_runs": T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("dataset", T.StringType()),
        T.StructField("query_name", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("latency_ms", T.StringType()),
        T.StructField("records_returned", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("executed_sql", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
    ]),
    "table_stats": T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()), T.StructField("row_count", T.LongType()),
        T.StructField("row_estimate", T.LongType()), T.StructField("column_count", T.IntegerType()),
        T.StructField("index_count", T.IntegerType()), T.StructField("total_size", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
    ]),
}


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column} -> {self.parent}.{self.parent_column}"


# Every unit-level table points at the spine through ssn.
SURVEY_FOREIGN_KEYS = tuple(
    ForeignKey(child, "ssn", "survey_units", "ssn")
    for child in ("unit_admin", "lithic_counts", "unit_personnel", "artifact_facts",
                  "unit_attributes", "unit_versions")
)

# Declared primary keys; tables not listed have none.
SURVEY_PRIMARY_KEYS = {
    "survey_units": "ssn", "artifact_facts": "id", "unit_attributes": "id",
    "unit_versions": "record_id", "arch_polygons": "poly_id", "control_points": "point_id",
    "query_runs": "run_id",
}

# Columns holding codes of a lookup in code_lookups.
SURVEY_CODED_COLUMNS = {
    "unit_admin": ("collection_quarter", "analysis_quarter", "zone_code", "period_code"),
    "unit_personnel": ("personnel_code",),
    "artifact_facts": ("art_code1", "art_code2", "art_code3"),
    "unit_attributes": ("code",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables.

    A survey table is read with its declared schema, so planning needs no file
    footer and every job sees the same types; profiling reads files as stored.
    """
    reader = spark.read
    if name in SURVEY_SCHEMAS:
        reader = reader.schema(SURVEY_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=SURVEY_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
