"""Descriptive jobs over the survey tables: frequencies, statistics, selections.

These answer the everyday questions asked of a survey once it is loaded: how
often each artifact code occurs, what the item counts look like, how polygon
classes divide their layers, which units have rows where, and the simple
filters and projections used when preparing extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators.aggregate import (equal_width_histogram, group_stats,
                                         most_common_values, share_of_total)
from tessera.operators.joins import child_counts
from tessera.operators.order import global_rank
from tessera.operators.project import filter_conjunction, presence_flags, project_rename


def artifact_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each non-null primary artifact code, most frequent first."""
    facts = catalog.read_table(spark, root, "artifact_facts")
    counts = facts.where(F.col("art_code1").isNotNull()).groupBy(
        F.col("art_code1").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, [F.col("n").desc(), F.col("value").asc()])


def item_count_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean (1 decimal), minimum and maximum item count per primary artifact code."""
    facts = catalog.read_table(spark, root, "artifact_facts")
    return group_stats(facts, [F.col("art_code1").alias("value")], "item_count").select(
        "value", F.col("mean").alias("mean_count"), F.col("min").alias("min_count"),
        F.col("max").alias("max_count"))


def item_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of artifact item counts."""
    return equal_width_histogram(catalog.read_table(spark, root, "artifact_facts"),
                                 "item_count", 10)


def polygon_class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Polygons per class as a percentage of their layer."""
    polys = catalog.read_table(spark, root, "arch_polygons")
    return share_of_total(polys, ["layer"], ["poly_class"]).select(
        "layer", "poly_class", "n", "pct")


def unit_child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per survey unit in the fact, attribute and personnel tables."""
    t = catalog.read_tables(spark, root, ["survey_units", "artifact_facts", "unit_attributes",
                                          "unit_personnel"])
    out = child_counts(t["survey_units"].select("ssn"), "ssn", {
        "artifact_rows": t["artifact_facts"], "attribute_rows": t["unit_attributes"],
        "personnel_rows": t["unit_personnel"]})
    return out.select("ssn", "artifact_rows", "attribute_rows", "personnel_rows",
                      F.lit(catalog.SURVEY_DATASET).alias("dataset"))


def unit_presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """For every survey unit: does it have admin, lithic and personnel rows?"""
    t = catalog.read_tables(spark, root, ["survey_units", "unit_admin", "lithic_counts",
                                          "unit_personnel"])
    return presence_flags(t["survey_units"].select("ssn"), "ssn", {
        "has_admin": t["unit_admin"], "has_lithics": t["lithic_counts"],
        "has_personnel": t["unit_personnel"]})


def spine_common_values(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent site, subsite and unit values of the spine."""
    return most_common_values(catalog.read_table(spark, root, "survey_units"),
                              ["site", "subsite", "unit"], 5)


def northern_units_of_subsite(spark: SparkSession, root: str, subsite: str = "A",
                              min_northing: int = 1500) -> DataFrame:
    """Survey units of one subsite north of a line, with an easting recorded."""
    spine = catalog.read_table(spark, root, "survey_units")
    return filter_conjunction(spine, F.col("subsite") == subsite,
                              F.col("northing") > min_northing, F.col("easting").isNotNull())


def units_with_versions(spark: SparkSession, root: str) -> DataFrame:
    """Spine units joined to their competing versions, columns renamed by origin."""
    u = catalog.read_table(spark, root, "survey_units").alias("u")
    v = catalog.read_table(spark, root, "unit_versions").alias("v")
    joined = u.join(v, F.col("u.ssn") == F.col("v.ssn"))
    return project_rename(joined, [("u.ssn", "ssn"), ("u.site", "loc_site"),
                                   ("u.unit", "loc_unit"), ("v.site", "ver_site"),
                                   ("v.unit", "ver_unit"), ("v.source", "ver_source"),
                                   ("v.record_id", "ver_record_id")])


def union_tagged(frames: dict[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Append frames by column name, tagging rows with their origin; duplicates kept."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(tag), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def spine_and_versions(spark: SparkSession, root: str) -> DataFrame:
    """The spine and the unit versions appended by name, each row tagged by origin."""
    t = catalog.read_tables(spark, root, ["survey_units", "unit_versions"])
    out = union_tagged(t)
    return out.select("origin", "ssn", "site", "subsite", "unit", "northing", "easting",
                      "record_id", "source", "lot_no", "collection_year", "ceramic_total",
                      "loaded_at")


# Reference SQL (DuckDB), used by the tests.
CODE_COUNTS_SQL = """
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS BIGINT) AS rank
FROM (SELECT art_code1 AS value, count(*) AS n FROM artifact_facts
      WHERE art_code1 IS NOT NULL GROUP BY 1)
"""

ITEM_STATS_SQL = """
SELECT art_code1 AS value, round(avg(item_count::DECIMAL(18,0)), 1)::DOUBLE AS mean_count,
  min(item_count) AS min_count, max(item_count) AS max_count
FROM artifact_facts GROUP BY art_code1
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT item_count::DOUBLE AS v FROM artifact_facts WHERE item_count IS NOT NULL),
b AS (SELECT min(v) AS lo0, max(v) AS hi0, (max(v) - min(v)) / 10 AS w FROM v),
bins AS (SELECT i AS bin, lo0 + (i - 1) * w AS lo, lo0 + i * w AS hi, w FROM b, range(1, 11) r(i))
SELECT CAST(bins.bin AS INTEGER) AS bin, bins.lo, bins.hi,
  CAST((SELECT count(*) FROM v WHERE CASE WHEN bins.w = 0 THEN bins.bin = 1
        ELSE (v.v >= bins.lo AND v.v < bins.hi) OR (bins.bin = 10 AND v.v >= bins.lo) END)
       AS BIGINT) AS n
FROM bins
"""

CLASS_SHARES_SQL = """
SELECT layer, poly_class, count(*) AS n,
  round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY layer), 2) AS pct
FROM arch_polygons GROUP BY layer, poly_class
"""

CHILD_COUNTS_SQL = """
SELECT u.ssn,
  (SELECT count(*) FROM artifact_facts a WHERE a.ssn = u.ssn) AS artifact_rows,
  (SELECT count(*) FROM unit_attributes t WHERE t.ssn = u.ssn) AS attribute_rows,
  (SELECT count(*) FROM unit_personnel p WHERE p.ssn = u.ssn) AS personnel_rows,
  'survey' AS dataset
FROM survey_units u
"""

PRESENCE_FLAGS_SQL = """
SELECT u.ssn,
  EXISTS (SELECT 1 FROM unit_admin a WHERE a.ssn = u.ssn) AS has_admin,
  EXISTS (SELECT 1 FROM lithic_counts l WHERE l.ssn = u.ssn) AS has_lithics,
  EXISTS (SELECT 1 FROM unit_personnel p WHERE p.ssn = u.ssn) AS has_personnel
FROM survey_units u
"""

COMMON_VALUES_SQL = """
WITH p AS (
  SELECT 'site' AS column_name, site AS value FROM survey_units
  UNION ALL SELECT 'subsite', subsite FROM survey_units
  UNION ALL SELECT 'unit', unit FROM survey_units),
c AS (SELECT column_name, value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS position
      FROM c)
SELECT column_name, CAST(position AS INTEGER) AS position, value, n,
  n / (SELECT count(*) FROM survey_units)::DOUBLE AS frequency
FROM r WHERE position <= 5
"""

NORTHERN_UNITS_SQL = """
SELECT * FROM survey_units WHERE subsite = 'A' AND northing > 1500 AND easting IS NOT NULL
"""

UNITS_WITH_VERSIONS_SQL = """
SELECT u.ssn, u.site AS loc_site, u.unit AS loc_unit, v.site AS ver_site, v.unit AS ver_unit,
  v.source AS ver_source, v.record_id AS ver_record_id
FROM survey_units u JOIN unit_versions v ON u.ssn = v.ssn
"""

SPINE_AND_VERSIONS_SQL = """
SELECT 'survey_units' AS origin, ssn, site, subsite, unit, northing, easting,
  NULL::BIGINT AS record_id, NULL::VARCHAR AS source, NULL::INTEGER AS lot_no,
  NULL::INTEGER AS collection_year, NULL::INTEGER AS ceramic_total, NULL::TIMESTAMP AS loaded_at
FROM survey_units
UNION ALL
SELECT 'unit_versions', ssn, site, subsite, unit, northing, easting, record_id, source, lot_no,
  collection_year, ceramic_total, loaded_at
FROM unit_versions
"""
