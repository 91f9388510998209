"""Integrate competing and differently shaped records of the same survey units.

* reshape between wide counts and entity-attribute-value rows;
* align attribute names and code types across layout versions;
* pick each source's current version of a unit, list cell-level differences
  between sources, and merge sources column by column by priority;
* list every unit's versions in load order with the columns each one changed;
* roll companion lots up to survey units;
* normalize grid designations and map raw values to a controlled vocabulary.

Choosing a version is an aggregation (``max_by`` over (loaded_at, record_id)),
so a unit with many versions is reduced map-side instead of being sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.functions.text import remove_ws, snake_case, strip_ws
from tessera.operators.pivot import long_to_wide, wide_to_long
from tessera.operators.order import global_rank
from tessera.plans.flatten import LITHIC_COLUMNS
from tessera.session import work_dir
from tessera.sources.tables import write_table

VERSION_COLUMNS = ("site", "subsite", "unit", "northing", "easting", "collection_year")

# Source priority when merging versions: lower rank wins.
SOURCE_RANK = {"lab_catalog": 1, "field_notes": 2, "companion_lots": 3}

# Attribute variables pivoted to columns, matched exactly.
ATTRIBUTE_COLUMNS = {"collectionYear": "collection_year", "zone": "zone", "period": "period",
                     "soilType": "soil_type", "slope": "slope"}


def lithics_long(spark: SparkSession, root: str) -> DataFrame:
    """Lithic counts as (ssn, variable, value) rows, zeros dropped, nulls kept."""
    lith = catalog.read_table(spark, root, "lithic_counts")
    return wide_to_long(lith, ["ssn"], list(LITHIC_COLUMNS))


def attributes_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per unit: the smallest code of each listed attribute variable."""
    attrs = catalog.read_table(spark, root, "unit_attributes") \
        .where((F.col("kind") == "attribute") & F.col("ssn").isNotNull())
    return long_to_wide(attrs, "ssn", "variable", "code", ATTRIBUTE_COLUMNS,
                        count_alias="n_rows")


def attributes_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows with snake_case variable names and 64-bit codes."""
    attrs = catalog.read_table(spark, root, "unit_attributes")
    return attrs.select("id", "ssn", "variable", snake_case("variable").alias("variable_std"),
                        F.col("code").cast("bigint").alias("code_std"))


def latest_versions(versions: DataFrame, keys: Sequence[str] = ("ssn", "source"),
                    order: Sequence[str] = ("loaded_at", "record_id")) -> DataFrame:
    """Each key's row with the greatest ``order`` (later loads, then larger ids win).

    Rows with a NULL key part are ignored. Exact repeats tie with themselves,
    so they never change the winner.
    """
    cols = [c for c in versions.columns if c not in keys]
    rows = versions
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("v")).select(*keys, "v.*")


def reconcile(a: DataFrame, b: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Cell-level differences between two versions of the same keys.

    A full outer join on the key puts both versions side by side; a key found
    on one side only compares against NULLs. One row per differing cell,
    compared null-safely, with both values as text.
    """
    left = a.select(key, *[F.col(c).alias(f"a_{c}") for c in columns])
    right = b.select(key, *[F.col(c).alias(f"b_{c}") for c in columns])
    both = left.join(right, key, "full_outer")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"a_{c}").cast("string").alias("a_value"),
                               F.col(f"b_{c}").cast("string").alias("b_value"),
                               (~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias("differs"))
                      for c in columns])
    return both.select(key, F.inline(cells)).where("differs").drop("differs")


def reconcile_versions(spark: SparkSession, root: str, a_source: str = "field_notes",
                       b_source: str = "lab_catalog") -> DataFrame:
    """Differences between the current field-notes and lab-catalog version of each unit."""
    versions = catalog.read_table(spark, root, "unit_versions")
    current = latest_versions(versions.where(F.col("source").isin(a_source, b_source)))
    a = current.where(F.col("source") == a_source)
    b = current.where(F.col("source") == b_source)
    return reconcile(a, b, "ssn", VERSION_COLUMNS)


HISTORY_COLUMNS = ("source", "lot_no", *VERSION_COLUMNS, "ceramic_total")


def version_history_of(versions: DataFrame, key: str = "ssn",
                       columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """Every version of every key in load order, with the columns it changed.

    Rows sharing a record_id are copies and count once; rows without a key
    belong to no unit and are left out. version numbers a key's versions from 1
    by (loaded_at, record_id). changed lists, in ``columns`` order, the columns
    whose value differs from the key's previous version (NULL equals NULL); it
    is NULL for a first version.

    A window per key would sort a key holding most versions in one task.
    Instead all versions get one global position in (key, loaded_at,
    record_id) order, from a range-partitioned sort that splits a large key
    across tasks, and each version is joined to the one at the position
    before it: an equi-join on unique positions.
    """
    kept = dict.fromkeys(["source", *columns])
    v = versions.where(F.col(key).isNotNull()).dropDuplicates(["record_id"]) \
        .select(key, "record_id", "loaded_at", *kept)
    ranked = global_rank(v, [F.col(key).asc(), F.col("loaded_at").asc_nulls_first(),
                             F.col("record_id").asc()], "__pos")
    before = ranked.select((F.col("__pos") + 1).alias("__pos"), F.col(key).alias("__prev_key"),
                           *[F.col(c).alias(f"__prev_{c}") for c in columns])
    first = ranked.groupBy(key).agg(F.min("__pos").alias("__first"))
    pairs = ranked.join(before, "__pos", "left").join(first, key)
    follows = F.coalesce(F.col("__prev_key") == F.col(key), F.lit(False))
    diffs = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in columns]),
        lambda name: name.isNotNull())
    changed = F.when(follows, diffs)
    return pairs.select(
        key, (F.col("__pos") - F.col("__first") + 1).cast("int").alias("version"),
        "record_id", "source", "loaded_at", changed.alias("changed"),
        F.when(follows, F.size(diffs)).alias("n_changed"))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each survey unit's versions in load order with the columns each changed."""
    return version_history_of(catalog.read_table(spark, root, "unit_versions"))


def merge_by_priority(versions: DataFrame, columns: Sequence[str], rank: Mapping[str, int],
                      multi_row_sources: Sequence[str] = ("companion_lots",)) -> DataFrame:
    """Per key and column, the value of the best-ranked source that has one.

    Single-version sources contribute their current version; a multi-row
    source (several lots per unit) contributes all its rows, latest first.
    ``<column>_from`` records the winning source.
    """
    single = versions.where(~F.col("source").isin(list(multi_row_sources)))
    multi = versions.where(F.col("source").isin(list(multi_row_sources)) &
                           F.col("ssn").isNotNull()).dropDuplicates(["record_id"])
    current = latest_versions(single)
    candidates = current.unionByName(multi.select(*current.columns))
    src_rank = F.coalesce(*[F.when(F.col("source") == s, F.lit(r)) for s, r in rank.items()],
                          F.lit(len(rank) + 1))
    order_base = [src_rank, -F.unix_micros(F.col("loaded_at").cast("timestamp")),
                  -F.col("record_id")]
    aggs = []
    for c in columns:
        order = F.when(F.col(c).isNotNull(), F.struct(*order_base))
        win = F.min_by(F.struct(F.col(c).alias("value"), F.col("source").alias("source")), order)
        aggs.append(win.alias(c))
    merged = candidates.groupBy("ssn").agg(*aggs)
    out = [F.col("ssn")]
    for c in columns:
        out += [F.col(f"{c}.value").alias(c), F.col(f"{c}.source").alias(f"{c}_from")]
    return merged.select(*out)


def merge_unit_versions(spark: SparkSession, root: str) -> DataFrame:
    """Site, unit and collection year per unit from the best-ranked source with a value."""
    versions = catalog.read_table(spark, root, "unit_versions")
    return merge_by_priority(versions, ["site", "unit", "collection_year"], SOURCE_RANK)


def align_grain(spark: SparkSession, root: str) -> DataFrame:
    """Companion lots rolled up to survey units, unmatched units and lots kept."""
    t = catalog.read_tables(spark, root, ["unit_versions", "survey_units"])
    lots = t["unit_versions"].where(F.col("source") == "companion_lots").distinct()
    per_unit = lots.groupBy("ssn").agg(
        F.count_distinct("lot_no").alias("lots"),
        F.sum("ceramic_total").alias("ceramic_total"), F.lit(True).alias("has_lots"))
    spine = t["survey_units"].select("ssn").distinct().withColumn("in_spine", F.lit(True))
    both = spine.join(per_unit, "ssn", "full_outer")
    return both.select("ssn", F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"),
                       F.col("ceramic_total").cast("bigint").alias("ceramic_total"),
                       F.coalesce("in_spine", F.lit(False)).alias("in_spine"))


# A grid designation: north/south letter, digits, east/west letter, digits.
DESIGNATION_PATTERN = r"^([NS])([0-9]+)([EW])([0-9]+)$"


def parse_designation(c) -> dict[str, Column]:
    """Clean a designation: white space removed, upper case, leading zeros dropped.

    Returns the canonical text and its parts, all NULL when the text is not a
    designation. Cleaning the canonical text again returns it unchanged.
    """
    text = F.upper(remove_ws(c))
    ok = text.rlike(DESIGNATION_PATTERN)
    n_idx = F.regexp_extract(text, DESIGNATION_PATTERN, 2).try_cast("int")
    e_idx = F.regexp_extract(text, DESIGNATION_PATTERN, 4).try_cast("int")
    valid = ok & n_idx.isNotNull() & e_idx.isNotNull()
    ns = F.regexp_extract(text, DESIGNATION_PATTERN, 1)
    ew = F.regexp_extract(text, DESIGNATION_PATTERN, 3)
    return {
        "unit_clean": F.when(valid, F.concat(ns, n_idx.cast("string"), ew,
                                              e_idx.cast("string"))),
        "ns": F.when(valid, ns), "n_index": F.when(valid, n_idx),
        "ew": F.when(valid, ew), "e_index": F.when(valid, e_idx),
    }


def clean_designations(spark: SparkSession, root: str) -> DataFrame:
    """Grid designations of the spine normalized and split into parts."""
    spine = catalog.read_table(spark, root, "survey_units")
    parts = parse_designation("unit")
    return spine.select("ssn", "unit", *[v.alias(k) for k, v in parts.items()])


SUBSITE_LETTERS = "ABCDEFGH"


def standard_subsite(c) -> Column:
    """Trimmed, upper-cased subsite when it is one letter A-H, else NULL."""
    text = F.upper(strip_ws(c))
    return F.when(text.rlike(f"^[{SUBSITE_LETTERS}]$"), text)


def decade_of_two_digit_year(c) -> Column:
    """'1960s' for two-digit years 60-99; NULL otherwise."""
    y = F.col(c) if isinstance(c, str) else c
    return F.when(y.between(60, 99), F.concat(F.lit("19"), F.floor(y / 10).cast("string"),
                                              F.lit("0s")))


def apply_vocabulary_of(spine: DataFrame, admin: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(standardized rows, vocabulary of raw subsite -> standard value)."""
    rows = spine.select("ssn", "subsite").join(admin.select("ssn", "collection_year"), "ssn",
                                               "left")
    std = standard_subsite("subsite")
    out = rows.select("ssn", "subsite", std.alias("subsite_std"),
                      (F.ascii(std) - F.lit(ord("A") - 1)).cast("int").alias("subsite_ordinal"),
                      "collection_year",
                      decade_of_two_digit_year("collection_year").alias("decade"))
    vocabulary = spine.select("subsite").distinct().select(
        "subsite", standard_subsite("subsite").alias("subsite_std"))
    return out, vocabulary


def apply_vocabulary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Subsites mapped to the controlled A-H vocabulary and years to decades.

    The vocabulary itself (every raw subsite with its standard value) is
    written beside the result.
    """
    t = catalog.read_tables(spark, root, ["survey_units", "unit_admin"])
    out, vocabulary = apply_vocabulary_of(t["survey_units"], t["unit_admin"])
    target = target or work_dir(spark, "vocabulary")
    write_table(vocabulary, f"{target}/subsite_vocabulary")
    return out


# Reference SQL (DuckDB), used by the tests.
LITHICS_LONG_SQL = " UNION ALL ".join(
    f"SELECT ssn, '{c}' AS variable, {c} AS value FROM lithic_counts "
    f"WHERE {c} IS NULL OR {c} <> 0" for c in LITHIC_COLUMNS)

ATTRIBUTES_WIDE_SQL = """
SELECT ssn,
  min(code) FILTER (WHERE variable = 'collectionYear') AS collection_year,
  min(code) FILTER (WHERE variable = 'zone') AS zone,
  min(code) FILTER (WHERE variable = 'period') AS period,
  min(code) FILTER (WHERE variable = 'soilType') AS soil_type,
  min(code) FILTER (WHERE variable = 'slope') AS slope,
  count(*) AS n_rows
FROM unit_attributes WHERE kind = 'attribute' AND ssn IS NOT NULL GROUP BY ssn
"""

CROSSWALK_SQL = """
SELECT id, ssn, variable,
  lower(regexp_replace(trim(variable), '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS variable_std,
  CAST(code AS BIGINT) AS code_std
FROM unit_attributes
"""

_LATEST = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ssn, source ORDER BY loaded_at DESC, record_id DESC)
    AS rn
  FROM unit_versions WHERE ssn IS NOT NULL) WHERE rn = 1
"""

RECONCILE_SQL = f"""
WITH cur AS ({_LATEST}),
a AS (SELECT * FROM cur WHERE source = 'field_notes'),
b AS (SELECT * FROM cur WHERE source = 'lab_catalog'),
j AS (SELECT coalesce(a.ssn, b.ssn) AS ssn,
        a.site AS a_site, b.site AS b_site, a.subsite AS a_subsite, b.subsite AS b_subsite,
        a.unit AS a_unit, b.unit AS b_unit, a.northing AS a_northing, b.northing AS b_northing,
        a.easting AS a_easting, b.easting AS b_easting,
        a.collection_year AS a_collection_year, b.collection_year AS b_collection_year
      FROM a FULL OUTER JOIN b ON a.ssn = b.ssn)
""" + " UNION ALL ".join(
    f"SELECT ssn, '{c}' AS column_name, CAST(a_{c} AS VARCHAR) AS a_value, "
    f"CAST(b_{c} AS VARCHAR) AS b_value FROM j WHERE a_{c} IS DISTINCT FROM b_{c}"
    for c in VERSION_COLUMNS)

MERGE_SQL = f"""
WITH cur AS ({_LATEST}),
cand AS (
  SELECT ssn, source, loaded_at, record_id, site, unit, collection_year FROM cur
  WHERE source <> 'companion_lots'
  UNION ALL
  SELECT DISTINCT ssn, source, loaded_at, record_id, site, unit, collection_year
  FROM unit_versions WHERE source = 'companion_lots' AND ssn IS NOT NULL),
r AS (SELECT *, CASE source WHEN 'lab_catalog' THEN 1 WHEN 'field_notes' THEN 2
                 WHEN 'companion_lots' THEN 3 ELSE 4 END AS rk FROM cand),
s AS (SELECT ssn,
  arg_min(site, (rk, -epoch_us(loaded_at), -record_id)) FILTER (WHERE site IS NOT NULL) AS site,
  arg_min(source, (rk, -epoch_us(loaded_at), -record_id)) FILTER (WHERE site IS NOT NULL)
    AS site_from,
  arg_min(unit, (rk, -epoch_us(loaded_at), -record_id)) FILTER (WHERE unit IS NOT NULL) AS unit,
  arg_min(source, (rk, -epoch_us(loaded_at), -record_id)) FILTER (WHERE unit IS NOT NULL)
    AS unit_from,
  arg_min(collection_year, (rk, -epoch_us(loaded_at), -record_id))
    FILTER (WHERE collection_year IS NOT NULL) AS collection_year,
  arg_min(source, (rk, -epoch_us(loaded_at), -record_id))
    FILTER (WHERE collection_year IS NOT NULL) AS collection_year_from
  FROM r GROUP BY ssn)
SELECT * FROM s
"""

ALIGN_GRAIN_SQL = """
WITH lots AS (SELECT DISTINCT * FROM unit_versions WHERE source = 'companion_lots'),
per AS (SELECT ssn, count(DISTINCT lot_no) AS lots, sum(ceramic_total) AS ceramic_total
        FROM lots GROUP BY ssn),
sp AS (SELECT DISTINCT ssn FROM survey_units)
SELECT coalesce(sp.ssn, per.ssn) AS ssn, CAST(coalesce(per.lots, 0) AS BIGINT) AS lots,
  CAST(per.ceramic_total AS BIGINT) AS ceramic_total, sp.ssn IS NOT NULL AS in_spine
FROM sp FULL OUTER JOIN per ON sp.ssn = per.ssn
"""

DESIGNATIONS_SQL = """
WITH c AS (SELECT ssn, unit, upper(regexp_replace(unit, '[\\s\\x{00A0}]', '', 'g')) AS t FROM survey_units),
p AS (SELECT ssn, unit, regexp_matches(t, '^[NS][0-9]+[EW][0-9]+$') AS ok,
        regexp_extract(t, '^([NS])([0-9]+)([EW])([0-9]+)$', 1) AS ns,
        TRY_CAST(regexp_extract(t, '^([NS])([0-9]+)([EW])([0-9]+)$', 2) AS INTEGER) AS n_index,
        regexp_extract(t, '^([NS])([0-9]+)([EW])([0-9]+)$', 3) AS ew,
        TRY_CAST(regexp_extract(t, '^([NS])([0-9]+)([EW])([0-9]+)$', 4) AS INTEGER) AS e_index
      FROM c)
SELECT ssn, unit,
  CASE WHEN ok THEN ns || CAST(n_index AS VARCHAR) || ew || CAST(e_index AS VARCHAR) END
    AS unit_clean,
  CASE WHEN ok THEN ns END AS ns, CASE WHEN ok THEN n_index END AS n_index,
  CASE WHEN ok THEN ew END AS ew, CASE WHEN ok THEN e_index END AS e_index
FROM p
"""

VOCABULARY_SQL = """
SELECT u.ssn, u.subsite,
  CASE WHEN regexp_matches(upper(trim(u.subsite)), '^[A-H]$') THEN upper(trim(u.subsite)) END
    AS subsite_std,
  CASE WHEN regexp_matches(upper(trim(u.subsite)), '^[A-H]$')
       THEN ascii(upper(trim(u.subsite))) - 64 END::INTEGER AS subsite_ordinal,
  a.collection_year,
  CASE WHEN a.collection_year BETWEEN 60 AND 99
       THEN '19' || CAST(a.collection_year // 10 AS VARCHAR) || '0s' END AS decade
FROM survey_units u LEFT JOIN unit_admin a ON u.ssn = a.ssn
"""
