"""The same three questions asked of each survey layout.

* 1.1 -- a full-scan row count per table;
* 2.1 -- units with obsidian, joined across tables and ranked;
* 3.1 -- one total for one unit and one collection year.

Layouts: the normalized tables (spine + satellites), vertical partitions (the
spine plus one satellite), entity-attribute-value facts with a dictionary, and
the wide table. Filters sit directly on the scans so Parquet pushdown prunes
row groups; totals are pre-aggregated per unit before joining, so a unit with
many rows never multiplies rows through the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators.aggregate import row_counts
from tessera.operators.joins import bounded_broadcast
from tessera.operators.order import global_rank
from tessera.plans.flatten import SURVEY_WIDE, build_wide, flatten
from tessera.sources.tables import stored_bytes

COUNTED_TABLES = ("survey_units", "unit_admin", "lithic_counts", "unit_personnel",
                  "code_lookups", "artifact_facts", "unit_attributes", "unit_versions")


def count_rows(spark: SparkSession, root: str, tables=COUNTED_TABLES) -> DataFrame:
    """Query 1.1: one (table_name, rows) per table, every row counted."""
    return row_counts({t: catalog.read_table(spark, root, t) for t in tables})


def _wide_numeric(spark: SparkSession, root: str) -> DataFrame:
    names = ["survey_units", "unit_admin", "lithic_counts", "unit_personnel"]
    return flatten(catalog.read_tables(spark, root, names), SURVEY_WIDE)


def obsidian_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Normalized-layout rows of query 2.1: spine x admin x lithics, obsidian > 0."""
    t = catalog.read_tables(spark, root, ["survey_units", "unit_admin", "lithic_counts"])
    lith = t["lithic_counts"].where(F.col("obsidian_total") > 0).select("ssn", "obsidian_total")
    admin = t["unit_admin"].select("ssn")
    spine = t["survey_units"].select("ssn", "site", "subsite", "unit")
    return spine.join(admin, "ssn").join(lith, "ssn")


def obsidian_vertical(spark: SparkSession, root: str) -> DataFrame:
    """Vertical-layout rows of query 2.1: spine left-joined to lithics, non-null obsidian."""
    t = catalog.read_tables(spark, root, ["survey_units", "lithic_counts"])
    lith = t["lithic_counts"].where(F.col("obsidian_total").isNotNull()) \
        .select("ssn", "obsidian_total")
    spine = t["survey_units"].select("ssn", "site", "subsite", "unit")
    # A left join followed by a non-null filter on the right side is an inner join.
    return spine.join(lith, "ssn", "left").where(F.col("obsidian_total").isNotNull())


def join_inner_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Query 2.1, normalized layout: positive obsidian totals ranked descending."""
    rows = obsidian_normalized(spark, root).select("ssn", "site", "subsite", "obsidian_total")
    return global_rank(rows, [F.col("obsidian_total").desc(), F.col("ssn").asc()])


def join_vertical_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Query 2.1, vertical layout: non-null obsidian totals (zeros and -1 kept) ranked."""
    rows = obsidian_vertical(spark, root).select("ssn", "unit", "subsite", "obsidian_total")
    return global_rank(rows, [F.col("obsidian_total").desc(), F.col("ssn").asc()])


def _lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    lk = catalog.read_table(spark, root, "code_lookups")
    return lk.where(F.col("lookup") == name).select("code", "description")


def join_eav_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Query 2.1, EAV layout: one row per fact whose art_code2 decodes to 'Obsidian'."""
    spine = catalog.read_table(spark, root, "survey_units").select("ssn", "site", "unit")
    facts = catalog.read_table(spark, root, "artifact_facts") \
        .where(F.col("item_count") > 0).select("id", "ssn", "art_code2", "item_count")
    obsidian = bounded_broadcast(
        _lookup(spark, root, "artifact").where(F.col("description") == "Obsidian")
        .select(F.col("code").alias("art_code2")))
    rows = facts.join(obsidian, "art_code2").join(spine, "ssn") \
        .select("id", "site", "unit", "item_count")
    return global_rank(rows, [F.col("item_count").desc(), F.col("id").asc()])


def join_eav_multi_role(spark: SparkSession, root: str, unit: str = "N1W4",
                        year_label: str = "1964") -> DataFrame:
    """Query 3.1, EAV layout: obsidian lithic items of one unit in one collection year.

    The artifact dictionary plays two roles (primary code 'Lithic', secondary
    code 'Obsidian') and the attribute dictionary turns year codes into labels.
    Every (fact, attribute row) pair of a unit counts, so the total is the sum
    over units of (fact items) x (qualifying attribute rows) x (spine rows):
    the pairs are never materialized.
    """
    artifact = _lookup(spark, root, "artifact")
    lithic = bounded_broadcast(artifact.where(F.col("description") == "Lithic")
                               .select(F.col("code").alias("art_code1")))
    obsidian = bounded_broadcast(artifact.where(F.col("description") == "Obsidian")
                                 .select(F.col("code").alias("art_code2")))
    years = bounded_broadcast(_lookup(spark, root, "attribute")
                              .where(F.col("description") == year_label).select("code"))
    spine = catalog.read_table(spark, root, "survey_units").where(F.col("unit") == unit) \
        .groupBy("ssn").agg(F.count(F.lit(1)).alias("n_spine"))
    facts = catalog.read_table(spark, root, "artifact_facts") \
        .join(lithic, "art_code1").join(obsidian, "art_code2") \
        .groupBy("ssn").agg(F.sum("item_count").alias("items"))
    attrs = catalog.read_table(spark, root, "unit_attributes") \
        .where((F.col("kind") == "attribute") & (F.col("variable") == "collectionYear")) \
        .join(years, "code").groupBy("ssn").agg(F.count(F.lit(1)).alias("n_attr"))
    per_unit = spine.join(facts, "ssn").join(attrs, "ssn")
    return per_unit.agg(
        F.sum(F.col("items") * F.col("n_attr") * F.col("n_spine")).cast("bigint").alias("total"))


def filtered_sum(spark: SparkSession, root: str, unit: str = "N1W4", year: int = 64) -> DataFrame:
    """Query 3.1, normalized layout: blades of one unit collected in one two-digit year.

    Repeated satellite rows count again (each admin row pairs with each lithic
    row); both satellites are reduced to one row per unit before the join.
    """
    t = catalog.read_tables(spark, root, ["survey_units", "unit_admin", "lithic_counts"])
    spine = t["survey_units"].where(F.col("unit") == unit) \
        .groupBy("ssn").agg(F.count(F.lit(1)).alias("n_spine"))
    admin = t["unit_admin"].where(F.col("collection_year") == year) \
        .groupBy("ssn").agg(F.count(F.lit(1)).alias("n_admin"))
    lith = t["lithic_counts"].groupBy("ssn").agg(F.sum("blades").alias("blades"))
    per_unit = spine.join(admin, "ssn").join(lith, "ssn")
    return per_unit.agg(
        F.sum(F.col("blades") * F.col("n_admin") * F.col("n_spine")).cast("bigint")
        .alias("total_blades"))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Query 2.1 on the wide table: positive obsidian, fully sorted and ranked."""
    wide = _wide_numeric(spark, root).where(F.col("obsidian_total") > 0) \
        .select("ssn", "site", "subsite", "obsidian_total")
    order = [F.col("obsidian_total").desc(), F.col("site").asc_nulls_last(), F.col("ssn").asc()]
    return global_rank(wide, order)


def multiset_differences(answers: Mapping[str, DataFrame], baseline: str, keys: list[str],
                         label: str = "layout") -> DataFrame:
    """One row (label, rows, missing, extra) per answer, compared as multisets of ``keys`` rows.

    missing counts the baseline's rows absent from the answer, with multiplicity;
    extra the reverse. All answers are tagged and unioned, then counted per
    distinct row with one count per answer: a single shuffle whose partial
    aggregation collapses a row repeated a million times into one count per
    task. NULLs in ``keys`` compare equal, as grouping treats them.
    """
    names = list(answers)
    tagged = None
    for i, name in enumerate(names):
        t = answers[name].select(*keys, F.lit(i).alias("__answer"))
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.groupBy(*keys).agg(*[
        F.count_if(F.col("__answer") == i).alias(f"__n{i}") for i in range(len(names))])
    base = F.col(f"__n{names.index(baseline)}")
    sums = []
    for i in range(len(names)):
        n = F.col(f"__n{i}")
        sums += [F.sum(n).alias(f"__rows{i}"),
                 F.sum(F.greatest(base - n, F.lit(0))).alias(f"__missing{i}"),
                 F.sum(F.greatest(n - base, F.lit(0))).alias(f"__extra{i}")]

    def whole(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    per_answer = F.array(*[
        F.struct(F.lit(name).alias(label), whole(f"__rows{i}").alias("rows"),
                 whole(f"__missing{i}").alias("missing"), whole(f"__extra{i}").alias("extra"))
        for i, name in enumerate(names)])
    return counts.agg(*sums).select(F.inline(per_answer))


def compare_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Ask 'which units have obsidian, and how much' of each layout; diff against wide."""
    keys = ["ssn", "obsidian_total"]
    answers = {
        "wide": _wide_numeric(spark, root).where(F.col("obsidian_total") > 0).select(*keys),
        "normalized": obsidian_normalized(spark, root).select(*keys),
        "vertical": obsidian_vertical(spark, root).where(F.col("obsidian_total") > 0)
        .select(*keys),
    }
    return multiset_differences(answers, "wide", keys)


# The normalized layout the wide tables are built from.
NORMALIZED_TABLES = (SURVEY_WIDE.spine, *[n for n, _ in SURVEY_WIDE.satellites],
                     SURVEY_WIDE.bridge, "code_lookups")

_STORAGE_META = "name string, layout string, columns int, bytes bigint"


def layout_storage(spark: SparkSession, root: str) -> DataFrame:
    """Tables, columns, rows and stored bytes of each survey layout.

    'normalized' is the spine, its satellites, the worker bridge and the code
    lookups as given; 'wide_numeric' and 'wide_decoded' are the wide tables
    built from them and written as Parquet under the shared work folder. Rows
    are counted by one job over all tables; bytes are the sizes of the files
    under each table's folder. bytes_per_unit divides by the survey units in
    the spine, so layouts of different row counts compare.
    """
    paths = {f"normalized.{n}": ("normalized", catalog.table_path(root, n))
             for n in NORMALIZED_TABLES}
    for layout, decoded in (("wide_numeric", False), ("wide_decoded", True)):
        paths[f"{layout}.table"] = (layout, build_wide(spark, root, decoded=decoded).path)
    tables = {name: spark.read.parquet(path) for name, (_, path) in paths.items()}
    meta = spark.createDataFrame(
        [(name, layout, len(tables[name].columns), stored_bytes(spark, path))
         for name, (layout, path) in paths.items()], _STORAGE_META)
    # One row per table on both sides: a size known before the job runs.
    per_table = meta.join(F.broadcast(row_counts(tables).withColumnRenamed("table_name", "name")),
                          "name")
    units = per_table.where(F.col("name") == f"normalized.{SURVEY_WIDE.spine}") \
        .select("rows").scalar()
    return per_table.groupBy("layout").agg(
        F.count(F.lit(1)).cast("int").alias("tables"), F.sum("columns").cast("int").alias("columns"),
        F.sum("rows").cast("bigint").alias("rows"), F.sum("bytes").cast("bigint").alias("bytes")
    ).withColumn("bytes_per_unit", F.try_divide(F.col("bytes").cast("double"), units))


# Reference SQL (DuckDB) for the layout queries, used by the tests.
COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in COUNTED_TABLES)

INNER_RANKED_SQL = """
SELECT u.ssn, u.site, u.subsite, l.obsidian_total,
  CAST(row_number() OVER (ORDER BY l.obsidian_total DESC, u.ssn) AS BIGINT) AS rank
FROM survey_units u JOIN unit_admin a ON u.ssn = a.ssn JOIN lithic_counts l ON u.ssn = l.ssn
WHERE l.obsidian_total > 0
"""

VERTICAL_RANKED_SQL = """
SELECT u.ssn, u.unit, u.subsite, l.obsidian_total,
  CAST(row_number() OVER (ORDER BY l.obsidian_total DESC, u.ssn) AS BIGINT) AS rank
FROM survey_units u LEFT JOIN lithic_counts l ON u.ssn = l.ssn
WHERE l.obsidian_total IS NOT NULL
"""

EAV_DICTIONARY_SQL = """
SELECT a.id, u.site, u.unit, a.item_count,
  CAST(row_number() OVER (ORDER BY a.item_count DESC, a.id) AS BIGINT) AS rank
FROM survey_units u JOIN artifact_facts a ON u.ssn = a.ssn
JOIN code_lookups c ON c.lookup = 'artifact' AND a.art_code2 = c.code
WHERE c.description = 'Obsidian' AND a.item_count > 0
"""

EAV_MULTI_ROLE_SQL = """
SELECT CAST(sum(a.item_count) AS BIGINT) AS total
FROM survey_units p
JOIN artifact_facts a ON p.ssn = a.ssn
JOIN code_lookups ac1 ON ac1.lookup = 'artifact' AND a.art_code1 = ac1.code
JOIN code_lookups ac2 ON ac2.lookup = 'artifact' AND a.art_code2 = ac2.code
JOIN unit_attributes t ON p.ssn = t.ssn
JOIN code_lookups cc ON cc.lookup = 'attribute' AND t.code = cc.code
WHERE p.unit = 'N1W4' AND ac2.description = 'Obsidian' AND ac1.description = 'Lithic'
  AND t.kind = 'attribute' AND t.variable = 'collectionYear' AND cc.description = '1964'
"""

FILTERED_SUM_SQL = """
SELECT CAST(sum(l.blades) AS BIGINT) AS total_blades
FROM survey_units u JOIN unit_admin a ON u.ssn = a.ssn JOIN lithic_counts l ON u.ssn = l.ssn
WHERE u.unit = 'N1W4' AND a.collection_year = 64
"""

SORT_ROWS_SQL = """
SELECT u.ssn, u.site, u.subsite, l.obsidian_total,
  CAST(row_number() OVER (ORDER BY l.obsidian_total DESC, u.site ASC NULLS LAST, u.ssn) AS BIGINT)
    AS rank
FROM survey_units u LEFT JOIN unit_admin a ON u.ssn = a.ssn
LEFT JOIN lithic_counts l ON u.ssn = l.ssn
WHERE l.obsidian_total > 0
"""

COMPARE_LAYOUTS_SQL = """
WITH wide AS (
  SELECT u.ssn, l.obsidian_total FROM survey_units u LEFT JOIN unit_admin a ON u.ssn = a.ssn
  LEFT JOIN lithic_counts l ON u.ssn = l.ssn WHERE l.obsidian_total > 0),
normalized AS (
  SELECT u.ssn, l.obsidian_total FROM survey_units u JOIN unit_admin a ON u.ssn = a.ssn
  JOIN lithic_counts l ON u.ssn = l.ssn WHERE l.obsidian_total > 0),
vertical AS (
  SELECT u.ssn, l.obsidian_total FROM survey_units u LEFT JOIN lithic_counts l ON u.ssn = l.ssn
  WHERE l.obsidian_total > 0),
answers AS (
  SELECT 'wide' AS layout, * FROM wide UNION ALL SELECT 'normalized', * FROM normalized
  UNION ALL SELECT 'vertical', * FROM vertical),
a AS (SELECT layout, ssn, obsidian_total, count(*) AS n FROM answers GROUP BY ALL),
b AS (SELECT ssn, obsidian_total, count(*) AS n FROM wide GROUP BY ALL),
layouts AS (SELECT DISTINCT layout FROM (VALUES ('wide'), ('normalized'), ('vertical')) v(layout)),
grid AS (
  SELECT l.layout, k.ssn, k.obsidian_total FROM layouts l
  CROSS JOIN (SELECT ssn, obsidian_total FROM a UNION SELECT ssn, obsidian_total FROM b) k)
SELECT g.layout,
  CAST(coalesce(sum(a.n), 0) AS BIGINT) AS rows,
  CAST(coalesce(sum(greatest(coalesce(b.n, 0) - coalesce(a.n, 0), 0)), 0) AS BIGINT) AS missing,
  CAST(coalesce(sum(greatest(coalesce(a.n, 0) - coalesce(b.n, 0), 0)), 0) AS BIGINT) AS extra
FROM grid g
LEFT JOIN a ON a.layout = g.layout AND a.ssn = g.ssn AND a.obsidian_total = g.obsidian_total
LEFT JOIN b ON b.ssn = g.ssn AND b.obsidian_total = g.obsidian_total
GROUP BY g.layout
"""
