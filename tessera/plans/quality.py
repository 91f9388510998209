"""Data-quality rules: not-null, unique, range and foreign-key checks, and totals audits.

Each rule turns its table into (rule, failed, row) rows in one pass; the pass
rate is an aggregate over them and the failing rows go to a quarantine table
with the rule's name and the offending row as JSON. Uniqueness and foreign-key
rules count or de-duplicate keys before joining back, so a key held by a third
of the rows costs one aggregate row, not a fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.functions.numeric import safe_ratio
from tessera.operators.project import sentinel_to_null
from tessera.session import work_dir
from tessera.sources.tables import write_table


@dataclass(frozen=True)
class Rule:
    """A named check of one column of one table.

    kind: 'not_null' (checks every row), 'unique', 'range' or 'foreign_key'
    (check non-null values only).
    """

    name: str
    kind: str
    table: str
    column: str
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    parent_filter: str | None = None


def _evaluate(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, checked, failed, row_json) for every row the rule checks."""
    df = tables[rule.table]
    col = F.col(rule.column)
    if rule.kind == "not_null":
        checked, failed = df, col.isNull()
    elif rule.kind == "unique":
        checked = df.where(col.isNotNull())
        counts = checked.groupBy(rule.column).agg(F.count(F.lit(1)).alias("__n"))
        checked = checked.join(counts, rule.column)
        failed = F.col("__n") > 1
    elif rule.kind == "range":
        checked, failed = df.where(col.isNotNull()), ~col.between(rule.low, rule.high)
    elif rule.kind == "foreign_key":
        parent = tables[rule.parent]
        if rule.parent_filter:
            parent = parent.where(F.expr(rule.parent_filter))
        keys = parent.select(F.col(rule.parent_column).alias(rule.column)) \
            .where(F.col(rule.column).isNotNull()).distinct().withColumn("__found", F.lit(True))
        checked = df.where(col.isNotNull()).join(keys, rule.column, "left")
        failed = F.col("__found").isNull()
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return checked.select(F.lit(rule.name).alias("rule"), F.lit(rule.table).alias("table_name"),
                          failed.alias("failed"), row.alias("row_json"))


def check_rules(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(summary per rule, quarantine of failing rows)."""
    evaluated = None
    for rule in rules:
        e = _evaluate(rule, tables)
        evaluated = e if evaluated is None else evaluated.unionByName(e)
    summary = evaluated.groupBy("rule").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("failed").alias("failed"))
    names = tables[rules[0].table].sparkSession.createDataFrame(
        [(r.name,) for r in rules], "rule string")
    summary = names.join(summary, "rule", "left").select(
        "rule", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))
    summary = summary.withColumn("pass_rate", F.round(safe_ratio(
        (F.col("checked") - F.col("failed")) * 100, F.col("checked")), 2))
    quarantine = evaluated.where("failed").drop("failed")
    return summary, quarantine


SURVEY_RULES = (
    Rule("unit_not_null", "not_null", "survey_units", "unit"),
    Rule("admin_ssn_unique", "unique", "unit_admin", "ssn"),
    Rule("blades_range", "range", "lithic_counts", "blades", low=0, high=10000),
    Rule("artifact_ssn_fk", "foreign_key", "artifact_facts", "ssn",
         parent="survey_units", parent_column="ssn"),
    Rule("personnel_code_fk", "foreign_key", "unit_personnel", "personnel_code",
         parent="code_lookups", parent_column="code", parent_filter="lookup = 'personnel'"),
)


def validate_rules(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check the survey rules; write failing rows to a quarantine; return the summary."""
    names = sorted({r.table for r in SURVEY_RULES} | {r.parent for r in SURVEY_RULES if r.parent})
    tables = catalog.read_tables(spark, root, names)
    summary, quarantine = check_rules(tables, SURVEY_RULES)
    target = target or work_dir(spark, "quality")
    write_table(quarantine, f"{target}/quarantine")
    return summary


LITHIC_PARTS = ("flakes", "blades", "cores", "bifaces", "scrapers")


def parts_over_total(df: DataFrame, parts: Sequence[str], total: str,
                     sentinel: int = -1) -> DataFrame:
    """Sum of non-null parts (0 when none) against a stated total, sentinels as NULL."""
    clean = sentinel_to_null(df, {c: sentinel for c in (*parts, total)})
    parts_sum: Column = sum((F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in parts),
                            F.lit(0).cast("bigint"))
    return clean.select("*", parts_sum.alias("parts_sum")) \
        .withColumn("over_total", F.col("parts_sum") > F.col(total))


def audit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lithic rows whose parts add up to more than the stated lithic total."""
    lith = catalog.read_table(spark, root, "lithic_counts")
    return parts_over_total(lith, LITHIC_PARTS, "lithic_total").select(
        "ssn", "parts_sum", "lithic_total", "over_total")


# Reference SQL (DuckDB), used by the tests.
_RULE_COUNTS_SQL = """
SELECT 'unit_not_null' AS rule, count(*) AS checked, count(*) FILTER (WHERE unit IS NULL) AS failed
FROM survey_units
UNION ALL
SELECT 'admin_ssn_unique', count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT ssn, count(*) OVER (PARTITION BY ssn) AS n FROM unit_admin WHERE ssn IS NOT NULL)
UNION ALL
SELECT 'blades_range', count(*), count(*) FILTER (WHERE NOT (blades BETWEEN 0 AND 10000))
FROM lithic_counts WHERE blades IS NOT NULL
UNION ALL
SELECT 'artifact_ssn_fk', count(*),
  count(*) FILTER (WHERE ssn NOT IN (SELECT ssn FROM survey_units WHERE ssn IS NOT NULL))
FROM artifact_facts WHERE ssn IS NOT NULL
UNION ALL
SELECT 'personnel_code_fk', count(*),
  count(*) FILTER (WHERE personnel_code NOT IN
    (SELECT code FROM code_lookups WHERE lookup = 'personnel' AND code IS NOT NULL))
FROM unit_personnel WHERE personnel_code IS NOT NULL
"""

VALIDATE_RULES_SQL = f"""
SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(failed AS BIGINT) AS failed,
  round(100.0 * (checked - failed) / nullif(checked, 0), 2) AS pass_rate
FROM ({_RULE_COUNTS_SQL})
"""

AUDIT_TOTALS_SQL = """
SELECT ssn,
  CAST(coalesce(nullif(flakes, -1), 0) + coalesce(nullif(blades, -1), 0)
       + coalesce(nullif(cores, -1), 0) + coalesce(nullif(bifaces, -1), 0)
       + coalesce(nullif(scrapers, -1), 0) AS BIGINT) AS parts_sum,
  nullif(lithic_total, -1) AS lithic_total,
  coalesce(nullif(flakes, -1), 0) + coalesce(nullif(blades, -1), 0)
    + coalesce(nullif(cores, -1), 0) + coalesce(nullif(bifaces, -1), 0)
    + coalesce(nullif(scrapers, -1), 0) > nullif(lithic_total, -1) AS over_total
FROM lithic_counts
"""
