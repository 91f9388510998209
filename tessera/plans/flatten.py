"""Flatten the normalized survey layout into one wide table per survey unit.

The spine (one row per unit) is left-joined to its satellites on the unit key;
the field-worker bridge is first reduced to one row of boolean flags per unit,
so it never multiplies rows. The numeric table keeps codes and sentinels; the
decoded table turns sentinels into NULL and codes into '<code>. <label>' text.

Everything is one lazy plan: four inputs are each shuffled once on ``ssn`` and
the joins reuse that partitioning. The result is written once, sorted within
files so Parquet statistics can skip row groups on the common filters.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators.joins import Decode, decode_codes, join_satellites
from tessera.operators.pivot import indicator_pivot
from tessera.operators.project import flag_or_default, null_if_sentinel, sentinel_to_null
from tessera.session import work_dir
from tessera.sources.tables import duplicate_keys, replace_version, write_table


@dataclass(frozen=True)
class WideSpec:
    """How to flatten one normalized layout."""

    key: str
    spine: str
    spine_columns: tuple[str, ...]
    satellites: tuple[tuple[str, tuple[str, ...]], ...]
    bridge: str
    bridge_code: str
    flags: dict[int, str]
    sentinels: dict[str, object] = field(default_factory=dict)
    decodes: tuple[Decode, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def satellite_columns(self) -> tuple[str, ...]:
        return tuple(c for _, cols in self.satellites for c in cols)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.spine_columns, *self.satellite_columns, *self.flags.values())


ADMIN_COLUMNS = ("collection_year", "collection_quarter", "analysis_year", "analysis_quarter",
                 "zone_code", "period_code")
LITHIC_COLUMNS = ("flakes", "blades", "cores", "bifaces", "scrapers", "lithic_total",
                  "obsidian_total")
WORKER_FLAGS = {code: f"worker_{code:02d}" for code in range(29)}

SURVEY_WIDE = WideSpec(
    key="ssn",
    spine="survey_units",
    spine_columns=("site", "subsite", "unit", "northing", "easting"),
    satellites=(("unit_admin", ADMIN_COLUMNS), ("lithic_counts", LITHIC_COLUMNS)),
    bridge="unit_personnel",
    bridge_code="personnel_code",
    flags=WORKER_FLAGS,
    # Missing-value sentinels of the decoded table.
    sentinels={"subsite": "NONE", "northing": -999, "easting": -999,
               "collection_year": -1, "analysis_year": -1,
               **{c: -1 for c in LITHIC_COLUMNS}},
    # Quarter and zone codes skip the -1 sentinel; period codes look it up.
    decodes=(Decode("collection_quarter", "quarter", guard=-1),
             Decode("analysis_quarter", "quarter", guard=-1),
             Decode("zone_code", "zone", guard=-1),
             Decode("period_code", "period")),
    sort_by=("unit", "collection_year"),
)


def flatten(tables: dict[str, DataFrame], spec: WideSpec = SURVEY_WIDE,
            lookups: DataFrame | None = None) -> DataFrame:
    """Build the wide table: codes kept when ``lookups`` is None, else decoded."""
    spine = tables[spec.spine].select(spec.key, *spec.spine_columns)
    sats = [tables[name].select(spec.key, *cols) for name, cols in spec.satellites]
    flags = indicator_pivot(tables[spec.bridge], spec.key, spec.bridge_code, spec.flags)
    joined = join_satellites(spine, [*sats, flags], spec.key, how="left")
    # One projection orders the columns, defaults missing flags to FALSE and,
    # for the decoded table, turns sentinels into NULL.
    flag_names = set(spec.flags.values())
    cols = []
    for c in spec.columns:
        if c in flag_names:
            cols.append(flag_or_default(c))
        elif lookups is not None and c in spec.sentinels:
            cols.append(null_if_sentinel(c, spec.sentinels[c]))
        else:
            cols.append(F.col(c))
    wide = joined.select(*cols)
    if lookups is None:
        return wide
    return decode_codes(wide, lookups, spec.decodes)


@dataclass
class WideBuild:
    """Outcome of writing a wide table."""

    path: str
    rows: int
    duplicate_keys: DataFrame
    table: DataFrame


def build_wide(spark: SparkSession, root: str, decoded: bool, target: str | None = None,
               spec: WideSpec = SURVEY_WIDE) -> WideBuild:
    """Flatten into the next version of the target table, beside a report of repeated satellite keys.

    Unless told otherwise, each source folder has one target, so a rerun replaces its table.
    """
    names = [spec.spine, *[n for n, _ in spec.satellites], spec.bridge]
    tables = catalog.read_tables(spark, root, names)
    lookups = catalog.read_table(spark, root, "code_lookups") if decoded else None
    if target is None:
        source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
        target = work_dir(spark, f"{'wide_decoded' if decoded else 'wide_numeric'}/{source}", fresh=False)
    path, rows = replace_version(flatten(tables, spec, lookups), f"{target}/table", sort_by=spec.sort_by)
    repeated = duplicate_keys({n: tables[n] for n, _ in spec.satellites}, spec.key)
    report = write_table(repeated, f"{target}/repeated_keys")
    return WideBuild(path, rows, spark.read.parquet(report), spark.read.parquet(path))


def build_wide_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Wide survey table with codes and sentinels kept and one flag per worker code."""
    return build_wide(spark, root, decoded=False).table


def build_wide_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Wide survey table with sentinels as NULL and codes decoded to labels."""
    return build_wide(spark, root, decoded=True).table


def join_satellites_query(spark: SparkSession, root: str) -> DataFrame:
    """Spine left-joined to the admin and lithic satellites, every unit kept."""
    t = catalog.read_tables(spark, root, ["survey_units", "unit_admin", "lithic_counts"])
    out = join_satellites(t["survey_units"], [t["unit_admin"], t["lithic_counts"]], "ssn")
    return out.select("ssn", "site", "unit", "collection_year", "zone_code", "blades",
                      "obsidian_total")


def indicator_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per unit in the worker bridge, one boolean per listed worker code."""
    bridge = catalog.read_table(spark, root, "unit_personnel")
    return indicator_pivot(bridge, "ssn", "personnel_code", WORKER_FLAGS)


def admin_labels(spark: SparkSession, root: str) -> DataFrame:
    """Admin rows with quarter, zone and period codes decoded to labels."""
    admin = catalog.read_table(spark, root, "unit_admin")
    lookups = catalog.read_table(spark, root, "code_lookups")
    decodes = (Decode("collection_quarter", "quarter", guard=-1, alias="quarter_label"),
               Decode("zone_code", "zone", guard=-1, alias="zone_label"),
               Decode("period_code", "period", alias="period_label"))
    out = decode_codes(admin, lookups, decodes)
    return out.select("ssn", "quarter_label", "zone_label", "period_label")


def lithic_sentinels_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Lithic counts with the -1 missing-value sentinel turned into NULL."""
    lith = catalog.read_table(spark, root, "lithic_counts")
    return sentinel_to_null(lith, {c: -1 for c in LITHIC_COLUMNS}).select("ssn", *LITHIC_COLUMNS)


# Reference SQL (DuckDB) for the flattening queries, used by the tests.
_FLAG_AGGS = ",\n  ".join(f"bool_or(personnel_code = {k}) AS {v}" for k, v in WORKER_FLAGS.items())
_FLAG_COLS = ",\n  ".join(f"coalesce(f.{v}, false) AS {v}" for v in WORKER_FLAGS.values())

WORKER_FLAGS_SQL = f"""
SELECT ssn,
  {_FLAG_COLS.replace('f.', 'g.')}
FROM (SELECT ssn, {_FLAG_AGGS} FROM unit_personnel GROUP BY ssn) g
"""

WIDE_NUMERIC_SQL = f"""
WITH f AS (SELECT ssn, {_FLAG_AGGS} FROM unit_personnel GROUP BY ssn)
SELECT u.ssn, u.site, u.subsite, u.unit, u.northing, u.easting,
  a.collection_year, a.collection_quarter, a.analysis_year, a.analysis_quarter,
  a.zone_code, a.period_code,
  l.flakes, l.blades, l.cores, l.bifaces, l.scrapers, l.lithic_total, l.obsidian_total,
  {_FLAG_COLS}
FROM survey_units u
LEFT JOIN unit_admin a ON u.ssn = a.ssn
LEFT JOIN lithic_counts l ON u.ssn = l.ssn
LEFT JOIN f ON u.ssn = f.ssn
"""

WIDE_DECODED_SQL = f"""
WITH f AS (SELECT ssn, {_FLAG_AGGS} FROM unit_personnel GROUP BY ssn),
q AS (SELECT code, description FROM code_lookups WHERE lookup = 'quarter'),
z AS (SELECT code, description FROM code_lookups WHERE lookup = 'zone'),
p AS (SELECT code, description FROM code_lookups WHERE lookup = 'period')
SELECT u.ssn, u.site, nullif(u.subsite, 'NONE') AS subsite, u.unit,
  nullif(u.northing, -999) AS northing, nullif(u.easting, -999) AS easting,
  nullif(a.collection_year, -1) AS collection_year,
  CASE WHEN a.collection_quarter <> -1 THEN CAST(a.collection_quarter AS VARCHAR) || '. ' || q1.description END AS collection_quarter,
  nullif(a.analysis_year, -1) AS analysis_year,
  CASE WHEN a.analysis_quarter <> -1 THEN CAST(a.analysis_quarter AS VARCHAR) || '. ' || q2.description END AS analysis_quarter,
  CASE WHEN a.zone_code <> -1 THEN CAST(a.zone_code AS VARCHAR) || '. ' || z.description END AS zone_code,
  CAST(a.period_code AS VARCHAR) || '. ' || p.description AS period_code,
  nullif(l.flakes, -1) AS flakes, nullif(l.blades, -1) AS blades, nullif(l.cores, -1) AS cores,
  nullif(l.bifaces, -1) AS bifaces, nullif(l.scrapers, -1) AS scrapers,
  nullif(l.lithic_total, -1) AS lithic_total, nullif(l.obsidian_total, -1) AS obsidian_total,
  {_FLAG_COLS}
FROM survey_units u
LEFT JOIN unit_admin a ON u.ssn = a.ssn
LEFT JOIN lithic_counts l ON u.ssn = l.ssn
LEFT JOIN f ON u.ssn = f.ssn
LEFT JOIN q q1 ON a.collection_quarter = q1.code
LEFT JOIN q q2 ON a.analysis_quarter = q2.code
LEFT JOIN z ON a.zone_code = z.code
LEFT JOIN p ON a.period_code = p.code
"""

SATELLITES_SQL = """
SELECT u.ssn, u.site, u.unit, a.collection_year, a.zone_code, l.blades, l.obsidian_total
FROM survey_units u
LEFT JOIN unit_admin a ON u.ssn = a.ssn
LEFT JOIN lithic_counts l ON u.ssn = l.ssn
"""

ADMIN_LABELS_SQL = """
WITH q AS (SELECT code, description FROM code_lookups WHERE lookup = 'quarter'),
z AS (SELECT code, description FROM code_lookups WHERE lookup = 'zone'),
p AS (SELECT code, description FROM code_lookups WHERE lookup = 'period')
SELECT a.ssn,
  CASE WHEN a.collection_quarter <> -1 THEN CAST(a.collection_quarter AS VARCHAR) || '. ' || q.description END AS quarter_label,
  CASE WHEN a.zone_code <> -1 THEN CAST(a.zone_code AS VARCHAR) || '. ' || z.description END AS zone_label,
  CAST(a.period_code AS VARCHAR) || '. ' || p.description AS period_label
FROM unit_admin a
LEFT JOIN q ON a.collection_quarter = q.code
LEFT JOIN z ON a.zone_code = z.code
LEFT JOIN p ON a.period_code = p.code
"""

LITHIC_NULLED_SQL = """
SELECT ssn, nullif(flakes, -1) AS flakes, nullif(blades, -1) AS blades,
  nullif(cores, -1) AS cores, nullif(bifaces, -1) AS bifaces, nullif(scrapers, -1) AS scrapers,
  nullif(lithic_total, -1) AS lithic_total, nullif(obsidian_total, -1) AS obsidian_total
FROM lithic_counts
"""
