"""Integration and quality jobs against reference SQL, laws and made-up edge rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators.pivot import restore_wide
from tessera.plans import integrate as I
from tessera.plans import quality as Q
from tessera.plans.flatten import LITHIC_COLUMNS
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (I.lithics_long, I.LITHICS_LONG_SQL),
    (I.attributes_wide, I.ATTRIBUTES_WIDE_SQL),
    (I.attributes_crosswalk, I.CROSSWALK_SQL),
    (I.reconcile_versions, I.RECONCILE_SQL),
    (I.merge_unit_versions, I.MERGE_SQL),
    (I.align_grain, I.ALIGN_GRAIN_SQL),
    (I.clean_designations, I.DESIGNATIONS_SQL),
    (I.apply_vocabulary, I.VOCABULARY_SQL),
    (Q.validate_rules, Q.VALIDATE_RULES_SQL),
    (Q.audit_totals, Q.AUDIT_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), duckdb_over(root), sql)


def test_wide_long_round_trip(spark):
    # Made-up lithic rows: zeros, nulls and a repeated row.
    rows = [(1, 0, 2, None, 0, 1, 3, -1), (2, 0, 0, 0, 0, 0, 0, 0), (1, 0, 2, None, 0, 1, 3, -1)]
    wide = spark.createDataFrame(rows, "ssn long, " + ", ".join(f"{c} int" for c in LITHIC_COLUMNS))
    wide = wide.withColumn("row_id", F.monotonically_increasing_id())
    from tessera.operators.pivot import wide_to_long
    long = wide_to_long(wide, ["ssn", "row_id"], list(LITHIC_COLUMNS))
    back = restore_wide(long, ["ssn"], list(LITHIC_COLUMNS), row_id="row_id")
    # Rows whose every value is zero vanish from the long form; restore them from the ids.
    gone = wide.select("ssn", "row_id").join(back, ["ssn", "row_id"], "left_anti")
    back = back.unionByName(gone.select("ssn", "row_id", *[F.lit(0).alias(c)
                                                          for c in LITHIC_COLUMNS]))
    assert sorted(back.drop("row_id").collect()) == sorted(wide.drop("row_id").collect())


def test_snake_case_is_idempotent(spark):
    df = spark.createDataFrame([("collectionYear",), (" CollectionYear",), ("zone ",),
                                ("soilType2x",), (None,)], "v string")
    from tessera.functions.text import snake_case
    once = df.select(snake_case("v").alias("v"))
    twice = once.select(snake_case("v").alias("v"))
    assert [r.v for r in once.collect()] == ["collection_year", "collection_year", "zone",
                                            "soil_type2x", None]
    assert once.collect() == twice.collect()


def test_designation_laws(spark):
    # Made-up spellings of grid designations, including a no-break space.
    df = spark.createDataFrame([("N01W4",), ("n1 w4",), (" N1W4 ",), ("NONE",), ("",),
                                (None,), ("S 17 E 3",)], "unit string")
    parts = I.parse_designation("unit")
    out = df.select(parts["unit_clean"].alias("c")).collect()
    assert [r.c for r in out] == ["N1W4", "N1W4", "N1W4", None, None, None, "S17E3"]
    again = spark.createDataFrame([(r.c,) for r in out], "unit string") \
        .select(I.parse_designation("unit")["unit_clean"].alias("c")).collect()
    assert again == out


def test_merge_prefers_rank_then_latest_lot(spark):
    # Made-up versions of one unit from three sources.
    t0 = dt.datetime(2020, 1, 1)
    rows = [
        (1, "lab_catalog", 7, None, None, "N1W4", None, t0),
        (2, "field_notes", 7, None, "Site F", "n1w4", 64, t0),
        (3, "field_notes", 7, None, "Old", None, 60, t0 - dt.timedelta(days=1)),
        (4, "companion_lots", 7, 1, "Lot site early", None, 61, t0),
        (5, "companion_lots", 7, 2, "Lot site late", None, None, t0 + dt.timedelta(days=1)),
    ]
    schema = ("record_id long, source string, ssn long, lot_no int, site string, unit string, "
              "collection_year int, loaded_at timestamp_ntz")
    got = I.merge_by_priority(spark.createDataFrame(rows, schema),
                              ["site", "unit", "collection_year"], I.SOURCE_RANK).first()
    assert (got.site, got.site_from) == ("Site F", "field_notes")
    assert (got.unit, got.unit_from) == ("N1W4", "lab_catalog")
    assert (got.collection_year, got.collection_year_from) == (64, "field_notes")


def test_rules_on_made_up_rows(spark):
    units = spark.createDataFrame([(1, "N1W4"), (2, None)], "ssn long, unit string")
    admin = spark.createDataFrame([(1,), (1,), (3,), (None,)], "ssn long")
    tables = {"survey_units": units, "unit_admin": admin}
    rules = [Q.Rule("u", "not_null", "survey_units", "unit"),
             Q.Rule("a", "unique", "unit_admin", "ssn"),
             Q.Rule("fk", "foreign_key", "unit_admin", "ssn", parent="survey_units",
                    parent_column="ssn")]
    summary, quarantine = Q.check_rules(tables, rules)
    got = {r.rule: (r.checked, r.failed, r.pass_rate) for r in summary.collect()}
    assert got == {"u": (2, 1, 50.0), "a": (3, 2, 33.33), "fk": (3, 1, 66.67)}
    assert quarantine.count() == 4


def _history_brute_force(pdf, columns):
    pdf = pdf[pdf.ssn.notna()].drop_duplicates("record_id")
    pdf = pdf.sort_values(["ssn", "loaded_at", "record_id"])
    out = {}
    for _, g in pdf.groupby("ssn", sort=False):
        prev = None
        for i, row in enumerate(g.itertuples(index=False), start=1):
            changed = None
            if prev is not None:
                changed = [c for c in columns if not (
                    (pd.isna(getattr(row, c)) and pd.isna(getattr(prev, c)))
                    or getattr(row, c) == getattr(prev, c))]
            out[row.record_id] = (int(row.ssn), i, changed)
            prev = row
    return out


def test_version_history_brute_force(spark, root):
    from tessera.plans import integrate
    pdf = pd.read_parquet(f"{root}/unit_versions.parquet")
    want = _history_brute_force(pdf, integrate.HISTORY_COLUMNS)
    got = {r.record_id: (r.ssn, r.version, None if r.changed is None else list(r.changed))
           for r in integrate.version_history(spark, root).collect()}
    assert got == want


def test_version_history_of_one_large_unit(spark):
    import datetime as dt

    from tessera.plans import integrate
    # Made-up versions: one unit holds most rows, with a copied record and a tie in load time.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "field_notes", 7, None, "S", "A", "N1W4", 10, 20, 64 + (i // 3), None,
             t0 + dt.timedelta(hours=i // 2)) for i in range(60)]
    rows += [(0, "field_notes", 7, None, "S", "A", "N1W4", 10, 20, 64, None, t0),
             (100, "lab_catalog", 8, 1, "S", None, "N2W4", None, 5, 70, 3, t0),
             (101, "lab_catalog", None, 1, "S", None, "N2W4", None, 5, 70, 3, t0)]
    df = spark.createDataFrame(rows, catalog.SURVEY_SCHEMAS["unit_versions"])
    pdf = df.toPandas()
    want = _history_brute_force(pdf, integrate.HISTORY_COLUMNS)
    got = {r.record_id: (r.ssn, r.version, None if r.changed is None else list(r.changed))
           for r in integrate.version_history_of(df).collect()}
    assert got == want
    assert got[3] == (7, 4, ["collection_year"])
