"""Profiling and verification jobs against brute-force counts and reference SQL."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tessera import catalog
from tessera.plans import profile
from tests.oracle import assert_same_rows, duckdb_over

RELATIONSHIP_SQL = " UNION ALL ".join(f"""
SELECT '{c}.ssn -> survey_units.ssn' AS edge, CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE c.ssn IS NULL) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE c.ssn IS NOT NULL AND c.ssn NOT IN (SELECT ssn FROM survey_units))
       AS BIGINT) AS orphans,
  CAST(coalesce((SELECT max(n) FROM (SELECT count(*) n FROM {c} x
                 WHERE x.ssn IN (SELECT ssn FROM survey_units) GROUP BY x.ssn)), 0) AS BIGINT)
    AS max_fanout
FROM {c} c""" for c in ("unit_admin", "lithic_counts", "unit_personnel", "artifact_facts",
                        "unit_attributes", "unit_versions"))


def _hashable(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_hashable(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _hashable(x)) for k, x in v.items()))
    return v


def test_exact_column_profile_matches_pandas(spark, root):
    got = {(r.table_name, r.column_name): r for r in profile.dataset_columns(spark, root).collect()}
    for t in catalog.SURVEY_TABLES:
        pdf = pd.read_parquet(f"{root}/{t}.parquet")
        for i, c in enumerate(pdf.columns):
            r = got[(t, c)]
            values = [_hashable(v) for v in pdf[c] if v is not None and not
                      (isinstance(v, float) and pd.isna(v)) and v is not pd.NaT and
                      not (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist")
                           and pd.isna(v))]
            assert r.position == i + 1
            assert r.row_count == len(pdf)
            assert r.null_count == len(pdf) - len(values), (t, c)
            assert r.distinct_count == len(set(values)), (t, c)


def test_approximate_distinct_within_tolerance(spark, root):
    exact = {(r.table_name, r.column_name): r.distinct_count
             for r in profile.dataset_columns(spark, root).collect()}
    approx = profile.column_profile(spark, root).collect()
    off = 0
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        err = abs(r.distinct_estimate - e) / max(e, 1)
        assert err <= 0.10, (r.table_name, r.column_name, r.distinct_estimate, e)
        off += err > 0.05
    assert off <= 0.05 * len(approx)


def test_relationships_match_sql(spark, root):
    assert_same_rows(profile.relationship_profile(spark, root), duckdb_over(root),
                     RELATIONSHIP_SQL)


def test_relationship_subset_ignores_case(spark, small_root):
    rows = profile.relationship_profile(spark, small_root,
                                        subset=["UNIT_ADMIN", "Survey_Units"]).collect()
    assert [r.edge for r in rows] == ["unit_admin.ssn -> survey_units.ssn"]


def test_complexity_of_survey(spark, small_root):
    r = profile.schema_complexity(spark, small_root).first()
    assert (r.tables, r.foreign_keys) == (12, 6)
    assert r.jdi == round(6 / 66, 4)
    assert r.nf == round(0.7 * r.jdi + 0.3 * 12 / 50, 4)
    shared = profile.shared_values(spark, small_root).count()
    assert r.lif == shared > 0


def test_complexity_known_answer(spark):
    # Five tables with ten declared foreign keys: jdi 1.0, nf 0.73.
    tables = {f"t{i}": spark.createDataFrame([(1,)], "id long") for i in range(5)}
    ds = profile.Dataset("d", tables, {}, {})
    fks = [catalog.ForeignKey(f"t{i}", "id", f"t{j}", "id") for i in range(5) for j in range(5)
           if i < j]
    r = profile.complexity_of(ds, fks).first()
    assert (r.jdi, r.nf, r.lif) == (1.0, 0.73, 1)


def test_table_profile_bytes_and_rank(spark, small_root):
    rows = profile.table_profile(spark, small_root).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 13))
    assert rows[0].rows >= rows[-1].rows
    for r in rows:
        assert r.bytes >= os.path.getsize(f"{small_root}/{r.table_name}.parquet")


def test_verify_populated(spark, small_root, tmp_path):
    out = {r.table_name: r for r in profile.verify_populated(spark, small_root).collect()}
    assert out["*"].populated and out["*"].rows == sum(
        r.rows for k, r in out.items() if k != "*")
    assert not {r.table_name: r for r in profile.verify_populated(
        spark, small_root, min_tables=13).collect()}["*"].populated


def test_verify_with_unreadable_and_empty_table(spark, small_root, tmp_path):
    root = str(tmp_path)
    for t in catalog.SURVEY_TABLES[:-1]:
        os.symlink(f"{small_root}/{t}.parquet", f"{root}/{t}.parquet")
    spark.createDataFrame([], catalog.SURVEY_SCHEMAS["unit_admin"]).write.parquet(
        f"{root}/empty.parquet")
    names = (*catalog.SURVEY_TABLES, "empty")
    ds = profile.open_dataset(spark, root, names)
    out = {r.table_name: r for r in profile.verify_populated_of(spark, ds, names, 12).collect()}
    assert out["table_stats"].rows == -1 and not out["*"].populated
    assert out["empty"].rows == 0 and not out["empty"].populated
    names = catalog.SURVEY_TABLES[:-1] + ("empty",)
    ds = profile.open_dataset(spark, root, names)
    out = {r.table_name: r for r in profile.verify_populated_of(spark, ds, names, 12).collect()}
    assert out["*"].populated


def test_summaries(spark, small_root):
    cols = profile.dataset_columns(spark, small_root)
    pdf = cols.toPandas()
    ns = profile.null_summary(spark, small_root).first()
    with_nulls = pdf[pdf.null_count > 0]
    assert ns.columns_analysed == len(pdf) and ns.with_nulls == len(with_nulls)
    assert ns.median_null_pct == pytest.approx(with_nulls.null_percent.median())
    td = {r.data_type: r for r in profile.type_distribution(spark, small_root).collect()}
    assert sum(r.n for r in td.values()) == len(pdf)
    top = max(r.n for r in td.values())
    assert all(r.is_most_common == (r.n == top) for r in td.values())
    card = profile.cardinality_ranking(spark, small_root).collect()
    hi = sorted([r for r in card if r.list == "highest"], key=lambda r: r.position)
    top = pdf.sort_values(["distinct_count", "table_name", "column_name"],
                          ascending=[False, True, True]).head(10)
    assert [r.column_name for r in hi] == list(top.column_name)


def test_key_profile(spark, small_root):
    out = {r.table_name: r for r in profile.key_profile(spark, small_root).collect()}
    assert out["survey_units"].key_holds is True and out["survey_units"].incoming == 6
    assert out["unit_admin"].primary_key is None and out["unit_admin"].key_holds is None
    assert out["unit_admin"].coded_share == pytest.approx(4 / 7)
    assert out["artifact_facts"].outgoing == 1


def test_profile_dataset_writes_metrics(spark, small_root, tmp_path):
    target = str(tmp_path / "metrics")
    cols = profile.profile_dataset(spark, small_root, target)
    assert cols.count() == sum(len(s.fields) for s in catalog.SURVEY_SCHEMAS.values())
    for kind in ("status", "table_profile", "column_profile", "schema_complexity"):
        assert spark.read.parquet(f"{target}/{kind}").count() > 0


def test_exact_distinct_on_edge_values(spark):
    import datetime as dt
    long_a, long_b = "x" * 70 + "a", "x" * 70 + "b"
    rows = [
        (1, True, dt.date(2020, 1, 1), 0.0, "a", long_a, [1, None]),
        (-1, False, dt.date(1960, 5, 2), -0.0, "A", long_b, [1, None]),
        (None, None, None, float("nan"), "a ", long_a, [None, 1]),
        (1, True, dt.date(2020, 1, 1), float("nan"), None, None, None),
    ]
    df = spark.createDataFrame(rows, "i int, b boolean, d date, x double, s string, "
                                     "t string, l array<int>")
    ds = profile.Dataset("d", {"edge": df}, {}, {}, spark)
    got = {r.column_name: (r.distinct, r.null_count)
           for r in profile.column_profile_of(spark, ds, exact=True).collect()}
    # 0.0 and -0.0 are one value, NaN another; case and trailing blanks count;
    # long texts differ only after the inline limit; a list holding nulls is a value.
    assert got == {"i": (2, 1), "b": (2, 1), "d": (2, 1), "x": (2, 0), "s": (3, 1),
                   "t": (2, 1), "l": (2, 1)}


def test_profile_dataset_of_folder_without_tables(spark, tmp_path):
    target = str(tmp_path / "metrics")
    cols = profile.profile_dataset(spark, str(tmp_path / "nothing"), target)
    assert cols.count() == 0
    status = spark.read.parquet(f"{target}/status").collect()
    assert len(status) == len(catalog.SURVEY_TABLES)
    assert {r.status for r in status} == {"unreadable"}


def test_row_counts_include_empty_tables(spark):
    from tessera.operators.aggregate import row_counts
    tables = {"three": spark.range(3), "none": spark.range(0), "one": spark.range(1)}
    assert {r.table_name: r.rows for r in row_counts(tables).collect()} == \
        {"three": 3, "none": 0, "one": 1}
