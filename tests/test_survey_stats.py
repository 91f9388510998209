"""Descriptive survey jobs against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tessera.operators.aggregate import equal_width_histogram
from tessera.plans import survey_stats as S
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (S.artifact_code_counts, S.CODE_COUNTS_SQL),
    (S.item_count_stats, S.ITEM_STATS_SQL),
    (S.item_count_histogram, S.HISTOGRAM_SQL),
    (S.polygon_class_shares, S.CLASS_SHARES_SQL),
    (S.unit_child_counts, S.CHILD_COUNTS_SQL),
    (S.unit_presence_flags, S.PRESENCE_FLAGS_SQL),
    (S.spine_common_values, S.COMMON_VALUES_SQL),
    (S.northern_units_of_subsite, S.NORTHERN_UNITS_SQL),
    (S.units_with_versions, S.UNITS_WITH_VERSIONS_SQL),
    (S.spine_and_versions, S.SPINE_AND_VERSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), duckdb_over(root), sql)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, None, 10, 10]], "x int")
    rows = {r.bin: r for r in equal_width_histogram(df, "x", 10).collect()}
    assert [rows[i].n for i in range(1, 11)] == [1, 1, 1, 1, 0, 0, 0, 0, 0, 2]
    const = spark.createDataFrame([(5,), (5,)], "x int")
    rows = {r.bin: r for r in equal_width_histogram(const, "x", 10).collect()}
    assert rows[1].n == 2 and sum(r.n for r in rows.values()) == 2 and rows[3].lo == 5.0
