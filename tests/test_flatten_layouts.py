"""Flattening and the layout queries against reference SQL in DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.plans import flatten, layouts
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (flatten.build_wide_numeric, flatten.WIDE_NUMERIC_SQL),
    (flatten.build_wide_decoded, flatten.WIDE_DECODED_SQL),
    (flatten.join_satellites_query, flatten.SATELLITES_SQL),
    (flatten.indicator_flags, flatten.WORKER_FLAGS_SQL),
    (flatten.admin_labels, flatten.ADMIN_LABELS_SQL),
    (flatten.lithic_sentinels_to_null, flatten.LITHIC_NULLED_SQL),
    (layouts.count_rows, layouts.COUNT_ROWS_SQL),
    (layouts.join_inner_ranked, layouts.INNER_RANKED_SQL),
    (layouts.join_vertical_partitions, layouts.VERTICAL_RANKED_SQL),
    (layouts.join_eav_dictionary, layouts.EAV_DICTIONARY_SQL),
    (layouts.join_eav_multi_role, layouts.EAV_MULTI_ROLE_SQL),
    (layouts.filtered_sum, layouts.FILTERED_SUM_SQL),
    (layouts.sort_rows, layouts.SORT_ROWS_SQL),
    (layouts.compare_layouts, layouts.COMPARE_LAYOUTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), duckdb_over(root), sql)


def test_wide_keeps_every_spine_row(spark, small_root):
    wide = flatten.build_wide_numeric(spark, small_root)
    spine = spark.read.parquet(f"{small_root}/survey_units.parquet")
    assert wide.select("ssn").distinct().count() == spine.count()
    assert len(wide.columns) == 48


def test_filtered_sum_known_answer(spark, small_root):
    # The normalized and wide layouts give the same total for a measure without pairs.
    total = layouts.filtered_sum(spark, small_root).first()[0]
    wide = flatten.build_wide_numeric(spark, small_root)
    from pyspark.sql import functions as F
    expected = wide.where((F.col("unit") == "N1W4") & (F.col("collection_year") == 64)) \
        .agg(F.sum("blades")).first()[0]
    assert total == expected


def test_multiset_differences_brute_force(spark):
    from collections import Counter
    # Made-up answers: repeated rows, a NULL key and rows only one side has.
    base = [(1, 5), (1, 5), (2, 7), (None, 3), (4, 1)]
    answers = {"base": base, "fewer": [(1, 5), (2, 7), (None, 3), (9, 9), (9, 9)],
               "same": list(reversed(base)), "empty": []}
    frames = {k: spark.createDataFrame(v, "ssn long, obsidian_total int")
              for k, v in answers.items()}
    got = {r.layout: (r.rows, r.missing, r.extra) for r in
           layouts.multiset_differences(frames, "base", ["ssn", "obsidian_total"]).collect()}
    b = Counter(base)
    want = {k: (len(v), sum((b - Counter(v)).values()), sum((Counter(v) - b).values()))
            for k, v in answers.items()}
    assert got == want


def test_layout_storage_brute_force(spark, small_root):
    import os

    import pandas as pd

    def size(path):
        if os.path.isfile(path):
            return os.path.getsize(path)
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs)

    got = {r.layout: r for r in layouts.layout_storage(spark, small_root).collect()}
    assert set(got) == {"normalized", "wide_numeric", "wide_decoded"}
    frames = {t: pd.read_parquet(f"{small_root}/{t}.parquet") for t in layouts.NORMALIZED_TABLES}
    units = len(frames["survey_units"])
    norm = got["normalized"]
    assert norm.tables == len(frames)
    assert norm.rows == sum(len(f) for f in frames.values())
    assert norm.columns == sum(len(f.columns) for f in frames.values())
    assert norm.bytes == sum(size(f"{small_root}/{t}.parquet") for t in frames)
    assert norm.bytes_per_unit == pytest.approx(norm.bytes / units)
    wide = flatten.build_wide_numeric(spark, small_root)
    for name in ("wide_numeric", "wide_decoded"):
        r = got[name]
        assert (r.tables, r.columns, r.rows) == (1, len(wide.columns), wide.count())
        assert r.bytes > 0 and r.bytes_per_unit == pytest.approx(r.bytes / units)


def test_repeated_satellite_keys_are_reported(spark, small_root, tmp_path):
    report = flatten.build_wide(spark, small_root, decoded=True, target=str(tmp_path / "wide")).duplicate_keys
    con = duckdb_over(small_root)
    want = Counter(con.execute(" UNION ALL ".join(
        f"SELECT '{t}', ssn, count(*) FROM {t} GROUP BY ssn HAVING count(*) > 1" for t in ("unit_admin", "lithic_counts"))).fetchall())
    assert Counter(map(tuple, report.collect())) == want and want
