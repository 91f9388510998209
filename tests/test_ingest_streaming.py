"""Loading, extraction, metric files and the unit-version upsert."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import catalog
from tessera.plans import ingest
from tessera.sources import metrics
from tessera.sources.metrics import discover_metric_files, read_metric_files, write_metrics
from tessera.streaming import upsert
from tests.oracle import assert_same_rows, duckdb_over, spark_rows


def test_load_skip_force_and_resume(spark, small_root, tmp_path):
    target = str(tmp_path / "loaded")
    names = ("survey_units", "unit_admin", "code_lookups")
    first = {r.table_name: r for r in ingest.load_survey_tables(spark, small_root, target,
                                                                 tables=names).collect()}
    assert {r.action for r in first.values()} == {"loaded"}
    again = {r.table_name: r.action for r in ingest.load_survey_tables(
        spark, small_root, target, tables=names).collect()}
    assert set(again.values()) == {"skipped"}
    forced = ingest.load_survey_tables(spark, small_root, target, force=True, tables=names)
    assert {r.action for r in forced.collect()} == {"loaded"}
    # A write that stopped midway leaves no _SUCCESS marker; the rerun reloads it.
    os.remove(f"{target}/unit_admin/_SUCCESS")
    resumed = {r.table_name: r.action for r in ingest.load_survey_tables(
        spark, small_root, target, tables=names).collect()}
    assert resumed == {"survey_units": "skipped", "unit_admin": "loaded",
                       "code_lookups": "skipped"}
    for t in names:
        src = spark.read.parquet(catalog.table_path(small_root, t))
        dst = spark.read.parquet(f"{target}/{t}")
        assert spark_rows(src) == spark_rows(dst)
        assert first[t].rows == src.count()


def test_load_reports_unreadable_source(spark, small_root, tmp_path):
    root = str(tmp_path / "src")
    os.makedirs(root)
    shutil.copy(catalog.table_path(small_root, "survey_units"), f"{root}/survey_units.parquet")
    # A table whose file does not match its declared schema.
    spark.createDataFrame([(1,)], "ssn string").write.parquet(f"{root}/unit_admin.parquet")
    out = {r.table_name: r for r in ingest.load_survey_tables(
        spark, root, str(tmp_path / "t"),
        tables=("survey_units", "unit_admin", "lithic_counts")).collect()}
    assert out["survey_units"].action == "loaded"
    assert out["unit_admin"].action == "failed" and out["unit_admin"].rows is None
    assert out["lithic_counts"].action == "failed"


def test_extract_binds_schema_as_identifier(spark, small_root):
    got = ingest.extract_northern_units(spark, small_root, schema="legacy_survey")
    assert_same_rows(got, duckdb_over(small_root), ingest.NORTHERN_UNITS_SQL)


@pytest.mark.parametrize("schema", ["legacy survey", "odd.name", "it's", "x; DROP TABLE y"])
def test_extract_odd_schema_names_fail_cleanly(spark, small_root, schema):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        ingest.extract_northern_units(spark, small_root, schema=schema).collect()


def test_metric_files_round_trip(spark, root, tmp_path):
    folder = str(tmp_path / "m")
    out = ingest.write_table_metrics(spark, root, folder)
    assert_same_rows(out, duckdb_over(root), ingest.TABLE_METRICS_FILES_SQL)
    stats = catalog.read_table(spark, root, "table_stats")
    back = read_metric_files(spark, folder, ["table_metrics", "metrics"], "bench_",
                             schemas={"table_metrics": stats.schema})["table_metrics"]
    assert spark_rows(back.select(*stats.columns)) == spark_rows(stats)
    assert back.where(F.col("source_dataset") != F.col("dataset")).count() == 0


def test_metric_files_tricky_text(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks, outer spaces, empty text and nulls.
    rows = [("d1", 'a "quoted", text', "line1\nline2"), ("d1", None, ""), ("d2", " padded ", None)]
    df = spark.createDataFrame(rows, "dataset string, a string, b string")
    folder = str(tmp_path / "m")
    files = {r.dataset: r for r in write_metrics(df, "notes", folder).collect()}
    assert files["d1"].rows == 2 and files["d2"].file_name == "d2_notes.csv"
    back = read_metric_files(spark, folder, ["notes"], schemas={"notes": df.schema})["notes"]
    assert spark_rows(back.select("dataset", "a", "b")) == spark_rows(df)
    write_metrics(df.where("b is null"), "notes", folder)  # replaces the file of d2 alone
    assert spark_rows(read_metric_files(spark, folder, ["notes"], schemas={"notes": df.schema})["notes"]
                      .select("dataset", "a", "b")) == spark_rows(df)
    assert write_metrics(df.where("false"), "notes", str(tmp_path / "empty")).count() == 0


def test_new_metric_files_take_no_replacing(spark, tmp_path, monkeypatch):
    replaced, folder = [], str(tmp_path / "m")
    replace = metrics._replace
    monkeypatch.setattr(metrics, "_replace", lambda *a: (replaced.append(a[2].getName()), replace(*a)))
    df = spark.createDataFrame([(f"d{i}", i) for i in range(40)], "dataset string, n long")  # made-up figures
    write_metrics(df, "notes", folder)
    assert replaced == []
    write_metrics(df.where("n = 7").selectExpr("dataset", "n + 1 AS n"), "notes", folder)
    assert replaced == ["d7_notes.csv"]
    rows = read_metric_files(spark, folder, ["notes"], schemas={"notes": df.schema})["notes"].collect()
    assert sorted(r.n for r in rows) == sorted([*range(7), 8, *range(8, 40)])


def test_many_metric_files_are_listed_together(spark, tmp_path):
    # Made-up figures; files of a longer kind and JSON beside CSV must stay out.
    for i in range(40):
        (tmp_path / f"d{i}_runs.csv").write_text(f"n\n{i}\n")
        (tmp_path / f"e{i}_runs.json").write_text(f'{{"n": {i}}}\n')
    (tmp_path / "d1_runs.json").write_text('{"n": 500}\n')
    (tmp_path / "d1_old_runs.csv").write_text("n\n600\n")
    schemas = dict.fromkeys(("runs", "old_runs"), T.StructType().add("n", "long"))
    frames = read_metric_files(spark, str(tmp_path), ["runs", "old_runs"], schemas=schemas)
    assert sorted(r.n for r in frames["runs"].collect()) == sorted([*range(40)] * 2)
    assert [r.n for r in frames["old_runs"].collect()] == [600]


def test_json_documents_and_lines_are_read(spark, tmp_path, caplog):
    files = {"a": '[\n  {\n    "n": 1\n  },\n  {"n": 2}\n]', "b": '{\n  "n": 3\n}', "c": '{"n": 4}\n{"n": 5}\n', "d": '{broken\n"n"'}
    for name, text in files.items():
        (tmp_path / f"{name}_runs.json").write_text(text)
    rows = read_metric_files(spark, str(tmp_path), ["runs"])["runs"].collect()
    assert sorted((r.source_dataset, r.n) for r in rows) == [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 5)]
    assert "d_runs.json" in caplog.text


def test_discovery_prefers_longest_kind_and_csv(spark, tmp_path):
    folder = tmp_path / "m"
    folder.mkdir()
    for name in ["db1_table_metrics.csv", "db1_table_metrics.json", "db2_metrics.json",
                 "notes.txt", "db3_unknown.csv"]:
        (folder / name).write_text("a\n1\n")
    found = discover_metric_files(spark, str(folder), ["metrics", "table_metrics"])
    got = {(f.dataset, f.kind, f.fmt) for f in found}
    assert got == {("db1", "table_metrics", "csv"), ("db2", "metrics", "json")}


def _versions(spark, rows):
    return spark.createDataFrame(rows, catalog.SURVEY_SCHEMAS["unit_versions"])


def test_upsert_order_and_split_do_not_matter(spark, small_root, tmp_path):
    versions = catalog.read_table(spark, small_root, "unit_versions")
    whole = spark_rows(upsert.upsert_unit_versions(spark, small_root, str(tmp_path / "a")))
    parts = versions.randomSplit([0.3, 0.3, 0.4], seed=7)
    state = str(tmp_path / "b")
    for p in reversed(parts):
        upsert.upsert_batch(spark, state, p)
    upsert.upsert_batch(spark, state, parts[1])  # a batch applied twice changes nothing
    assert spark_rows(upsert.current_state(spark, state)) == whole


def test_upsert_late_rows_never_win(spark, tmp_path):
    t0 = dt.datetime(2021, 5, 1)
    # Made-up versions: a newer load, then a late row stamped earlier, then a repeat.
    new = (2, "field_notes", 9, None, "New", "A", "N1W4", 100, 200, 64, 5, t0)
    late = (1, "lab_catalog", 9, None, "Late", "B", "N1W4", 100, 200, 64, 5,
            t0 - dt.timedelta(days=3))
    state = str(tmp_path / "s")
    upsert.upsert_batch(spark, state, _versions(spark, [new]))
    upsert.upsert_batch(spark, state, _versions(spark, [late, new]))
    r = upsert.current_state(spark, state).first()
    assert (r.site, r.record_id, r.versions) == ("New", 2, 2)


def test_upsert_uncommitted_generation_is_ignored(spark, tmp_path):
    t0 = dt.datetime(2021, 5, 1)
    row = (1, "field_notes", 3, None, "S", "A", "N1W4", 1, 2, 64, 5, t0)
    state = str(tmp_path / "s")
    upsert.upsert_batch(spark, state, _versions(spark, [row]))
    gen = upsert.upsert_batch(spark, state, _versions(spark, [row]))
    os.remove(f"{state}/generation={gen:08d}/seen/_SUCCESS")
    assert upsert.latest_generation(spark, state) == gen - 1
    assert upsert.current_state(spark, state).count() == 1


def test_stream_applies_arriving_files(spark, small_root, tmp_path):
    versions = catalog.read_table(spark, small_root, "unit_versions")
    incoming = str(tmp_path / "incoming")
    for i, part in enumerate(versions.randomSplit([0.5, 0.5], seed=3)):
        part.write.mode("append").parquet(incoming)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    q = upsert.run_upsert_stream(spark, incoming, state, ckpt, max_files_per_trigger=1)
    q.awaitTermination(300)
    whole = spark_rows(upsert.upsert_unit_versions(spark, small_root, str(tmp_path / "w")))
    assert spark_rows(upsert.current_state(spark, state)) == whole
    # A restart with nothing new leaves the state as it is.
    q = upsert.run_upsert_stream(spark, incoming, state, ckpt)
    q.awaitTermination(300)
    assert spark_rows(upsert.current_state(spark, state)) == whole
