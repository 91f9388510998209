"""Profile and verify a dataset: tables, columns, keys, relationships, complexity.

Profiles are computed from the data, not from a database catalog:

* one scan per table unpivots every column into (table, column, value key)
  rows that a partial aggregation consumes in the same task, giving row,
  non-null and distinct counts together however wide the table. Approximate
  mode keeps one HyperLogLog++ sketch per column; exact mode counts distinct
  keys, long text keyed by its SHA-256 so the shuffle carries at most 66 bytes
  per value;
* keys and foreign keys are declared (Parquet has none) and checked here.

The metric frames are small (one row per table or column) and are written by
:func:`profile_dataset` as one folder per metric kind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import catalog
from tessera.catalog import ForeignKey
from tessera.functions.numeric import safe_ratio
from tessera.operators.aggregate import row_counts
from tessera.session import work_dir
from tessera.sources.tables import stored_bytes, write_tables

# Text longer than this is represented by its hash when counting distinct values.
_INLINE_TEXT = 64
# Relative standard error of the HyperLogLog++ sketches: 2% keeps an estimate
# within 5% of the exact count about 99% of the time and beyond 10% essentially
# never, with sketches of a few kilobytes (a 1% sketch is four times larger).
_APPROX_RSD = 0.02


@dataclass
class Dataset:
    """A named set of readable tables plus the ones that could not be read."""

    name: str
    tables: dict[str, DataFrame]
    unreadable: dict[str, str]
    paths: dict[str, str]
    spark: SparkSession | None = None

    @property
    def session(self) -> SparkSession:
        return self.spark or next(iter(self.tables.values())).sparkSession


def open_dataset(spark: SparkSession, root: str, names: Sequence[str] = catalog.SURVEY_TABLES,
                 dataset: str = catalog.SURVEY_DATASET) -> Dataset:
    """Open every table; a table that cannot be read is recorded, not fatal."""
    tables, bad, paths = {}, {}, {}
    for name in names:
        path = catalog.table_path(root, name)
        paths[name] = path
        try:
            df = spark.read.parquet(path)
            df.schema  # resolves the footer, so a missing or corrupt file fails here
            tables[name] = df
        except (PySparkException, Py4JJavaError) as exc:
            bad[name] = str(exc).splitlines()[0][:500]
    return Dataset(dataset, tables, bad, paths, spark)


TABLE_PROFILE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("columns", T.IntegerType()), T.StructField("bytes", T.LongType()),
])


def table_profile_of(spark: SparkSession, ds: Dataset) -> DataFrame:
    """Per table: rows, top-level columns and stored bytes, ranked by rows."""
    if not ds.tables:
        return spark.createDataFrame(
            [], T.StructType([*TABLE_PROFILE_SCHEMA.fields, T.StructField("rank", T.IntegerType())]))
    meta = spark.createDataFrame(
        [(ds.name, name, "table", None, len(df.schema.fields), stored_bytes(spark, ds.paths[name]))
         for name, df in ds.tables.items()], TABLE_PROFILE_SCHEMA).drop("rows")
    rows = row_counts(ds.tables)
    out = meta.join(rows, "table_name")
    # One row per table: ranking them in a single window is trivially small.
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("table_name")))
    return out.select("dataset", "table_name", "kind", "rows", "columns", "bytes",
                      rank.cast("int").alias("rank"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and stored bytes per survey table, largest first."""
    return table_profile_of(spark, open_dataset(spark, root))


STRUCTURE_SCHEMA = "cid int, table_name string, column_name string, position int, " \
                   "data_type string, nullable boolean"


def value_key(c: Column, dtype: T.DataType) -> Column:
    """A string that is equal for two values exactly when the values are equal.

    Text compares byte for byte; long text is replaced by a prefixed SHA-256.
    Lists and structs compare element by element through their JSON form.
    """
    if isinstance(dtype, T.StringType):
        text = c
    elif isinstance(dtype, T.BinaryType):
        text = F.base64(c)
    elif isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(c)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        # 0.0 and -0.0 are one value for grouping; give them one key.
        text = F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.when(F.length(text) > _INLINE_TEXT,
                  F.concat(F.lit("h"), F.sha2(text, 256))).otherwise(F.concat(F.lit("v"), text))


_WHOLE_NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _exact_keys(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(number, text) key pair: whole numbers and dates keep their value, the rest a text key."""
    if isinstance(dtype, _WHOLE_NUMBER_TYPES):
        return c.cast("bigint"), F.lit(None).cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint"), F.lit(None).cast("string")
    return F.lit(None).cast("bigint"), value_key(c, dtype)


@dataclass(frozen=True)
class _ColumnRef:
    cid: int
    table_name: str
    field: T.StructField
    position: int


def _structure(spark: SparkSession, refs: Sequence[_ColumnRef]) -> DataFrame:
    """One row per column: id, table, name, 1-based position, type and nullability."""
    return spark.createDataFrame(
        [(r.cid, r.table_name, r.field.name, r.position, r.field.dataType.simpleString(),
          r.field.nullable) for r in refs], STRUCTURE_SCHEMA)


def _column_refs(tables: Mapping[str, DataFrame]) -> list[_ColumnRef]:
    """Every column of every table with a small integer id, the shuffle key of the counts."""
    refs = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields):
            refs.append(_ColumnRef(len(refs), name, f, i + 1))
    return refs


def _value_pairs(df: DataFrame, refs: Sequence[_ColumnRef], exact: bool) -> DataFrame:
    """Unpivot a table into (cid, n, s): one row per row and column.

    Both keys are NULL for a NULL value. Exact mode keeps whole numbers in
    ``n`` and a text key in ``s``; approximate mode puts a 64-bit hash of the
    typed value in ``n``. The rows feed a partial aggregation in the same task,
    so the unpivot never reaches a shuffle.
    """
    entries = []
    for r in refs:
        c = F.col(f"`{r.field.name}`")
        if exact:
            n, s = _exact_keys(c, r.field.dataType)
        else:
            n, s = F.when(c.isNotNull(), F.xxhash64(c)), F.lit(None).cast("string")
        entries.append(F.struct(F.lit(r.cid).alias("cid"), n.alias("n"), s.alias("s")))
    return df.select(F.inline(F.array(*entries)))


def _column_counts(tables: Mapping[str, DataFrame], refs: Sequence[_ColumnRef],
                   exact: bool) -> DataFrame:
    """Rows, non-null values and distinct values per column id, one scan per table.

    Exact mode counts each (column, key) first and then the keys per column;
    approximate mode keeps one HyperLogLog++ sketch per column (2% relative
    standard error), so what crosses the shuffle is a few kilobytes per column.
    """
    by_table: dict[str, list[_ColumnRef]] = {}
    for r in refs:
        by_table.setdefault(r.table_name, []).append(r)
    pairs = None
    for name, cols in by_table.items():
        p = _value_pairs(tables[name], cols, exact)
        pairs = p if pairs is None else pairs.unionByName(p)
    present = F.col("n").isNotNull() | F.col("s").isNotNull()
    if exact:
        per_key = pairs.groupBy("cid", "n", "s").agg(F.count(F.lit(1)).alias("c"))
        return per_key.groupBy("cid").agg(
            F.sum("c").alias("row_count"), F.sum(F.when(present, F.col("c"))).alias("non_null"),
            F.count_if(present).alias("distinct"))
    return pairs.groupBy("cid").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("n").alias("non_null"),
        F.approx_count_distinct("n", _APPROX_RSD).alias("distinct"))


COLUMN_COUNTS_SCHEMA = "table_name string, column_name string, position int, data_type string, " \
    "nullable boolean, row_count bigint, null_count bigint, null_percent double, " \
    "distinct bigint, non_null bigint"


def column_profile_of(spark: SparkSession, ds: Dataset, exact: bool) -> DataFrame:
    """One row per table and column: structure, counts and distinct values."""
    refs = _column_refs(ds.tables)
    if not refs:
        return spark.createDataFrame([], COLUMN_COUNTS_SCHEMA)
    structure = _structure(spark, refs)
    # The counts hold at most one row per column of the schemas, a size known
    # before the job runs, so they are broadcast to the structure rows.
    counts = F.broadcast(_column_counts(ds.tables, refs, exact))
    out = structure.join(counts, "cid", "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    null_count = rows - non_null
    return out.select(
        "table_name", "column_name", "position", "data_type", "nullable",
        rows.alias("row_count"), null_count.alias("null_count"),
        F.round(safe_ratio(null_count * 100, rows), 2).alias("null_percent"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        non_null.alias("non_null"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column: structure, exact null counts and an approximate distinct count."""
    prof = column_profile_of(spark, open_dataset(spark, root), exact=False)
    return prof.select(
        "table_name", "column_name", "position", "data_type", "nullable", "row_count",
        "null_count", "null_percent", F.col("distinct").alias("distinct_estimate"),
        safe_ratio("distinct", "non_null").alias("distinct_ratio"))


def _exact_columns(spark: SparkSession, ds: Dataset) -> DataFrame:
    prof = column_profile_of(spark, ds, exact=True)
    return prof.select(F.lit(ds.name).alias("dataset"), "table_name", "column_name", "position",
                       "data_type", "row_count", "null_count", "null_percent",
                       F.col("distinct").alias("distinct_count"))


def dataset_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-column profile rows of the survey dataset (no files written)."""
    return _exact_columns(spark, open_dataset(spark, root))


def shared_names_of(ds: Dataset) -> DataFrame:
    """Column names found in more than one table, with how many tables hold them."""
    names = ds.session.createDataFrame(
        [(t, f.name) for t, df in ds.tables.items() for f in df.schema.fields],
        "table_name string, column_name string")
    return names.groupBy("column_name").agg(F.count_distinct("table_name").alias("tables")) \
        .where(F.col("tables") > 1)


def shared_values(spark: SparkSession, root: str) -> DataFrame:
    """Column names present in more than one survey table."""
    return shared_names_of(open_dataset(spark, root))


def complexity_of(ds: Dataset, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Join dependency index, linked identifiers and normalization factor.

    jdi = F / (T(T-1)/2) rounded to 4 places (0 when T <= 1); lif = column names
    shared by tables; nf = 0.7 jdi + 0.3 min(T, 50)/50 from the rounded jdi.
    """
    n_tables = len(ds.tables)
    n_fk = sum(1 for fk in foreign_keys if fk.child in ds.tables and fk.parent in ds.tables)
    shared = shared_names_of(ds).agg(F.count(F.lit(1)).cast("int").alias("lif"))
    t, f = F.lit(n_tables), F.lit(n_fk)
    jdi = F.when(t <= 1, F.lit(0.0)).otherwise(F.round(f / (t * (t - 1) / 2.0), 4))
    nf = F.when(t == 0, F.lit(None).cast("double")).otherwise(
        F.round(jdi * 0.7 + F.least(t, F.lit(50)) / 50.0 * 0.3, 4))
    return shared.select(F.lit(ds.name).alias("dataset"), t.cast("int").alias("tables"),
                         f.cast("int").alias("foreign_keys"), jdi.alias("jdi"), "lif",
                         nf.alias("nf"))


def schema_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Complexity metrics of the survey dataset from its tables and declared keys."""
    return complexity_of(open_dataset(spark, root), catalog.SURVEY_FOREIGN_KEYS)


def type_distribution_of(columns: DataFrame) -> DataFrame:
    """Count and share of columns per data type, most and least common marked."""
    per_type = columns.groupBy("data_type").agg(F.count(F.lit(1)).alias("n"))
    # One row per data type: a single small window.
    w = Window.partitionBy()
    total = F.sum("n").over(w)
    return per_type.select(
        "data_type", "n", F.round(F.col("n") * 100.0 / total, 2).alias("pct"),
        total.cast("bigint").alias("total_columns"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("distinct_types"),
        (F.col("n") == F.max("n").over(w)).alias("is_most_common"),
        (F.col("n") == F.min("n").over(w)).alias("is_least_common"))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Columns per data type across the survey dataset."""
    ds = open_dataset(spark, root)
    return type_distribution_of(_structure(spark, _column_refs(ds.tables)))


def null_summary_of(columns: DataFrame) -> DataFrame:
    """Columns analysed, with nulls, all null; mean and median null percent of those with nulls."""
    has = F.col("null_count") > 0
    return columns.agg(
        F.count(F.lit(1)).alias("columns_analysed"), F.count_if(has).alias("with_nulls"),
        F.count_if((F.col("null_count") == F.col("row_count")) & (F.col("row_count") > 0))
        .alias("all_null"),
        F.avg(F.when(has, F.col("null_percent"))).alias("mean_null_pct"),
        F.median(F.when(has, F.col("null_percent"))).cast("double").alias("median_null_pct"))


def null_summary(spark: SparkSession, root: str) -> DataFrame:
    """Null summary over every column of the survey dataset."""
    ds = open_dataset(spark, root)
    return null_summary_of(column_profile_of(spark, ds, exact=False))


def cardinality_ranking_of(columns: DataFrame, k: int = 10) -> DataFrame:
    """The k columns with most distinct values and the k with fewest above one."""
    hi = columns.withColumn("position", F.row_number().over(Window.orderBy(
        F.col("distinct_count").desc(), "table_name", "column_name"))).where(F.col("position") <= k)
    lo = columns.where(F.col("distinct_count") > 1).withColumn(
        "position", F.row_number().over(Window.orderBy(
            F.col("distinct_count").asc(), "table_name", "column_name"))) \
        .where(F.col("position") <= k)
    cols = ["position", "table_name", "column_name", "distinct_count"]
    return hi.select(F.lit("highest").alias("list"), *cols).unionByName(
        lo.select(F.lit("lowest").alias("list"), *cols)) \
        .withColumn("position", F.col("position").cast("int"))


def cardinality_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Ten columns with most distinct values, and ten with the fewest above one."""
    return cardinality_ranking_of(dataset_columns(spark, root))


def relationship_profile_of(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey],
                            subset: Sequence[str] | None = None) -> DataFrame:
    """Per foreign key: child rows, null keys, orphans and the largest fan-out.

    The child is first counted per key value (partial aggregation collapses a
    hot key), then matched against the parent's distinct keys.
    """
    wanted = None if subset is None else {s.lower() for s in subset}
    parts = []
    for fk in foreign_keys:
        if wanted is not None and (fk.child.lower() not in wanted or fk.parent.lower() not in wanted):
            continue
        if fk.child not in tables or fk.parent not in tables:
            continue
        per_key = tables[fk.child].groupBy(F.col(fk.column).alias("__k")) \
            .agg(F.count(F.lit(1)).alias("__n"))
        parents = tables[fk.parent].select(F.col(fk.parent_column).alias("__k")) \
            .where(F.col("__k").isNotNull()).distinct().withColumn("__p", F.lit(True))
        joined = per_key.join(parents, "__k", "left")
        matched = F.col("__p").isNotNull()
        parts.append(joined.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0))
            .cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("__k").isNotNull() & ~matched, F.col("__n"))),
                       F.lit(0)).cast("bigint").alias("orphans"),
            F.coalesce(F.max(F.when(matched, F.col("__n"))), F.lit(0)).cast("bigint")
            .alias("max_fanout")).select(F.lit(fk.label).alias("edge"), "*"))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "edge string, child_rows bigint, null_keys bigint, "
                                         "orphans bigint, max_fanout bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationship_profile(spark: SparkSession, root: str,
                         subset: Sequence[str] | None = None) -> DataFrame:
    """Measure each declared foreign key of the survey dataset."""
    ds = open_dataset(spark, root)
    return relationship_profile_of(ds.tables, catalog.SURVEY_FOREIGN_KEYS, subset)


def key_profile_of(ds: Dataset, primary_keys: Mapping[str, str],
                   foreign_keys: Sequence[ForeignKey],
                   coded: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table: declared key, whether it holds, foreign-key degrees, coded share."""
    spark = next(iter(ds.tables.values())).sparkSession
    meta, checks = [], []
    for name, df in ds.tables.items():
        key = primary_keys.get(name)
        out_deg = sum(1 for fk in foreign_keys if fk.child == name)
        in_deg = sum(1 for fk in foreign_keys if fk.parent == name)
        n_cols = len(df.schema.fields)
        share = len([c for c in coded.get(name, ()) if c in df.columns]) / n_cols if n_cols else None
        meta.append((name, key, out_deg, in_deg, share))
        if key:
            # Keys counted once each (a hot key collapses map-side), then the
            # repeated ones counted: a scalar subquery of one row.
            repeated = df.groupBy(key).count().where(F.col("count") > 1) \
                .select(F.count(F.lit(1))).scalar()
            nulls = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"))
            checks.append(nulls.select(
                F.lit(name).alias("table_name"),
                ((repeated == 0) & (F.col("nulls") == 0)).alias("key_holds")))
    base = spark.createDataFrame(meta, "table_name string, primary_key string, outgoing int, "
                                       "incoming int, coded_share double")
    if checks:
        held = checks[0]
        for c in checks[1:]:
            held = held.unionByName(c)
        base = base.join(held, "table_name", "left")
    else:
        base = base.withColumn("key_holds", F.lit(None).cast("boolean"))
    return base.select("table_name", "primary_key", "key_holds", "outgoing", "incoming",
                       "coded_share")


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys, whether they hold, foreign-key degrees and coded share per table."""
    return key_profile_of(open_dataset(spark, root), catalog.SURVEY_PRIMARY_KEYS,
                          catalog.SURVEY_FOREIGN_KEYS, catalog.SURVEY_CODED_COLUMNS)


def verify_populated_of(spark: SparkSession, ds: Dataset, names: Sequence[str],
                        min_tables: int) -> DataFrame:
    """Per table (rows, populated) plus a '*' summary row for the whole dataset.

    A table that cannot be read counts -1 rows and fails the summary; a single
    empty table fails only its own row.
    """
    readable = {n: ds.tables[n] for n in names if n in ds.tables}
    per = spark.createDataFrame([(n, -1) for n in names if n not in ds.tables],
                                "table_name string, rows bigint")
    if readable:
        per = row_counts(readable).unionByName(per)
    per = per.withColumn("populated", F.col("rows") > 0)
    was_read = F.col("rows") >= 0
    summary = per.agg(
        F.sum(F.when(was_read, F.col("rows"))).alias("total"),
        F.count_if(was_read).alias("counted"), F.count_if(~was_read).alias("failed")
    ).select(F.lit("*").alias("table_name"),
             F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("rows"),
             ((F.col("counted") >= min_tables) & (F.coalesce(F.col("total"), F.lit(0)) > 0)
              & (F.col("failed") == 0)).alias("populated"))
    return per.unionByName(summary)


def verify_populated(spark: SparkSession, root: str, min_tables: int = 12) -> DataFrame:
    """Check the survey dataset has enough tables, rows in total and no failed count."""
    names = catalog.SURVEY_TABLES
    return verify_populated_of(spark, open_dataset(spark, root, names), names, min_tables)


STATUS_SCHEMA = "dataset string, table_name string, status string, error string"


def profile_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Profile every survey table and save table, column and complexity metrics.

    A table that cannot be read gets a status row and is skipped. Returns the
    exact per-column rows.
    """
    ds = open_dataset(spark, root)
    target = target or work_dir(spark, "profile")
    status = spark.createDataFrame(
        [(ds.name, n, "ok", None) for n in ds.tables]
        + [(ds.name, n, "unreadable", e) for n, e in ds.unreadable.items()], STATUS_SCHEMA)
    outputs = {
        "status": status,
        "table_profile": table_profile_of(spark, ds),
        "column_profile": _exact_columns(spark, ds),
        "schema_complexity": complexity_of(ds, catalog.SURVEY_FOREIGN_KEYS),
    }
    write_tables(outputs, target)
    return spark.read.parquet(f"{target}/column_profile")
