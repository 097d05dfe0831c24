"""Declared lookup tables and their loading from a folder of ``schema.table.csv`` files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlake.sources.csv import read_csv_by_header
from shiftlake.sources.folders import list_folder

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in cols])


# Declared lookup tables: schema, primary key, not-null columns, text length limits.
LOOKUP_TABLES = {
    "web.termlist": dict(
        schema=_schema(("term", S, True), ("expansion", S, True), ("description", S, True), ("isprimary", S, True)),
        key=(), not_null=(), lengths={},
    ),
    "web.pulsefilelist": dict(
        schema=_schema(
            ("id", I, False), ("accnum", I, True), ("mfg", S, True), ("exptype", S, True),
            ("dimension", S, True), ("file", S, True), ("name", S, True),
        ),
        key=("id",), not_null=("id",), lengths={},
    ),
    "meta.c13peakcount": dict(
        schema=_schema(("id", I, False), ("accession", S, True), ("peakcount", I, True)),
        key=("id",), not_null=(), lengths={"accession": 10},
    ),
    "meta.h1peakcount": dict(
        schema=_schema(("id", I, False), ("accession", S, True), ("peakcount", I, True)),
        key=(), not_null=(), lengths={"accession": 10},
    ),
    "meta.monoisotopic_mol_masses": dict(
        schema=_schema(("formula", S, False), ("c_isotope", I, False), ("n_isotope", I, False), ("mass", D, True)),
        key=("formula", "c_isotope", "n_isotope"), not_null=("formula", "c_isotope", "n_isotope"), lengths={},
    ),
}

FILE_NAME = re.compile(r"^([A-Za-z0-9_]+)\.([A-Za-z0-9_]+)\.csv$")


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def constraint_violations(table: str, df: DataFrame, spec: dict) -> DataFrame:
    """(table, constraint, key, rows) for not-null, primary-key and length violations."""
    def key_text(cols):
        return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    parts = []
    if spec["not_null"]:
        missing = None
        for c in spec["not_null"]:
            missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
        parts.append(
            df.where(missing).groupBy(key_text(spec["not_null"]).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("not null").alias("constraint"), "key", "rows")
        )
    if spec["key"]:
        complete = None
        for c in spec["key"]:
            complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
        parts.append(
            df.where(complete).groupBy(key_text(spec["key"]).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(F.lit("primary key").alias("constraint"), "key", "rows")
        )
    ident = spec["key"] or tuple(spec["schema"].fieldNames()[:1])
    for column, limit in spec["lengths"].items():
        parts.append(
            df.where(F.length(column) > limit).groupBy(key_text(ident).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("length").alias("constraint"), "key", "rows")
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table).alias("table"), "constraint", "key", F.col("rows").cast("bigint"))


class LookupLoad:
    """Lookup CSVs of one folder bound to the declared tables.

    ``status`` per file is 'loaded', 'bad name', 'unknown table' or 'failed'
    (a value that does not cast, a constraint violation when
    ``enforce_constraints``), or a record with a wrong number of fields.
    Failed tables keep no rows.
    """

    def __init__(self, spark: SparkSession, folder: str, tables=None, enforce_constraints: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = tables or LOOKUP_TABLES
        self.enforce = enforce_constraints
        self.report_rows: list[tuple] = []
        self.loaded: dict[str, DataFrame] = {}
        self.violations: list[DataFrame] = []
        for name in sorted(name for name, _ in list_folder(spark, self.folder)):
            self._load(name)

    def _load(self, file_name: str) -> None:
        m = FILE_NAME.match(file_name)
        if not m:
            self.report_rows.append((file_name, None, "bad name", 0))
            return
        table = f"{m.group(1)}.{m.group(2)}"
        spec = self.tables.get(table)
        if spec is None:
            self.report_rows.append((file_name, table, "unknown table", 0))
            return
        bound = read_csv_by_header(self.spark, f"{self.folder}/{file_name}", spec["schema"])
        if bound.bad_values.first()["bad"] > 0:
            self.report_rows.append((file_name, table, "failed", 0))
            return
        rows = bound.df
        violations = constraint_violations(table, rows, spec)
        if violations is not None:
            self.violations.append(violations)
            if self.enforce and not violations.isEmpty():
                self.report_rows.append((file_name, table, "failed", 0))
                return
        self.loaded[table] = rows
        self.report_rows.append((file_name, table, "loaded", rows.count()))

    @property
    def failed(self) -> set[str]:
        """Tables whose CSV was rejected."""
        return {table for _, table, status, _ in self.report_rows if status == "failed"}

    def report(self) -> DataFrame:
        schema = "file string, table string, status string, rows bigint"
        return self.spark.createDataFrame(self.report_rows, schema)

    def table(self, name: str) -> DataFrame:
        """Rows of a declared table: its loaded CSV, else empty with the declared schema."""
        if name in self.loaded:
            return self.loaded[name]
        return empty_table(self.spark, self.tables[name]["schema"])

    def violation_report(self) -> DataFrame:
        schema = "table string, constraint string, key string, rows bigint"
        out = self.spark.createDataFrame([], schema)
        for v in self.violations:
            out = out.unionByName(v)
        return out


def lookup_tables_load(load: LookupLoad, store: str) -> DataFrame:
    """Write every declared lookup table under ``store`` and report its rows.

    Each table is replaced by its CSV's rows; tables without a file or with a
    header-only file are written empty with their declared schema. A table
    whose CSV failed is not written, so that its previous version stays; its
    report counts 0 rows, and ``load.report()`` names it.
    """
    rows = []
    for name in load.tables:
        if name in load.failed:
            rows.append((name, 0))
            continue
        df = load.table(name)
        df.write.mode("errorifexists").parquet(f"{store.rstrip('/')}/{name}")
        rows.append((name, load.spark.read.parquet(f"{store.rstrip('/')}/{name}").count()))
    return load.spark.createDataFrame(rows, "table string, rows bigint")
