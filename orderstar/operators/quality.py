"""Checks run before a load and audits of the raw extracts.

The warehouse declares primary keys, required columns and 24 foreign keys;
the load refuses a star set unless all three checks come back empty. The
checks are plain aggregations and anti-joins, so they scale with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.columns import is_invalid_iso_date
from orderstar.operators.current import current_source
from orderstar.operators.joins import bounded_broadcast
from orderstar.plans.star import build_star, read_extract, star_from_folder
from orderstar.schemas import (
    EXTRACT_TABLES, FACTS, FOREIGN_KEYS, LOOKUP_SCHEMA, SOURCE_KEYS, SOURCE_SCHEMAS, STAR_KEYS,
    required_columns,
)
from orderstar.session import stored
from orderstar.sources.tables import read_source, table_path


# Dimensions that stay small while the facts grow.
FEW_ROWS = ("dim_date", "dim_currency", "dim_payment_type")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def key_text(c: Column) -> Column:
    """A key value as text; dates print as yyyy-MM-dd."""
    return c.cast("string")


# ------------------------------------------------------------------ star checks

def primary_key_problems(star: dict[str, DataFrame]) -> DataFrame:
    """Key values that are null or held by more than one row, per star table."""
    parts = []
    for table in sorted(star):
        key = STAR_KEYS[table]
        g = star[table].groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(g.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
            F.lit(table).alias("table_name"), key_text(F.col(key)).alias("key_value"),
            F.col("row_count").cast("long")))
    return _union(parts)


def null_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Null count of every required column of every star table, zero counts included.

    One aggregate per table counts all its columns in a single pass.
    """
    parts = []
    for table in sorted(star):
        cols = required_columns(table)
        counts = star[table].agg(*[
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "null_count").select(
            F.lit(table).alias("table_name"), "column_name",
            F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count")))
    return _union(parts)


def foreign_key_orphans(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign key has no row in its dimension.

    Each key is checked in its own type by an anti-join that reads two columns
    of its fact, so facts should be stored tables. Dates, currencies and
    payment types repeat in many fact rows and are broadcast while they are
    few; the other dimensions are joined as the planner sees fit, and adaptive
    execution splits a value that dominates a fact.
    """
    few = {d: bounded_broadcast(star[d].select(STAR_KEYS[d])) for d in FEW_ROWS}
    parts = []
    for fk in FOREIGN_KEYS:
        keys = few.get(fk.dimension, star[fk.dimension]).select(F.col(fk.dimension_key).alias("__key"))
        used = star[fk.fact].select(F.col(fk.fact_id).alias("source_id"), F.col(fk.column).alias("__value"))
        orphans = used.where(F.col("__value").isNotNull()).join(keys, F.col("__value") == F.col("__key"), "left_anti")
        parts.append(orphans.select(F.lit(fk.fact).alias("fact_table"), F.lit(fk.column).alias("fk_column"),
                                    "source_id", key_text(F.col("__value")).alias("value")))
    return _union(parts)


# ------------------------------------------------------------------ raw audits

def invalid_dates(sales_order: DataFrame, purchase_order: DataFrame, payment: DataFrame,
                  current: bool = False) -> DataFrame:
    """Agreed and payment dates whose text is not a real yyyy-MM-dd date (nulls excluded).

    ``current`` says that the tables hold current rows only, which saves a shuffle of each.
    """
    checks = [
        ("sales_order", sales_order, "sales_order_id", ("agreed_delivery_date", "agreed_payment_date")),
        ("purchase_order", purchase_order, "purchase_order_id", ("agreed_delivery_date", "agreed_payment_date")),
        ("payment", payment, "payment_id", ("payment_date",)),
    ]
    parts = []
    for table, df, key, cols in checks:
        invalid = F.array_compact(F.array(*[
            F.when(is_invalid_iso_date(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")))
            for c in cols]))
        parts.append((df if current else current_source(df, table)).select(
            F.lit(table).alias("table_name"), F.col(key).alias("source_id"), F.inline(invalid)))
    return _union(parts)


def source_key_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct ids, repeated ids, amended ids and identical extra rows of one raw table.

    Versions of an id are its distinct whole rows (null equal to null). One
    exchange on the id serves both the row count and the distinct-version
    count per id; the final one-row aggregate combines partial results.
    """
    key = SOURCE_KEYS.get(table, df.columns[0])
    per_id = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct(*[F.col(c) for c in df.columns])).alias("n_versions"))
    return per_id.agg(
        F.sum("n_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.sum(F.when(F.col("n_rows") > 1, 1).otherwise(0)).cast("long").alias("repeated_ids"),
        F.sum(F.when(F.col("n_versions") > 1, 1).otherwise(0)).cast("long").alias("amended_ids"),
        (F.sum("n_rows") - F.sum("n_versions")).cast("long").alias("identical_extra_rows"),
    ).select(F.lit(table).alias("table_name"), "*").fillna(0)


def schema_problems(tables: dict[str, T.StructType], expected: dict[str, T.StructType]) -> list[tuple]:
    """Missing, unexpected and wrongly typed columns per table (names compared exactly)."""
    out = []
    for name in sorted(expected):
        want = {f.name: f.dataType for f in expected[name].fields}
        have = {f.name: f.dataType for f in tables[name].fields} if name in tables else {}
        for col_name, typ in want.items():
            if col_name not in have:
                out.append((name, col_name, "missing", None))
            elif have[col_name] != typ:
                out.append((name, col_name, "wrong_type", have[col_name].simpleString()))
        for col_name, typ in have.items():
            if col_name not in want:
                out.append((name, col_name, "unexpected", typ.simpleString()))
    return out


SCHEMA_PROBLEM_COLUMNS = "table_name string, column_name string, problem string, found_type string"


class SourceSchemaError(ValueError):
    """Raised to stop a transform when a raw table does not have its declared schema."""


def expected_source_schemas() -> dict[str, T.StructType]:
    out = {n: SOURCE_SCHEMAS[n] for n in EXTRACT_TABLES}
    out["currency_lookup"] = LOOKUP_SCHEMA
    return out


def check_source_schemas(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Schema problems of the given tables as a DataFrame (empty when all conform)."""
    rows = schema_problems({n: df.schema for n, df in tables.items()}, expected_source_schemas())
    return spark.createDataFrame(rows, SCHEMA_PROBLEM_COLUMNS)


def require_source_schemas(tables: dict[str, DataFrame]) -> None:
    """Stop with `SourceSchemaError` when any table has a schema problem."""
    rows = schema_problems({n: df.schema for n, df in tables.items()}, expected_source_schemas())
    if rows:
        raise SourceSchemaError("; ".join(f"{t}.{c}: {p}" for t, c, p, _ in rows))


# ------------------------------------------------------------ query entry points

def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated primary keys in the eleven star tables."""
    return primary_key_problems(star_from_folder(spark, root))


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Null counts in every required star column."""
    return null_counts(star_from_folder(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign key has no dimension row, for the 24 declared keys."""
    sources, lookup = read_extract(spark, root)
    star = build_star(spark, sources, lookup, numbered=False)
    for fact in FACTS:
        keys = [fk for fk in FOREIGN_KEYS if fk.fact == fact]
        star[fact] = stored(star[fact].select(keys[0].fact_id, *[fk.column for fk in keys]), f"{fact}-keys")
    return foreign_key_orphans(star)


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw table, its current rows and the rows of the star table built from it."""
    sources, lookup = read_extract(spark, root)
    star = build_star(spark, sources, lookup, numbered=False)
    pairs = [("address", "dim_location"), ("counterparty", "dim_counterparty"),
             ("currency", "dim_currency"), ("design", "dim_design"), ("staff", "dim_staff"),
             ("txn", "dim_transaction"), ("sales_order", "fact_sales_order"),
             ("purchase_order", "fact_purchase_order"), ("payment", "fact_payment")]
    parts = []
    for src, dst in pairs:
        key = SOURCE_KEYS[src]
        none = F.lit(None).cast("long")
        parts.append(sources[src].agg(
            F.count(F.lit(1)).alias("source_rows"), F.countDistinct(key).alias("current_rows"),
        ).select(F.lit(src).alias("source_table"), F.lit(dst).alias("star_table"),
                 "source_rows", "current_rows", none.alias("star_rows")))
        parts.append(star[dst].agg(F.count(F.lit(1)).alias("star_rows")).select(
            F.lit(src).alias("source_table"), F.lit(dst).alias("star_table"),
            none.alias("source_rows"), none.alias("current_rows"), "star_rows"))
    return _union(parts).groupBy("source_table", "star_table").agg(
        *[F.max(c).cast("long").alias(c) for c in ("source_rows", "current_rows", "star_rows")])


def date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of date text that is not a real yyyy-MM-dd date."""
    return invalid_dates(read_source(spark, root, "sales_order"), read_source(spark, root, "purchase_order"),
                         read_source(spark, root, "payment"))


def source_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ids per raw table, split into identical repeats and amended versions."""
    return _union([source_key_profile(read_source(spark, root, t), t) for t in EXTRACT_TABLES])


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Schema problems of the raw tables stored under ``root`` (none for conforming tables)."""
    tables = {n: spark.read.parquet(table_path(root, n)) for n in (*EXTRACT_TABLES, "currency_lookup")}
    return check_source_schemas(spark, tables)


def latest_version_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales orders reduced to their newest version per id."""
    return current_source(read_source(spark, root, "sales_order"), "sales_order")
