"""Reading the raw extract tables and binding them to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.schemas import LOOKUP_SCHEMA, RUN_LOG_SCHEMA, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns by name, in declared order.

    A missing column or a column of another type fails at once instead of
    turning into nulls further down. Extra columns are dropped here;
    `orderstar.operators.quality.source_schema_problems` reports them.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in present:
            problems.append(f"{f.name} missing")
        elif present[f.name] != f.dataType:
            problems.append(f"{f.name} is {present[f.name].simpleString()}, not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_checked(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """A Parquet table bound to ``schema``; a missing or retyped column fails at once."""
    return conform(spark.read.parquet(path), schema, table)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw extract table stored as ``<root>/<name>.parquet``."""
    return read_checked(spark, table_path(root, name), SOURCE_SCHEMAS[name], name)


def read_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The currency-name lookup stored as ``<root>/currency_lookup.parquet``."""
    return read_checked(spark, table_path(root, "currency_lookup"), LOOKUP_SCHEMA, "currency_lookup")


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Log lines of the pipeline runs stored as ``<root>/run_log.parquet``."""
    return read_checked(spark, table_path(root, "run_log"), RUN_LOG_SCHEMA, "run_log")


def read_sources(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in names}
