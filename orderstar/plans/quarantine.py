"""Loading what meets the warehouse's constraints and setting the rest aside.

`orderstar.plans.jobs.load` rejects a whole set for one bad row. Here each row
is judged for itself: rows without a problem replace the warehouse's contents,
the others go, whole and with all their problems, to a quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.dimensions import build_dim_date, calendar_bounds_covering
from orderstar.operators.quality import foreign_key_orphans
from orderstar.plans.jobs import refresh_warehouse
from orderstar.plans.parallel import run_all
from orderstar.plans.star import build_star, read_extract
from orderstar.schemas import DIMENSIONS, FACTS, FOREIGN_KEYS, STAR_KEYS, required_columns
from orderstar.session import stored, work_dir
from orderstar.sources.commits import new_id
from orderstar.sources.tables import read_source
from orderstar.sources.warehouse import FileWarehouse

PROBLEMS = "__problems"
FACT_IDS = {fk.fact: fk.fact_id for fk in FOREIGN_KEYS}


def _problem(column: Column | str, reason: str) -> Column:
    name = F.lit(column) if isinstance(column, str) else column
    return F.struct(name.alias("column_name"), F.lit(reason).alias("reason"))


def _missing(df: DataFrame, table: str) -> Column:
    """The required columns that are null in a row, as problems."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), _problem(c, "missing_value")) for c in required_columns(table) if c in df.columns]))


def judged_dimension(df: DataFrame, table: str) -> DataFrame:
    """A dimension with each row's problems: its key is repeated, or a required column is null."""
    key = STAR_KEYS[table]
    repeated = df.groupBy(F.col(key).alias("__key")).count().where("count > 1").select("__key")
    twice = F.when(F.col("__key").isNotNull(), F.array(_problem(key, "repeated_key"))).otherwise(F.array())
    return df.join(repeated, F.col(key) == F.col("__key"), "left").select(
        *df.columns, F.concat(_missing(df, table), twice).alias(PROBLEMS))


def judged_fact(df: DataFrame, table: str, orphans: DataFrame) -> DataFrame:
    """A fact with each row's problems: a required column is null, or a key is among ``orphans``."""
    unknown = orphans.where(F.col("fact_table") == table).groupBy("source_id").agg(
        F.collect_set(_problem(F.col("fk_column"), "unknown_key")).alias("__unknown"))
    return df.join(unknown, F.col(FACT_IDS[table]).eqNullSafe(F.col("source_id")), "left").select(
        *df.columns, F.concat(_missing(df, table), F.coalesce("__unknown", F.array())).alias(PROBLEMS))


def _passing(judged: DataFrame) -> DataFrame:
    return judged.where(F.size(PROBLEMS) == 0).drop(PROBLEMS)


def load_passing(star: dict[str, DataFrame], warehouse: FileWarehouse, quarantine: str) -> DataFrame:
    """Replace the warehouse's tables with the rows that pass and write the others under ``quarantine``.

    ``star`` holds stored tables. A key of a fact must name a dimension row that
    is loaded, so a dimension row set aside takes the fact rows that name it
    along. Returns table_name, row_key, column_name and reason, each once.
    """
    judged = dict(zip(DIMENSIONS, run_all(
        [lambda t=t: stored(judged_dimension(star[t], t), f"judged-{t}") for t in DIMENSIONS])))
    loaded = {t: _passing(judged[t]) for t in DIMENSIONS}
    orphans = stored(foreign_key_orphans(loaded | {t: star[t] for t in FACTS}), "unknown-keys")
    judged |= zip(FACTS, run_all(
        [lambda t=t: stored(judged_fact(star[t], t, orphans), f"judged-{t}") for t in FACTS]))

    def set_aside(table: str) -> DataFrame:
        path = f"{quarantine}/{table}"
        judged[table].where(F.size(PROBLEMS) > 0).withColumnRenamed(PROBLEMS, "problems").write.parquet(path)
        key = FACT_IDS.get(table, STAR_KEYS[table])
        return warehouse.spark.read.parquet(path).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.inline("problems"))

    reasons = run_all([lambda t=t: set_aside(t) for t in judged])
    refresh_warehouse(warehouse, {t: _passing(df) for t, df in judged.items()}, new_id())
    return reduce(DataFrame.unionByName, reasons).distinct()


def stored_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables built from the tables under ``root``, stored, with a calendar that covers every fact date."""
    sources, lookup = read_extract(spark, root)
    sources["payment_type"] = read_source(spark, root, "payment_type")
    star = build_star(spark, sources, lookup, numbered=False)
    names = [t for t in star if t != "dim_date"]
    star |= zip(names, run_all([lambda t=t: stored(star[t], t) for t in names]))
    star["dim_date"] = build_dim_date(spark, *calendar_bounds_covering([star[t] for t in FACTS]))
    return star


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the star rows that meet every constraint into a new warehouse; returns why the others were set aside."""
    warehouse = FileWarehouse(spark, work_dir(spark, "warehouse"))
    return load_passing(stored_star(spark, root), warehouse, work_dir(spark, "quarantine"))
