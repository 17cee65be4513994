"""Bringing the whole warehouse up to date from the source rows changed since the last run.

Layout under one root::

    <root>/source/<table>/       changed source rows, one folder per extract (`incremental_extract`)
    <root>/warehouse/<table>/    the eleven star tables in hash buckets of their key (`BucketedTable`)
    <root>/_commits/<id>.json    written once all tables are up to date; names what they hold and are built from

A run that stops early leaves no marker. Readers then stay on the versions of
the run before, and the next run takes up all changes since that one again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import dimensions, facts
from orderstar.operators.current import current_source
from orderstar.operators.joins import keep_keys
from orderstar.plans.merge import incremental_extract
from orderstar.plans.parallel import run_all
from orderstar.schemas import FACTS, SOURCE_KEYS, SOURCE_SCHEMAS, STAR_TABLES, WAREHOUSE_SOURCES
from orderstar.session import stored
from orderstar.sources.buckets import BucketedTable
from orderstar.sources.commits import committed_ids, latest_id, latest_marker, new_id, write_marker
from orderstar.sources.warehouse import warehouse_schema

# Star tables each of whose rows comes from one source row.
ROW_BY_ROW = {
    "dim_design": ("design", dimensions.build_dim_design),
    "dim_location": ("address", dimensions.build_dim_location),
    "dim_transaction": ("txn", dimensions.build_dim_transaction),
    "dim_payment_type": ("payment_type", dimensions.build_dim_payment_type),
    "fact_sales_order": ("sales_order", partial(facts.build_fact_sales_order, numbered=False, current=True)),
    "fact_purchase_order": ("purchase_order", partial(facts.build_fact_purchase_order, numbered=False, current=True)),
    "fact_payment": ("payment", partial(facts.build_fact_payment, numbered=False, current=True)),
}
# Star tables that add columns of a second source, and the column that leads to it.
WITH_DETAILS = {
    "dim_staff": ("staff", "department", "department_id", dimensions.build_dim_staff),
    "dim_counterparty": ("counterparty", "address", "legal_address_id", dimensions.build_dim_counterparty),
}


def _table(spark: SparkSession, root: str, table: str) -> BucketedTable:
    return BucketedTable(spark, f"{root}/warehouse/{table}", warehouse_schema(table).fieldNames()[0])


def read_refreshed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table as the last complete run left it."""
    last = latest_id(spark, root)
    if last is None:
        raise FileNotFoundError(f"no complete refresh under {root}")
    return _table(spark, root, table).read(last)


def refresh_changed(spark: SparkSession, sources: dict[str, DataFrame], lookup: DataFrame, root: str) -> DataFrame:
    """Update all warehouse tables from the changed rows of ``sources``; returns what changed in each table.

    The first run builds the tables in full. Later ones rebuild only rows
    whose source row changed, or whose department or address did. The calendar
    and the currencies are small and built anew. Columns: table_name,
    rows_before, rows_added, rows_removed, rows_after; a changed row counts as
    removed and as added.
    """
    done = latest_marker(spark, root) or {"id": None, "extracts": {}, "rows": {}}
    current, changed, extracts = {}, {}, {}

    def extract(name: str) -> None:
        folder = f"{root}/source/{name}"
        current[name] = incremental_extract(spark, sources[name], folder, SOURCE_KEYS[name])
        ids = committed_ids(spark, folder)
        fresh = [f"{folder}/run={i}" for i in ids if i > done["extracts"].get(name, "")]
        rows = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(*fresh)
        # A single extract holds one version of each row.
        changed[name] = rows if len(fresh) == 1 else current_source(rows, name)
        extracts[name] = ids[-1]

    run_all([partial(extract, name) for name in WAREHOUSE_SOURCES])
    version = new_id()
    tables = {name: _table(spark, root, name) for name in STAR_TABLES}

    def put(name: str, rows: DataFrame, keys: DataFrame | None = None) -> None:
        if latest_id(spark, tables[name].root) is None:
            tables[name].replace(rows, version)
        else:
            tables[name].swap(keys, rows, version)

    def update(name: str) -> None:
        if name in ROW_BY_ROW:
            source, build = ROW_BY_ROW[name]
            put(name, build(changed[source]))
        elif name in WITH_DETAILS:
            source, details, leads_to, build = WITH_DETAILS[name]
            key = SOURCE_KEYS[source]
            moved = changed[details].select(F.col(SOURCE_KEYS[details]).alias(leads_to))
            touched = stored(changed[source].select(key).unionByName(
                keep_keys(current[source], moved, leads_to, keep=True).select(key)).distinct(), "touched")
            put(name, build(keep_keys(current[source], touched, key, keep=True), current[details]), touched)
        elif name == "dim_currency":
            tables[name].replace(dimensions.build_dim_currency(current["currency"], lookup), version)
        else:
            covered = dimensions.calendar_bounds_covering([tables[fact].read() for fact in FACTS])
            tables[name].replace(dimensions.build_dim_date(spark, *covered), version)

    run_all([partial(update, name) for name in STAR_TABLES if name != "dim_date"])
    update("dim_date")

    def count(name: str) -> tuple[str, int, int, int, int]:
        added, removed = tables[name].count_changes(done["id"], version)
        before = done["rows"].get(name, 0)
        return name, before, added, removed, before + added - removed

    counts = run_all([partial(count, name) for name in STAR_TABLES])
    write_marker(spark, root, version, "refresh", STAR_TABLES, extra={"extracts": extracts, "rows": {c[0]: c[-1] for c in counts}})
    return spark.createDataFrame(
        counts, "table_name string, rows_before long, rows_added long, rows_removed long, rows_after long")
