"""The three pipeline jobs: extract to a raw snapshot, transform to a star set, load a warehouse.

    source database --ingest--> raw snapshot + marker --transform--> star set + marker --load--> warehouse

Each job resolves its input once, does its work as Spark writes, and
publishes a marker only when every table of its output is written. The
driver handles names, ids, markers and row counts, never rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.operators import quality
from orderstar.operators.facts import RECORD_IDS, build_fact_payment, numbered_source
from orderstar.plans.parallel import run_all
from orderstar.plans.star import build_star
from orderstar.schemas import DIMENSIONS, EXTRACT_TABLES, FACTS, LOOKUP_SCHEMA, SOURCE_SCHEMAS, STAR_TABLES, WAREHOUSE_SOURCES
from orderstar.session import stored, work_dir
from orderstar.sources import snapshots, stars
from orderstar.operators.dimensions import build_dim_date, calendar_bounds_covering
from orderstar.sources.commits import committed_ids, new_id, read_marker
from orderstar.sources.jdbc import ParquetFolderSource
from orderstar.sources.tables import read_source, table_path
from orderstar.sources.warehouse import FileWarehouse, warehouse_projection_of


class MissingColumns(ValueError):
    """A snapshot table lacks a declared column."""


# ------------------------------------------------------------------ ingest

def ingest(spark: SparkSession, source, raw_root: str, snapshot_id: str | None = None,
           tables: list[str] | None = None) -> DataFrame:
    """Copy every table of ``source`` into a new snapshot, then commit it.

    ``source`` offers ``list_tables()`` and ``read(name)`` (a JDBC database or
    a folder of landed files). Rows are copied unchanged, repeats included.
    Rows written are counted by an observation on the write itself, so the
    table is read once. Returns (table_name, row_count).
    """
    snapshot_id = snapshot_id or new_id()
    names = tables or source.list_tables()
    counts, columns, schemas, key_ranges = {}, {}, {}, {}

    def copy(name: str) -> None:
        obs = Observation(f"rows_{name}")
        df = source.read(name)
        columns[name] = df.columns
        schemas[name] = df.schema.json()
        key = F.col(f"`{df.columns[0]}`")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"))
        snapshots.write_table(observed, raw_root, name, snapshot_id)
        got = obs.get
        counts[name] = int(got["n"])
        if df.schema[0].dataType.typeName() in ("long", "integer", "short") and got["lo"] is not None:
            key_ranges[name] = [int(got["lo"]), int(got["hi"])]

    run_all([lambda n=n: copy(n) for n in names])
    snapshots.commit_snapshot(spark, raw_root, snapshot_id, names, columns=columns, rows=counts, schemas=schemas,
                              key_ranges=key_ranges)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


# --------------------------------------------------------------- transform

def _stored_columns(spark: SparkSession, raw_root: str, table: str, snapshot_id: str,
                    marker: dict | None) -> set[str] | None:
    """Columns a snapshot table was written with: from its marker, else from its first record.

    Snapshots are written with every key present, nulls included, so one
    record tells which columns the extract had.
    """
    if marker and marker.get("columns") and table in marker["columns"]:
        return set(marker["columns"][table])
    first = snapshots._first_line(spark, snapshots.table_dir(raw_root, table, snapshot_id))
    if first is None or not first.startswith("{"):
        return None
    return set(json.loads(first))


def read_snapshot_sources(spark: SparkSession, raw_root: str, snapshot_id: str) -> dict[str, DataFrame]:
    """The raw tables of one snapshot with their declared schemas.

    Snapshots hold the ten extracted tables and, if it was extracted too, ``payment_type``.

    When the snapshot's marker records the source schemas, any missing,
    unexpected or retyped column stops the run (`quality.SourceSchemaError`);
    otherwise the stored records are checked for missing and unexpected ones.
    """
    marker = read_marker(spark, raw_root, snapshot_id) if snapshot_id in committed_ids(spark, raw_root) else None
    tables = WAREHOUSE_SOURCES if marker and "payment_type" in marker["tables"] else EXTRACT_TABLES
    if marker and marker.get("schemas"):
        recorded = {t: T.StructType.fromJson(json.loads(s)) for t, s in marker["schemas"].items()}
        expected = {t: SOURCE_SCHEMAS[t] for t in tables}
        problems = quality.schema_problems(recorded, expected)
        if problems:
            raise quality.SourceSchemaError("; ".join(f"{t}.{c}: {p}" for t, c, p, _ in problems))
    known_lines = bool(marker and marker.get("format") == "jsonl")
    out = {}
    for t in tables:
        stored = _stored_columns(spark, raw_root, t, snapshot_id, marker)
        missing = [c for c in SOURCE_SCHEMAS[t].fieldNames() if stored is not None and c not in stored]
        if missing:
            raise MissingColumns(f"{t} in snapshot {snapshot_id} lacks {missing}")
        unexpected = sorted((stored or set()) - set(SOURCE_SCHEMAS[t].fieldNames()))
        if unexpected:
            raise quality.SourceSchemaError(f"{t} in snapshot {snapshot_id} has unexpected columns {unexpected}")
        out[t] = snapshots.read_table(spark, raw_root, t, snapshot_id, SOURCE_SCHEMAS[t],
                                      multi_line=False if known_lines else None)
    return out


def _recorded_key_stats(spark: SparkSession, raw_root: str, snapshot_id: str) -> dict[str, tuple[int, int, int]]:
    """(least id, greatest id, rows) per table, as the extract recorded them in the snapshot's marker."""
    if snapshot_id not in committed_ids(spark, raw_root):
        return {}
    marker = read_marker(spark, raw_root, snapshot_id)
    ranges, rows = marker.get("key_ranges") or {}, marker.get("rows") or {}
    return {t: (lo, hi, int(rows[t])) for t, (lo, hi) in ranges.items() if t in rows}


def transform(spark: SparkSession, raw_root: str, lookup: DataFrame, processed_root: str,
              snapshot_id: str | None = None) -> DataFrame:
    """Build and publish the eleven star tables from one committed snapshot.

    The snapshot is resolved once. The calendar covers the default range and
    every fact date. Invalid date text is written to a quarantine table of
    the set. The set id starts with the snapshot id, so sets sort by their
    input and a rerun of an older snapshot never looks newer. Returns
    (table_name, row_count).
    """
    problems = quality.schema_problems({"currency_lookup": lookup.schema}, {"currency_lookup": LOOKUP_SCHEMA})
    if problems:
        raise quality.SourceSchemaError("; ".join(f"{t}.{c}: {p}" for t, c, p, _ in problems))
    snapshot_id = snapshot_id or snapshots.latest_snapshot_id(spark, raw_root)
    sources = read_snapshot_sources(spark, raw_root, snapshot_id)
    # Facts are built and checked for invalid dates from the same current rows: all their columns are parsed
    # and shuffled once.
    key_stats = _recorded_key_stats(spark, raw_root, snapshot_id)
    sources |= zip(RECORD_IDS, run_all([
        lambda t=t: stored(numbered_source(sources[t], t, key_stats.get(t)), t, stars.COMPRESSION) for t in RECORD_IDS]))
    star = build_star(spark, sources, lookup)
    set_id = f"{snapshot_id}-{new_id()}"
    quarantine = quality.invalid_dates(*[sources[t] for t in RECORD_IDS], current=True)
    stars.write_parquet(quarantine, stars.star_path(processed_root, set_id, "_quarantine_dates"))
    counts = {}

    def write(table: str, df: DataFrame) -> None:
        obs = Observation(f"rows_{table}")
        stars.write_star_table(df.observe(obs, F.count(F.lit(1)).alias("n")), processed_root, set_id, table)
        counts[table] = int(obs.get["n"])

    # Facts first: the calendar's range is then read from the written facts
    # instead of recomputing them.
    run_all([lambda t=t: write(t, star[t]) for t in FACTS])
    written = [spark.read.parquet(stars.star_path(processed_root, set_id, t)) for t in FACTS]
    start, end = calendar_bounds_covering(written)
    star["dim_date"] = build_dim_date(spark, start, end)
    run_all([lambda t=t: write(t, star[t]) for t in DIMENSIONS])
    stars.commit_star_set(spark, processed_root, set_id, STAR_TABLES, snapshot_id, rows=counts)
    return spark.createDataFrame([(t, counts[t]) for t in STAR_TABLES], "table_name string, row_count long")


# -------------------------------------------------------------------- load

def run_checks(star: dict[str, DataFrame]) -> dict[str, int]:
    """Problem rows found by each load check (all must be zero to load)."""
    nn = quality.null_counts(star).where(F.col("null_count") > 0)
    return {
        "primary_key_check": quality.primary_key_problems(star).limit(1).count(),
        "not_null_check": nn.limit(1).count(),
        "foreign_key_check": quality.foreign_key_orphans(star).limit(1).count(),
    }


def refresh_warehouse(warehouse: FileWarehouse, star: dict[str, DataFrame], version: str,
                      rename: dict[str, dict[str, str]] | None = None) -> None:
    """Replace the given star tables in the warehouse in foreign-key order.

    Facts are emptied before any dimension changes (so no fact row ever
    points at a dimension row being replaced), dimensions are replaced, then
    facts are refilled. Each step is its own committed version; replaying
    the same ``version`` changes nothing.
    """
    facts = [t for t in FACTS if t in star]
    dims = [t for t in DIMENSIONS if t in star]

    def put(t: str, step: str) -> None:
        warehouse.replace(t, warehouse_projection_of(star[t], t, (rename or {}).get(t)), f"{version}-{step}")

    run_all([lambda t=t: warehouse.empty(t, f"{version}-1") for t in facts])
    run_all([lambda t=t: put(t, "2") for t in dims])
    run_all([lambda t=t: put(t, "3") for t in facts])


def load(spark: SparkSession, processed_root: str, warehouse: FileWarehouse, set_id: str | None = None,
         rename: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Replace the warehouse's eleven tables with a processed set, after all checks pass.

    Checks run before anything changes; if one finds a row the warehouse is
    left untouched and every table reports ``rejected``. Otherwise facts are
    emptied, dimensions replaced and facts refilled, in the order the
    warehouse's foreign keys require. Returns (table_name, rows_before,
    rows_after, status).
    """
    set_id = set_id or stars.latest_star_set(spark, processed_root)["id"]
    star = {t: stars.read_star_table(spark, processed_root, t, set_id) for t in STAR_TABLES}
    before = {t: warehouse.count(t) for t in STAR_TABLES}
    problems = run_checks(star)
    if any(problems.values()):
        status = "rejected"
    else:
        refresh_warehouse(warehouse, star, new_id(), rename)
        status = "loaded"
    after = {t: warehouse.count(t) for t in STAR_TABLES}
    rows = [(t, before[t], after[t], status) for t in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, status string")


# ------------------------------------------------------------ query entry points

def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract the ten source tables stored under ``root`` into a new committed snapshot."""
    raw = work_dir(spark, "raw")
    return ingest(spark, ParquetFolderSource(spark, root, EXTRACT_TABLES), raw)


def transform_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract the tables under ``root`` into a snapshot, then build and publish the star set."""
    raw, processed = work_dir(spark, "raw"), work_dir(spark, "processed")
    ingest(spark, ParquetFolderSource(spark, root, WAREHOUSE_SOURCES), raw)
    return transform(spark, raw, spark.read.parquet(table_path(root, "currency_lookup")), processed)


def warehouse_projection(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact shaped for a warehouse that keeps the older name ``last_updated``."""
    fact = build_fact_payment(read_source(spark, root, "payment"), numbered=False)
    return warehouse_projection_of(fact, "fact_payment", {"last_updated_time": "last_updated"})
