"""Incremental maintenance: merging changed rows instead of rebuilding.

Every merge here obeys one law: applying the changes to a table built from
the older rows gives the same table as a full rebuild from all rows, and
applying the same changes twice changes nothing. A merge rewrites only the
buckets of its table that hold changed keys and commits them as a new version,
so a stop midway leaves the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.current import current_rows, current_source
from orderstar.operators.dimensions import build_dim_counterparty
from orderstar.operators.facts import sales_fact_columns
from orderstar.operators.joins import keep_keys
from orderstar.session import stored
from orderstar.sources.buckets import BucketedTable
from orderstar.sources.commits import committed_ids, new_id, read_marker, write_marker


# ------------------------------------------------------------- sales fact

def sales_fact_rows(sales_order: DataFrame) -> DataFrame:
    """Fact rows (without record id) of the current versions among ``sales_order``."""
    return current_source(sales_order, "sales_order").select(*sales_fact_columns())


def merge_sales_fact(fact: BucketedTable, changed_orders: DataFrame, version: str) -> None:
    """Merge new and amended sales orders into a stored sales fact by ``sales_order_id``.

    New orders are inserted and amended ones replace their row when their
    ``last_updated`` is later (the padded date and time text sort the same
    way as the timestamp); nothing is deleted.
    """
    order = [F.col("last_updated_date"), F.col("last_updated_time")]
    fact.upsert(sales_fact_rows(changed_orders), order, version)


# ------------------------------------------------------- counterparty dim

def merge_counterparty_dim(dim: BucketedTable, counterparty_all: DataFrame, address_all: DataFrame,
                           changed_counterparty_ids: DataFrame, changed_address_ids: DataFrame, version: str) -> None:
    """Rebuild only the counterparties touched by a change and swap them into a stored dimension.

    A counterparty is touched when its own row changed or when the address
    it names as legal address changed. ``counterparty_all`` and
    ``address_all`` are the current raw state (as an incremental extract
    keeps it); only the touched counterparties are joined with addresses.
    """
    cp = current_source(counterparty_all, "counterparty")
    via_address = keep_keys(cp, changed_address_ids.select(F.col("address_id").alias("legal_address_id")),
                            "legal_address_id", keep=True).select("counterparty_id")
    touched = stored(changed_counterparty_ids.select("counterparty_id").unionByName(via_address).distinct(), "touched")
    rebuilt = build_dim_counterparty(keep_keys(cp, touched, "counterparty_id", keep=True), address_all)
    dim.swap(touched, rebuilt, version)


# -------------------------------------------------------------- raw state

def snapshot_diff_of(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Ids inserted, deleted or updated between two snapshots of one table.

    Both sides are reduced to current rows first. Columns compare null-safe
    and byte for byte. One full outer join on the key does the comparison.
    """
    o = current_rows(old, key)
    n = current_rows(new, key)
    cols = [c for c in o.columns if c != key]
    a = o.select(key, F.struct(*cols).alias("o"), F.lit(True).alias("in_old"))
    b = n.select(key, F.struct(*cols).alias("n"), F.lit(True).alias("in_new"))
    j = a.join(b, key, "full_outer")
    same = F.col("o").eqNullSafe(F.col("n"))
    change = (F.when(F.col("in_old").isNull(), "inserted")
              .when(F.col("in_new").isNull(), "deleted")
              .when(~same, "updated"))
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())


def _committed_runs(spark: SparkSession, state_root: str) -> list[dict]:
    return [read_marker(spark, state_root, v) for v in committed_ids(spark, state_root)]


def current_state(spark: SparkSession, state_root: str, key: str, version: str = "last_updated") -> DataFrame:
    """The current-state table kept by `incremental_extract`: newest committed version per key.

    Reads the newest compacted base (if any) and every run committed after it.
    """
    runs = _committed_runs(spark, state_root)
    if not runs:
        raise FileNotFoundError(f"nothing committed under {state_root}")
    base = max((i for i, r in enumerate(runs) if r["kind"] == "compacted"), default=0)
    paths = [f"{state_root}/run={r['id']}" for r in runs[base:]]
    return current_rows(spark.read.parquet(*paths), key, version)


def incremental_extract(spark: SparkSession, source: DataFrame, state_root: str, key: str,
                        version: str = "last_updated") -> DataFrame:
    """Extract the rows changed since the last committed high-water mark into a current-state table.

    Reads only ``source`` rows with ``version`` at or after the committed
    mark (a database or Parquet source can push that filter down) and
    appends them, newest per key, as one run folder; the run's marker,
    written last, carries the new mark. A run stopped before its marker is
    invisible and is redone in full by the next run, since the old mark
    still stands. Each run writes only its changed rows; the state is the
    newest version per key over the committed runs (`current_state`), and
    `compact_state` folds the runs into one base when the log grows long.
    """
    runs = _committed_runs(spark, state_root)
    mark = runs[-1]["input_id"] if runs else None
    changes = source if mark is None else source.where(F.col(version) >= F.lit(mark).cast("timestamp_ntz"))
    newest = current_rows(changes, key, version)
    run_id = new_id()
    obs = Observation(f"changes_{run_id}")
    newest.observe(obs, F.count(F.lit(1)).alias("n"), F.max(version).alias("hi")) \
        .write.mode("overwrite").parquet(f"{state_root}/run={run_id}")
    hi = obs.get["hi"]
    new_mark = mark if hi is None else (max(hi.isoformat(sep=" "), mark) if mark else hi.isoformat(sep=" "))
    write_marker(spark, state_root, run_id, "run", input_id=new_mark, extra={"rows": int(obs.get["n"])})
    return current_state(spark, state_root, key, version)


def compact_state(spark: SparkSession, state_root: str, key: str, version: str = "last_updated") -> str:
    """Fold the committed runs into one base run holding the newest version per key.

    Later reads start from the base. The mark is kept, so the next extract
    continues where the last one stopped. Returns the base run's id.
    """
    runs = _committed_runs(spark, state_root)
    run_id = new_id()
    current_state(spark, state_root, key, version).write.mode("overwrite").parquet(f"{state_root}/run={run_id}")
    write_marker(spark, state_root, run_id, "compacted", input_id=runs[-1]["input_id"] if runs else None)
    return run_id
