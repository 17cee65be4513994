"""The warehouse the star is loaded into.

`FileWarehouse` keeps each table as Parquet versions with a commit marker per
version (``<root>/<table>/v=<version>/`` and ``<root>/<table>/_commits/``). A
replacement becomes visible only when its marker is written, so a failed
write leaves the previous contents, and readers always see whole versions.
Loading follows the warehouse's foreign keys: facts are emptied first,
dimensions replaced, facts refilled.

A JDBC database can stand in as the target through `JdbcTarget`: rows are
appended in parallel batches after the table is emptied. That path is not
atomic across the delete and the insert, which is why the load validates
everything before it touches any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.schemas import STAR_SCHEMAS
from orderstar.sources.commits import committed_ids, latest_id, latest_marker, read_marker, write_marker

# Record id of each fact; the warehouse assigns its own, so it is not loaded.
FACT_RECORD_IDS = {"fact_sales_order": "sales_record_id", "fact_purchase_order": "purchase_record_id",
                   "fact_payment": "payment_record_id"}


def warehouse_projection_of(df: DataFrame, table: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Shape a star table for a warehouse insert: fact record ids dropped, columns renamed.

    ``rename`` maps star column names to names an existing warehouse keeps
    (for instance ``last_updated_time`` -> ``last_updated``). Values and
    types are not changed.
    """
    if table in FACT_RECORD_IDS:
        df = df.drop(FACT_RECORD_IDS[table])
    return df.withColumnsRenamed(rename or {})


def warehouse_schema(table: str) -> T.StructType:
    fields = [f for f in STAR_SCHEMAS[table].fields if f.name != FACT_RECORD_IDS.get(table)]
    return T.StructType(fields)


class FileWarehouse:
    """Warehouse tables stored as committed Parquet versions under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current_version(self, table: str) -> str | None:
        return latest_id(self.spark, self._table_root(table))

    def read(self, table: str) -> DataFrame:
        """The table's committed contents; an empty table with its schema before the first load."""
        version = self.current_version(table)
        schema = warehouse_schema(table) if table in STAR_SCHEMAS else None
        if version is None:
            if schema is None:
                raise KeyError(f"warehouse table {table!r} has never been written")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self._table_root(table)}/v={version}")

    def count(self, table: str) -> int:
        """Rows of the committed version, as recorded when it was written (0 before the first)."""
        m = latest_marker(self.spark, self._table_root(table))
        if m is None:
            return 0
        if m.get("rows") is not None:
            return int(m["rows"])
        return self.read(table).count()

    def replace(self, table: str, df: DataFrame, version: str) -> None:
        """Make ``df`` the table's contents. Replaying the same version changes nothing."""
        path = f"{self._table_root(table)}/v={version}"
        if self.current_version(table) == version:
            return
        obs = Observation(f"rows_{table}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        write_marker(self.spark, self._table_root(table), version, "table", extra={"rows": int(obs.get["n"])})

    def empty(self, table: str, version: str) -> None:
        """Remove every row of the table (as a new, empty version)."""
        schema = warehouse_schema(table) if table in STAR_SCHEMAS else self.read(table).schema
        self.replace(table, self.spark.createDataFrame([], schema), version)

    def create_tables(self, version: str) -> list[str]:
        """Create every star table the warehouse lacks, empty, with its declared types.

        Existing tables keep their contents. Returns the tables created.
        """
        missing = [t for t in STAR_SCHEMAS if self.current_version(t) is None]
        for t in missing:
            self.empty(t, version)
        return missing

    # ---- which processed set the warehouse holds, for loads driven by a stream

    def last_loaded_set(self) -> str | None:
        return latest_id(self.spark, f"{self.root}/_loads")

    def load_status(self, set_id: str) -> str | None:
        """What :meth:`record_load` stored for a set; None if it never did."""
        root = f"{self.root}/_loads"
        return read_marker(self.spark, root, set_id)["kind"] if set_id in committed_ids(self.spark, root) else None

    def record_load(self, set_id: str, status: str) -> None:
        write_marker(self.spark, f"{self.root}/_loads", set_id, status)


class JdbcTarget:
    """A warehouse in a JDBC database whose tables already exist.

    Rows are inserted by Spark's JDBC writer in ``batchsize`` batches from
    ``num_partitions`` parallel connections. Deleting rows needs a statement
    on one connection, which the caller supplies as ``execute(sql)``.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], execute, num_partitions: int = 8,
                 batch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.execute = execute
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def count(self, table: str) -> int:
        query = f"SELECT COUNT(*) AS n FROM {table}"
        return int(self.spark.read.format("jdbc").options(url=self.url, query=query, **self.properties).load().first()[0])

    def empty(self, table: str, version: str) -> None:
        """Delete every row. ``version`` names the load; a database keeps no earlier ones."""
        self.execute(f"DELETE FROM {table}")

    def append(self, table: str, df: DataFrame) -> None:
        (df.repartition(self.num_partitions).write.mode("append")
         .option("batchsize", str(self.batch_size))
         .jdbc(self.url, table, properties=self.properties))

    def replace(self, table: str, df: DataFrame, version: str) -> None:
        """Delete every row, then insert those of ``df``; doing so twice leaves nothing there twice."""
        self.empty(table, version)
        self.append(table, df)
