"""Reading the operational order database over JDBC.

A table is read in parallel: its first column (the id) is split into ranges
between its least and greatest value, more of them the more rows the table
has, and Spark's reader adds the rows with a null id to the first range, so every row is
read exactly once. Timestamps without zone are kept as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Catalog queries listing the base tables (not views) of one schema.
BASE_TABLE_QUERIES = {
    "postgresql": ("SELECT table_name FROM information_schema.tables "
                   "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"),
    "derby": ("SELECT t.tablename AS table_name FROM sys.systables t JOIN sys.sysschemas s "
              "ON t.schemaid = s.schemaid WHERE s.schemaname = '{schema}' AND t.tabletype = 'T'"),
}


class JdbcSource:
    """An operational database reachable over JDBC; options are passed through to Spark."""

    def __init__(self, spark: SparkSession, url: str, schema: str, options: dict[str, str] | None = None,
                 dialect: str = "postgresql", partition_rows: int = 1_000_000, fetch_rows: int = 10_000):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.options = dict(options or {})
        self.dialect = dialect
        self.partition_rows = partition_rows
        self.fetch_rows = fetch_rows

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url).option("preferTimestampNTZ", "true") \
            .option("fetchsize", str(self.fetch_rows))
        for k, v in self.options.items():
            r = r.option(k, v)
        return r

    def list_tables(self) -> list[str]:
        """Every base table of the schema, views left out. A small catalog query."""
        q = BASE_TABLE_QUERIES[self.dialect].format(schema=self.schema)
        return sorted(r[0] for r in self._reader().option("query", q).load().collect())

    def read(self, table: str) -> DataFrame:
        """All rows and columns of ``table``, unordered, in parts of about ``partition_rows`` ids."""
        qualified = f"{self.schema}.{table}"
        probe = self._reader().option("dbtable", qualified).load()
        key = probe.columns[0]
        bounds = self._reader().option(
            "query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {qualified}").load().first()
        if bounds is None or bounds["lo"] is None or not probe.schema[0].dataType.typeName() in (
                "long", "integer", "short", "decimal"):
            return probe
        return (self._reader().option("dbtable", qualified)
                .option("partitionColumn", key)
                .option("lowerBound", str(int(bounds["lo"])))
                .option("upperBound", str(int(bounds["hi"]) + 1))
                .option("numPartitions", str(int(bounds["n"]) // self.partition_rows + 1))
                .load())


class ParquetFolderSource:
    """Source tables stored as ``<root>/<name>.parquet``, for extracts of files already landed.

    The folder is listed for its tables. ``tables`` names those that belong to
    the source, if others lie beside them; one that is not there is an error.
    """

    def __init__(self, spark: SparkSession, root: str, tables: list[str] | tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    def list_tables(self) -> list[str]:
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [st.getPath().getName() for st in fs.listStatus(jpath)]
        found = sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))
        if self.tables is None:
            return found
        missing = sorted(set(self.tables) - set(found))
        if missing:
            raise FileNotFoundError(f"{self.root} lacks {', '.join(missing)}")
        return [t for t in found if t in self.tables]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}.parquet")
