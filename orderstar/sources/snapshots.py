"""Raw snapshots: every extracted table archived as JSON under one snapshot id.

Layout under a raw root::

    <root>/<table>/snapshot_id=<id>/part-*.json.gz    one folder per table and snapshot
    <root>/_commits/<id>.json                         commit marker, written after all tables

Tables are written as compressed JSON Lines, in files short enough to be read
side by side; readers also accept plain files and a table stored as one
indented JSON array. Values round-trip exactly:
nulls are written as JSON null (never dropped), decimals as quoted text,
zone-less timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.schemas import SOURCE_SCHEMAS
from orderstar.session import work_dir
from orderstar.sources.commits import latest_marker, new_id, path_exists, write_marker
from orderstar.sources.tables import read_source

#: A compressed file is read by one task, so it holds no more rows than this.
ROWS_PER_FILE = 500_000
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Reading accepts a fraction of up to six digits, or none.
TIMESTAMP_READ_FORM = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"


class SnapshotNotFound(FileNotFoundError):
    """A named table is absent from a snapshot, or nothing is committed."""


def table_dir(root: str, table: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/snapshot_id={snapshot_id}"


def json_ready(df: DataFrame) -> DataFrame:
    """Columns encoded the way a snapshot stores them: decimals as text, the rest as is."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        out.append(c.cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else c)
    return df.select(*out)


def _timestamp_text(c: Column) -> Column:
    s = c.cast("string")
    frac = F.when(F.instr(s, ".") > 0, F.substring_index(s, ".", -1)).otherwise(F.lit(""))
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(frac, 6, "0"))


def _timestamp(name: str) -> Column:
    """The timestamp in a text column; other text fails the read. A cast is several times faster than a format."""
    text = F.col(f"`{name}`")
    parsed = F.when(text.rlike(TIMESTAMP_READ_FORM), text.try_cast("timestamp_ntz"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"{name} is not a timestamp: "), text))))


def row_json(df: DataFrame) -> Column:
    """One JSON object per row holding every column, nulls as JSON null.

    Decimals and timestamps become strings (timestamps with six fraction
    digits, built from the canonical text so no zone is applied); integers and
    booleans stay JSON numbers and booleans.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = _timestamp_text(c)
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def write_table(df: DataFrame, root: str, table: str, snapshot_id: str) -> None:
    """Write one table into a snapshot (not yet visible: the snapshot has no marker)."""
    (json_ready(df).write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", TIMESTAMP_TEXT)
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .json(table_dir(root, table, snapshot_id)))


def commit_snapshot(spark: SparkSession, root: str, snapshot_id: str, tables,
                    columns: dict[str, list[str]] | None = None, rows: dict[str, int] | None = None,
                    schemas: dict[str, str] | None = None,
                    key_ranges: dict[str, list[int]] | None = None) -> bool:
    """Publish a snapshot after all its tables are written.

    The marker lists the tables and, when known, each table's columns, its
    source schema (as Spark's JSON form) and its row count, so a reader can
    check them without opening the data.
    """
    extra = {"format": "jsonl"}
    if columns is not None:
        extra["columns"] = columns
    if schemas is not None:
        extra["schemas"] = schemas
    if key_ranges is not None:
        extra["key_ranges"] = key_ranges
    if rows is not None:
        extra["rows"] = rows
    return write_marker(spark, root, snapshot_id, "snapshot", tuple(tables), extra=extra)


def _first_line(spark: SparkSession, path: str) -> str | None:
    row = (spark.read.text(path).where(F.trim("value") != "").limit(1).collect())
    return row[0]["value"].strip() if row else None


def read_table(spark: SparkSession, root: str, table: str, snapshot_id: str, schema: T.StructType,
               multi_line: bool | None = None) -> DataFrame:
    """One table of a named snapshot, bound to ``schema``.

    A missing table is an error, never an empty result. The storage form is
    told from the first non-blank line: an indented array opens with a lone
    ``[``; anything else is read as JSON Lines, which Spark splits across tasks.
    Malformed records fail the read. ``multi_line`` skips the probe when the
    form is known (snapshots written here are JSON Lines).
    """
    path = table_dir(root, table, snapshot_id)
    if not path_exists(spark, path):
        raise SnapshotNotFound(f"table {table!r} is not in snapshot {snapshot_id!r} under {root}")
    if multi_line is None:
        first = _first_line(spark, path)
        if first is None:
            return spark.createDataFrame([], schema)
        multi_line = first.startswith("[") and not first.endswith("]")
    moments = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    stored_as = T.StructType([T.StructField(f.name, T.StringType() if f.name in moments else f.dataType) for f in schema.fields])
    rows = spark.read.schema(stored_as).option("mode", "FAILFAST").option("multiLine", str(multi_line).lower()).json(path)
    return rows.select(*[_timestamp(c).alias(c) if c in moments else F.col(f"`{c}`") for c in stored_as.fieldNames()])


def latest_snapshot_id(spark: SparkSession, root: str) -> str:
    """The newest committed snapshot; snapshots without a marker do not exist here."""
    m = latest_marker(spark, root)
    if m is None:
        raise SnapshotNotFound(f"no committed snapshot under {root}")
    return m["id"]


def read_latest(spark: SparkSession, root: str, table: str, schema: T.StructType,
                snapshot_id: str | None = None) -> DataFrame:
    """A table of the newest committed snapshot (or of ``snapshot_id`` when resolved already)."""
    return read_table(spark, root, table, snapshot_id or latest_snapshot_id(spark, root), schema)


# ------------------------------------------------------------ query entry points

def json_snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Archive the payment table stored under ``root`` into a new committed snapshot and read it back."""
    raw = work_dir(spark, "raw")
    snapshot_id = new_id()
    write_table(read_source(spark, root, "payment"), raw, "payment", snapshot_id)
    commit_snapshot(spark, raw, snapshot_id, ["payment"])
    return read_latest(spark, raw, "payment", SOURCE_SCHEMAS["payment"])


def row_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each payment row as the JSON object a raw snapshot stores for it."""
    payment = read_source(spark, root, "payment")
    return payment.select("payment_id", row_json(payment).alias("json_text"))
