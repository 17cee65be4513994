"""Processed star sets: the eleven star tables of one transform run, as Parquet.

Layout under a processed root::

    <root>/<set_id>/<table>/part-*.parquet
    <root>/_commits/<set_id>.json      processed marker naming the input snapshot

A set is read only through its marker, so a run that stops while writing
never becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.schemas import STAR_SCHEMAS
from orderstar.sources.commits import latest_marker, path_exists, write_marker


#: About a quarter smaller than Spark's default: facts hold times of day as text.
COMPRESSION = "zstd"


class StarSetNotFound(FileNotFoundError):
    """No processed set is committed, or a named table is absent from it."""


def star_path(root: str, set_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/{set_id}/{table}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace whatever is stored at ``path`` with ``df`` (no index column, names and types kept)."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def write_star_table(df: DataFrame, root: str, set_id: str, table: str) -> None:
    write_parquet(df, star_path(root, set_id, table))


def commit_star_set(spark: SparkSession, root: str, set_id: str, tables, input_snapshot: str,
                    rows: dict[str, int] | None = None) -> bool:
    """Publish a processed set; the marker names the snapshot it was built from."""
    return write_marker(spark, root, set_id, "processed", tuple(tables), input_id=input_snapshot,
                        extra={"rows": rows} if rows else None)


def latest_star_set(spark: SparkSession, root: str) -> dict:
    m = latest_marker(spark, root)
    if m is None:
        raise StarSetNotFound(f"no processed set committed under {root}")
    return m


def read_star_table(spark: SparkSession, root: str, table: str, set_id: str | None = None) -> DataFrame:
    """One star table of the latest committed set (or of ``set_id``), with its declared schema."""
    set_id = set_id or latest_star_set(spark, root)["id"]
    path = star_path(root, set_id, table)
    if not path_exists(spark, path):
        raise StarSetNotFound(f"table {table!r} is not in processed set {set_id!r}")
    schema = STAR_SCHEMAS[table]
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
