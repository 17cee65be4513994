"""Current state of a raw extract: one row per id, its newest version.

An extract can hold a row twice, identically, and can hold an amended row in
its old and new versions (same id, later ``last_updated``). Every builder
starts from the current rows: per id, the row with the greatest
``last_updated``; two different rows never share an id and ``last_updated``,
so identical repeats collapse and there are no ties to break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.schemas import SOURCE_KEYS


def current_rows(df: DataFrame, key: str, version: str = "last_updated") -> DataFrame:
    """Newest version of every key, all columns as stored.

    Planned as ``row_number() ... = 1`` over a window partitioned by the key:
    Spark inserts a partial group limit before the exchange, so each map task
    already keeps one row per key it sees and repeats never cross the network.
    Keys are near-unique, so the shuffle on the key has no hot partition even
    when one customer or design dominates the table.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        df.withColumn("__version_rank", F.row_number().over(w))
        .where(F.col("__version_rank") == 1)
        .drop("__version_rank")
    )


def current_source(df: DataFrame, table: str) -> DataFrame:
    """`current_rows` keyed on a raw table's own id column."""
    return current_rows(df, SOURCE_KEYS[table])
