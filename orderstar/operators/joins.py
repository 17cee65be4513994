"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup-sized sides (currencies, departments, payment types, currency names)
# are broadcast only when they hold at most this many rows.
LOOKUP_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS,
                      bound_source: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts at most ``max_rows + 1`` rows, of ``bound_source`` when
    given: a frame ``df`` was reduced from (for instance a raw table before
    taking current rows), whose row count bounds ``df``'s and is cheaper to
    take. Beyond the bound the side is left to the planner, which shuffles it
    (adaptive execution may still broadcast it if it turns out small).
    """
    n = _capped_count(bound_source if bound_source is not None else df, max_rows + 1)
    return F.broadcast(df) if n <= max_rows else df


# Capped row counts already taken, by (plan hash, input file versions, cap).
_counted: dict[tuple, int] = {}


def _input_versions(df: DataFrame) -> tuple | None:
    """(path, modification time, size) of every file the plan reads; None when not file-based."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    out = []
    for f in files:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(f)
        status = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath)
        out.append((f, int(status.getModificationTime()), int(status.getLen())))
    return tuple(sorted(out))


def _capped_count(df: DataFrame, cap: int) -> int:
    """Rows of ``df``, counting at most ``cap``; reused while the plan and its input files are unchanged."""
    versions = _input_versions(df)
    key = (df.semanticHash(), versions, cap) if versions is not None else None
    if key is not None and key in _counted:
        return _counted[key]
    n = df.limit(cap).count()
    if key is not None:
        _counted[key] = n
    return n


def keep_keys(df: DataFrame, keys: DataFrame, key: str, keep: bool) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``keep``) or is not (not ``keep``) among ``keys``.

    The key set is re-aliased first, so the join is unambiguous even when
    ``df`` and ``keys`` descend from the same source and share column
    lineage (a plain ``join(on=key)`` between such frames can compare a
    column with itself).
    """
    k = keys.select(F.col(key).alias("__key")).distinct()
    return df.join(k, df[key] == k["__key"], "left_semi" if keep else "left_anti")
