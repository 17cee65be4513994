"""Gap-free record numbers 1..N in id order, without a window that runs in one task.

Ids are cut into ranges that hold about equally many of them at most. Each
range is numbered by its own task, and the number of ids in all lower ranges
is added. A range is a power of two wide, so its start is the id with its last
bits cleared. A range that holds too many ids, because they lie close together
while others are far away, is cut again into narrower ones.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.current import current_rows

DEFAULT_ROWS_PER_RANGE = 1_000_000
#: Bounds the table of ranges that is sent to every executor.
MAX_RANGES = 100_000
#: Ranges are never planned for fewer ids than this, however many cores there are.
MIN_ROWS_PER_RANGE = 1_000
#: A crowded range is cut into at most two to this power.
CUT_BITS = 10


def _start(key: str, bits: int) -> Column:
    return F.shiftleft(F.shiftright(key, bits), bits)


class IdRanges(NamedTuple):
    """How ids are cut: first by ``bits[0]``, then the ``crowded[i]`` ranges again by ``bits[i + 1]``."""

    bits: list[int]
    crowded: list[list[int]]
    sizes: dict[int, int]
    most_copies: int

    def place(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with the start of each id's range as ``__start``."""
        placed = rows.withColumn("__start", _start(key, self.bits[0]))
        for bits, starts in zip(self.bits[1:], self.crowded):
            crowded = F.broadcast(rows.sparkSession.createDataFrame([(s,) for s in starts], "__crowded long"))
            placed = placed.join(crowded, F.col("__start") == F.col("__crowded"), "left").withColumn(
                "__start", F.when(F.col("__crowded").isNull(), F.col("__start")).otherwise(_start(key, bits))
            ).drop("__crowded")
        return placed


def id_ranges(raw: DataFrame, key: str, least: int, greatest: int, rows: int, rows_per_range: int) -> IdRanges:
    """Ranges of the ids in ``raw``, none with more than twice the planned number of ids.

    Reads the id column alone, once more for each time that ranges must be cut again.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    wanted = max(math.ceil(rows / rows_per_range), min(2 * cores, math.ceil(rows / MIN_ROWS_PER_RANGE)))
    wanted = min(MAX_RANGES, wanted)
    limit = 2 * math.ceil(rows / wanted)
    ids = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("copies"))
    found = IdRanges([min(63, ((greatest - least) // wanted).bit_length())], [], {}, 0)
    while True:
        counted = found.place(ids, key).groupBy("__start").agg(F.count("*"), F.max("copies")).collect()
        crowded = [start for start, n, _ in counted if n > limit]
        if not crowded:
            return found._replace(sizes={start: n for start, n, _ in counted},
                                  most_copies=max((copies for *_, copies in counted), default=0))
        cut = min(CUT_BITS, max(1, (MAX_RANGES // len(crowded)).bit_length() - 1))
        found = found._replace(bits=[*found.bits, max(0, found.bits[-1] - cut)], crowded=[*found.crowded, crowded])


def current_with_record_id(
    raw: DataFrame,
    key: str,
    out: str = "record_id",
    version: str = "last_updated",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    key_stats: tuple[int, int, int] | None = None,
    keep_without_id: bool = False,
) -> DataFrame:
    """Current rows of ``raw`` (newest ``version`` per ``key``) numbered 1..N by ``key``.

    One exchange on the range serves both the newest-version window and the
    numbering. An id with very many versions is reduced before it. Rows without
    an id have no place in the order and are left out; with ``keep_without_id``
    the newest of them stays, without a number. ``key_stats`` (least id,
    greatest id, rows) may be passed when already known, for instance recorded
    while the table was written.
    """
    if key_stats is None:
        key_stats = tuple(raw.agg(F.min(key), F.max(key), F.count("*")).first())
    if key_stats[0] is None:
        without_id = current_rows(raw, key, version).withColumn(out, F.lit(None).cast("long"))
        return without_id if keep_without_id else without_id.where(F.lit(False))
    ranges = id_ranges(raw, key, *map(int, key_stats), rows_per_range)
    offsets, before = [], 0
    for start, n in sorted(ranges.sizes.items()):
        offsets.append((start, before))
        before += n
    offsets = F.broadcast(raw.sparkSession.createDataFrame(offsets, "__start long, __offset long"))

    rows = current_rows(raw, key, version) if ranges.most_copies > rows_per_range else raw
    newest = Window.partitionBy("__start", key).orderBy(F.col(version).desc())
    in_range = Window.partitionBy("__start").orderBy(key)
    return (
        ranges.place(rows, key).repartition("__start")
        .withColumn("__version", F.row_number().over(newest)).where("__version = 1")
        .join(offsets, "__start", "left" if keep_without_id else "inner")
        .withColumn(out, F.col("__offset") + F.row_number().over(in_range))
        .drop("__start", "__version", "__offset")
    )
