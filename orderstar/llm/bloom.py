"""A blocked Bloom filter over 64-bit keys: built by Spark, probed with numpy.

The filter is an array of 512-bit blocks. A key picks one block and sets one
bit in each of its eight 64-bit words, so a probe touches one cache line.
Blocks are OR-ed together in a distributed aggregation; only the finished
filter, whose size has a fixed upper bound, goes to the driver and out to the
executors. More keys than the bound suits raise the share of false positives
and never lose a key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.session import stored

WORDS = 8
KEYS_PER_BLOCK = 32
MAX_BYTES = 32 * 2**20


def _second_hash(key: Column) -> Column:
    return F.xxhash64(key, F.lit("bit positions"))


def key_filter(keys: DataFrame, max_bytes: int = MAX_BYTES) -> Callable[[Column], Column]:
    """A function from a bigint column to a boolean one: may the value be among ``keys``?

    ``keys`` has one bigint column. Nulls in it are ignored; a null probe
    gives false. An empty ``keys`` gives false everywhere.
    """
    name = keys.columns[0]
    keys = stored(keys.where(F.col(name).isNotNull()), "filter-keys")
    blocks = min(max(1, -(-keys.count() // KEYS_PER_BLOCK)), max_bytes // (8 * WORDS))
    bits = _second_hash(F.col(name))
    words = [
        F.bit_or(F.call_function("shiftleft", F.expr("1L"),
                 F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))).alias(f"w{i}")
        for i in range(WORDS)
    ]
    built = (
        keys.groupBy(F.pmod(F.col(name), F.lit(blocks)).alias("block")).agg(*words).toPandas()
    )
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    table[built["block"].to_numpy(dtype=np.int64)] = built[[f"w{i}" for i in range(WORDS)]].to_numpy(dtype=np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))
    shifts = np.arange(0, 6 * WORDS, 6, dtype=np.uint64)

    @F.pandas_udf("boolean")
    def may_hold(block: pd.Series, bits: pd.Series) -> pd.Series:
        at = bits.to_numpy(dtype=np.int64).view(np.uint64)[:, None] >> shifts
        mask = np.uint64(1) << (at & np.uint64(63))
        found = shared.value[block.to_numpy(dtype=np.int64)]
        return pd.Series(((found & mask) == mask).all(axis=1))

    def probe(key: Column) -> Column:
        known = F.coalesce(key, F.lit(0))
        return may_hold(F.pmod(known, F.lit(blocks)), _second_hash(known)) & key.isNotNull()

    return probe
