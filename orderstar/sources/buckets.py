"""Tables kept in hash buckets of their key, so that a merge rewrites only the buckets it changes.

Each version's marker names, for every bucket, the version whose folder holds
it (``<root>/v=<version>/_bucket=<n>/``). A merge writes the changed buckets
into its own folder and takes over the others as they are; until its marker
exists, readers stay on the version before. A table holds one row per key,
which keeps its buckets of like size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.sources.commits import child_names, latest_id, latest_marker, read_marker, write_marker

BUCKET = "_bucket"


class BucketedTable:
    """A stored table with one row per ``key``.

    :meth:`replace` cuts the table into as many buckets as its rows need, or
    into ``buckets``. A merge that finds them grown to more than twice
    ``bucket_rows`` rewrites the whole table into more buckets.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None, bucket_rows: int = 250_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.bucket_rows = bucket_rows

    def read(self, version: str | None = None) -> DataFrame:
        """The table's committed rows, as of ``version`` if one is named."""
        state = self._state(version)
        return self._rows(state, state["places"])

    def changes(self, before: str | None, after: str) -> DataFrame:
        """Rows that one of two versions holds more often, and how many more the later one has (``added``, negative if fewer).

        Buckets that both versions share are not read. Without ``before`` every row is new.
        """
        rows = self._differing(before, after)
        return rows.groupBy(*[c for c in rows.columns if c != "added"]).agg(F.sum("added").alias("added")).where("added <> 0")

    def count_changes(self, before: str | None, after: str) -> tuple[int, int]:
        """How many rows :meth:`changes` would give as added and as removed.

        Rows of one key are told apart by a hash of all their columns, so that no whole rows are shuffled.
        """
        if before is None:
            return self.read(after).count(), 0
        rows = self._differing(before, after)
        columns = [F.col(c) for c in rows.columns if c != "added"]
        # A hash passes over nulls, so it must also see where they are.
        contents = F.xxhash64(*columns, *[c.isNull() for c in columns])
        more = rows.groupBy(self.key, contents).agg(F.sum("added").alias("added"))
        return tuple(more.agg(*[F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("added"), -F.col("added"))]).first())

    def _differing(self, before: str | None, after: str) -> DataFrame:
        """The rows in buckets that two versions don't share; ``added`` is -1 for the earlier version's and 1 for the later one's."""
        new = self._state(after)
        old = self._state(before) if before else {**new, "places": {}}
        shared = {b for b, v in new["places"].items() if old["places"].get(b) == v and old["buckets"] == new["buckets"]}
        parts = [self._rows(state, state["places"].keys() - shared).withColumn("added", F.lit(sign))
                 for state, sign in ((old, -1), (new, 1))]
        return parts[0].unionByName(parts[1])

    def places(self) -> dict[str, str]:
        """The version that wrote each bucket holding rows."""
        return self._state()["places"]

    def replace(self, df: DataFrame, version: str) -> None:
        """Make ``df`` the whole table. Replaying the same version changes nothing."""
        if latest_id(self.spark, self.root) != version:
            buckets = self.buckets or self._needed(df.count())
            self._write(self._bucketed(df, buckets), version, buckets, {})

    def upsert(self, changes: DataFrame, order: list[Column], version: str) -> None:
        """Add ``changes``; of the rows with one key, that with the greatest ``order`` stays.

        Rows equal in key and order are copies, so a replayed change leaves the table as it was.
        """
        state = self._state()
        touched, buckets = self._rewritten(changes, state)
        rows = self._bucketed(self._rows(state, touched).unionByName(changes), buckets)
        newest = Window.partitionBy(BUCKET, self.key).orderBy(*[o.desc() for o in order])
        rows = rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
        self._merge(rows, touched, buckets, state, version)

    def swap(self, keys: DataFrame | None, rows: DataFrame, version: str) -> None:
        """Put ``rows`` in place of those whose key is among ``keys``; every row's key must be among them too.

        Without ``keys``, those of ``rows`` are meant. Stored rows, new ones and
        keys meet in their bucket, so each is shuffled once.
        """
        state = self._state()
        touched, buckets = self._rewritten(rows if keys is None else keys, state)
        both = self._rows(state, touched).withColumn("_from", F.lit(0)).unionByName(rows.withColumn("_from", F.lit(1)))
        if keys is not None:
            both = both.unionByName(keys.select(self.key, F.lit(2).alias("_from")), allowMissingColumns=True)
        last = F.max("_from").over(Window.partitionBy(BUCKET, self.key))
        stays = (F.col("_from") == 1) | ((F.col("_from") == 0) & ((F.col("_last") == 0) | F.col(self.key).isNull()))
        merged = self._bucketed(both, buckets).withColumn("_last", last).where(stays).drop("_from", "_last")
        self._merge(merged, touched, buckets, state, version)

    def _state(self, version: str | None = None) -> dict:
        state = read_marker(self.spark, self.root, version) if version else latest_marker(self.spark, self.root)
        if state is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        return state

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        """``df`` with its buckets, each in one partition."""
        return df.withColumn(BUCKET, self._bucket_of(buckets)).repartition(BUCKET)

    def _bucket_of(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _needed(self, rows: int) -> int:
        return max(1, -(-rows // self.bucket_rows))

    def _rewritten(self, keys: DataFrame, state: dict) -> tuple[set[str], int]:
        """The buckets that a merge of ``keys`` must rewrite, and how many the table has from then on."""
        buckets = state["buckets"]
        if state.get("rows_written", 0) > 2 * self.bucket_rows * max(1, state.get("buckets_written", 0)):
            grown = buckets * state["rows_written"] // state["buckets_written"]
            return set(state["places"]), self._needed(grown)
        return {str(r[0]) for r in keys.select(self._bucket_of(buckets)).distinct().collect()}, buckets

    def _rows(self, state: dict, buckets: Iterable[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        paths = [f"{self.root}/v={state['places'][b]}/{BUCKET}={b}" for b in buckets if b in state["places"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _merge(self, rows: DataFrame, touched: set[str], buckets: int, state: dict, version: str) -> None:
        if state["id"] != version:
            kept = {b: v for b, v in state["places"].items() if b not in touched}
            self._write(rows, version, buckets, kept)

    def _write(self, rows: DataFrame, version: str, buckets: int, kept: dict[str, str]) -> None:
        path = f"{self.root}/v={version}"
        seen = Observation(f"rows of {version}")
        rows.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        written = [name.split("=")[1] for name in child_names(self.spark, path) if name.startswith(f"{BUCKET}=")]
        write_marker(self.spark, self.root, version, "buckets", extra={
            "buckets": buckets, "rows_written": seen.get["n"], "buckets_written": len(written), "schema": rows.drop(BUCKET).schema.json(), "places": {**kept, **dict.fromkeys(written, version)}})
