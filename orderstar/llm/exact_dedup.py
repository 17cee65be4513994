"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at the documents that the step before left in a group of
two or more. The surviving lengths and prefixes travel as Bloom filters of a
fixed largest size, so no text is shuffled; a false positive costs one more
hash and cannot change a group, since groups are formed on the full hash.

Two texts are equal when they match after each run of ASCII white space
becomes one space. Null texts count as empty. Rows with a null id take part
and stay only if no row of their group has an id; of rows that repeat the
smallest id, one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.bloom import key_filter
from orderstar.llm.tables import keep_rows, read, row_keys
from orderstar.session import stored

PREFIX_CHARS = 200


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _groups_of_two(rows: DataFrame, key: Column) -> DataFrame:
    return rows.groupBy(key.alias("key")).count().where("count > 1").select("key")


def exact_copies(docs: DataFrame, hash_all: bool = False, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which equal document stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256, and the row's name
    as of :func:`orderstar.llm.tables.row_keys`. ``text_sha256`` is null for
    documents that an earlier step proved unique, unless ``hash_all`` is set.
    """
    texts = docs.select(
        docs["doc_id"].alias("doc_id"), *row_keys(docs["doc_id"], docs["text"]),
        normalised(docs["text"]).alias("text"),
    )
    length = F.octet_length("text").cast("bigint")
    prefix = F.xxhash64(length, F.substring("text", 1, prefix_chars))
    same_length = key_filter(_groups_of_two(texts, length))
    same_prefix = key_filter(_groups_of_two(texts.where(same_length(length)), prefix))
    digest = F.sha2(F.encode("text", "UTF-8"), 256)
    hashed = stored(
        texts.withColumn("grouped", same_prefix(prefix)).select(
            "doc_id", "_row_id", "_row_hash", F.monotonically_increasing_id().alias("row_no"), "grouped",
            (digest if hash_all else F.when(F.col("grouped"), digest)).alias("text_sha256"),
        ),
        "text-hashes",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no"))
    groups = stored(
        hashed.where("grouped").groupBy("text_sha256")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("first.doc_id").alias("keep_id"), F.col("first.row_no").alias("keep_row"),
                "group_size"),
        "equal-texts",
    )
    names = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "_row_id", "_row_hash"]
    in_groups = (
        hashed.where("grouped").join(groups, "text_sha256")
        .withColumn("kept", F.col("row_no") == F.col("keep_row")).select(*names)
    )
    alone = hashed.where("not grouped").select(
        "*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
    ).select(*names)
    return in_groups.unionByName(alone)


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the equal document that stays and the hash of its whole text."""
    return exact_copies(read(spark, sf_dir, "documents"), hash_all=True).drop("_row_id", "_row_hash")
