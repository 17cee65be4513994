"""Allow and block rules for URLs: a blocked Bloom filter in front of an exact hash join.

A rule is a host and the beginning of a path. It fits that host and all its
subdomains if the URL's path begins like the rule's; of the rules that fit, the
longest decides. Each URL stands for a few candidate rules: its host's
suffixes with the beginnings of its path that are as long as some rule's. The
Bloom filter drops nearly all candidates that are no rule before anything is
joined, and the join removes its false positives.

URLs that no rule fits are allowed. A null URL, or one without ``://``, has an
empty host and path. Repeated rules count once; a rule listed both ways blocks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.bloom import key_filter
from orderstar.llm.tables import read

ALLOW, BLOCK = "allow", "block"
#: Host, path and verdict of the rules applied to crawled pages.
PAGE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z)."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. The lengths of its paths, of which
    there are at most as many as the longest path has characters, are read once.
    """
    listed = rules.where(F.col("host").isNotNull()).groupBy(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule")).agg(F.max("verdict").alias("verdict"))
    lengths = [r[0] for r in rules.select(F.length(F.coalesce("path", F.lit("")))).distinct().collect()]
    may_be_rule = key_filter(listed.select(F.xxhash64("rule").alias("key")))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n).cast("int") for n in lengths]), lambda n: n <= F.length("path"))
    candidates = F.flatten(F.transform(hosts, lambda h: F.transform(
        starts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    rows = pages.select(pages["page_id"].alias("page_id"), host_of(pages["url"]).alias("host"),
                        path_of(pages["url"]).alias("path"), F.monotonically_increasing_id().alias("row"))
    tried = rows.withColumn("rule", F.explode(F.array_append(candidates, F.lit(None).cast("string"))))
    likely = tried.where(F.col("rule").isNull() | may_be_rule(F.xxhash64("rule")))
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict")))
    return (
        likely.join(listed, "rule", "left").groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the rules allow and block."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judged(read(spark, sf_dir, "pages"), rules)
