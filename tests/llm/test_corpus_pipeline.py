"""The whole pipeline over a small made-up corpus, and over an empty one."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "plain good words about birds rivers stones and old songs that people sang while grey weather passed over hills".split()


@pytest.fixture()
def corpus(spark, scratch_dir):
    rng = random.Random(21)
    good = lambda: " ".join(rng.choices(WORDS, k=rng.randint(60, 120))) + "."
    junk = lambda: " ".join("".join(rng.choices("QXZ#!0", k=6)) for _ in range(80))
    item = "Which birds sang over the quiet river before the stones were moved? The seven grey geese of the northern hills."
    docs = [(i, good() if i % 2 else junk(), "web") for i in range(200)]
    docs += [(1001, docs[1][1], "web"), (1003, f"{good()} {item} {good()}", "web"), (1005, docs[5][1], "web")]
    labels = [(i, i % 2, 0) for i in range(150)]
    for name, rows, schema in [("documents", docs, "doc_id long, text string, source string"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [(1, item)], "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/empty/{name}.parquet")
    return scratch_dir


def test_each_stage_drops_what_it_should(spark, corpus):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, corpus).select("doc_id").distinct().collect()}
    good = {i for i in range(200) if i % 2}
    assert not packed - good, "junk, later copies and documents with benchmark items go"
    assert len(packed) >= 0.95 * len(good)


def test_nothing_in_nothing_out(spark, corpus):
    assert corpus_pipeline.run(spark, f"{corpus}/empty").count() == 0
