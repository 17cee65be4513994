"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from orderstar.llm import word_runs


def expected(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(6, 4 * q):
                block = words[start:start + length]
                if not any(block[d:] == block[:-d] for d in range(1, q)):
                    found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    """Words with runs inside runs, side by side and overlapping."""
    out: list[int] = []
    for _ in range(rng.randint(0, 5)):
        body = [rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.choice([1, 2, 3, 5, 8, 17]))]
        if rng.random() < 0.3:
            body = body * 4 + [rng.randrange(3)]
        size = rng.randint(0, 7 * len(body))
        out += (body * 7)[:size] if rng.random() < 0.8 else [rng.randrange(30) for _ in range(size)]
    return out


def test_runs_equal_brute_force():
    for seed in range(400):
        rng = random.Random(seed)
        texts = [made_up(rng) for _ in range(rng.randint(1, 6))]
        words = np.array([w for t in texts for w in t], np.int64)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got = word_runs.find_runs(words, text)
        start, wanted = 0, []
        for t in texts:
            wanted += [(start + s, start + s + length, q) for s, length, q in expected(t)]
            start += len(t)
        assert [tuple(r) for r in got.tolist()] == wanted, seed


@pytest.mark.parametrize("period", [1, 2, 3, 1000, 33_333])
def test_long_texts(period):
    words = np.arange(200_000) % period
    got = word_runs.find_runs(np.r_[period + 1, words, period + 2], np.zeros(200_002, np.int64))
    assert got.tolist() == [[1, 200_001, period]]


def test_report(spark):
    texts = [None, "", " \n", "no runs here", "say it " * 4, "\x0bha ha\tha ha ha ha end of it", "a a a a a", "b b b b b b c c c c c c"]
    rng = random.Random(3)
    texts += [" ".join(f"w{w}" for w in made_up(rng)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, length int")
    docs = docs.unionByName(docs.where("doc_id = 4"))
    got = word_runs.run_report(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = [w for w in (texts[r.doc_id] or "").encode().split()]
        runs = expected(words)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *(best or (None,) * 3))
        assert r.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest()


def test_no_documents(spark):
    assert word_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
