"""Toxicity of documents from subword-bag embeddings averaged into a linear softmax.

A text is a bag of character n-grams that do not cross a word's edges, so a
misspelt, inflected or joined word that was never seen shares most of its
vectors with the words it comes from. A passage is the average of its n-gram
vectors, and a linear softmax turns that average into a probability.
Embeddings and softmax are trained together in numpy. A document is as toxic
as its most toxic passage: a few insults in a long text would vanish in an
average over the whole.

Texts without n-grams, empty and null ones among them, get the model's bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.labelled import fold, training_sample, with_score
from orderstar.llm.tables import read

BUCKET_BITS = 18
SIZES = (4, 5)
DIMENSIONS = 8
PASSAGE_WORDS = 8
#: N-grams that fewer training documents hold say nothing about the others.
LEAST_DOCUMENTS = 3
#: Characters scored at once, in whole passages; bounds a task's memory whatever a text's length.
BLOCK = 2**20


def _characters(text: bytes) -> np.ndarray:
    """Code points in lower case (Latin letters), all white space and punctuation as one space value."""
    x = np.frombuffer((" " + text.decode("utf-8", "replace") + " ").encode("utf-32-le", "replace"), np.uint32)
    upper = ((x >= 65) & (x <= 90)) | ((x >= 192) & (x <= 222))
    x = x + upper * np.uint32(32)
    edge = (x < 48) | ((x > 57) & (x < 97)) | ((x > 122) & (x < 192))
    return np.where(edge, np.uint32(32), x)


def _ngrams(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size: positions where an n-gram begins that lies in one word (edges included), and its bucket."""
    edge = x == 32
    found, code, inside = [], x, np.zeros(len(x), bool)
    for n in range(2, max(SIZES) + 1):
        if len(x) < n:
            break
        code = code[: len(x) - n + 1] * np.uint32(0x01000193) + x[n - 1:]
        if n > 2:
            inside = inside[: len(x) - n + 1] | edge[n - 2: len(x) - 1]
        else:
            inside = inside[: len(x) - 1]
        if n in SIZES:
            at = np.flatnonzero(~inside)
            found.append((at, ((code[at] ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)))
    return found


def _passages(x: np.ndarray) -> np.ndarray:
    """Where each passage of PASSAGE_WORDS words begins."""
    edge = x == 32
    words = np.flatnonzero(edge[:-1] & ~edge[1:])
    return words[::PASSAGE_WORDS] if len(words) else np.zeros(1, np.int64)


@dataclass
class SubwordModel:
    """Scores texts; ``weights`` holds each n-gram's vector times the softmax weights (toxic minus clean)."""

    weights: np.ndarray
    bias: float

    def logit(self, text: bytes) -> float:
        x = _characters(text)
        starts = _passages(x)
        best = -np.inf
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK)))
            end = starts[last] + 1 if last < len(starts) else len(x)
            part, begin = x[starts[first]:end], starts[first:last] - starts[first]
            total, count = np.zeros(len(begin)), np.zeros(len(begin))
            for at, bucket in _ngrams(part):
                where = np.searchsorted(at, begin)
                sums = np.append(0.0, np.cumsum(self.weights[bucket], dtype=np.float64))
                total += np.diff(np.append(sums[where], sums[-1]))
                count += np.diff(np.append(where, len(at)))
            best = max(best, float((total / np.maximum(count, 12)).max()))
            first = last
        return best + self.bias

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        logits = np.array([self.logit(t) for t in texts], dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class _Bags:
    """The n-grams of some passages, with the passage of each."""

    def __init__(self, bucket: np.ndarray, passage: np.ndarray, passages: int) -> None:
        self.bucket, self.passage, self.passages = bucket, passage, passages
        self.size = np.maximum(np.bincount(passage, minlength=passages), 12)

    def means(self, scores: np.ndarray) -> np.ndarray:
        return np.bincount(self.passage, scores[self.bucket], self.passages) / self.size

    def only(self, chosen: np.ndarray) -> _Bags:
        place = np.cumsum(chosen) - 1
        keep = chosen[self.passage]
        return _Bags(self.bucket[keep], place[self.passage[keep]], int(chosen.sum()))


def train(texts: list[str], labels: np.ndarray, rounds: int = 8, steps: int = 25, rate: float = 0.05,
          decay: float = 0.002, seed: int = 7) -> SubwordModel:
    """Fit n-gram vectors and the softmax over them to whole labelled texts.

    In the first round every passage takes its document's label; after that
    only the passage that scores highest in each document counts. Both classes
    weigh the same. The softmax is linear, so a passage's gradient reaches
    each of its n-grams as one number times the softmax weights.
    """
    buckets, passages, doc, n = [], [], [], 0
    seen_in = np.zeros(2**BUCKET_BITS, np.int32)
    for d, text in enumerate(texts):
        x = _characters(text.encode("utf-8", "replace"))
        starts = _passages(x)
        grams = _ngrams(x)
        for at, bucket in grams:
            buckets.append(bucket)
            passages.append(n + np.maximum(np.searchsorted(starts, at, "right") - 1, 0))
        if grams:
            seen_in[np.unique(np.concatenate([b for _, b in grams]))] += 1
        doc.append(np.full(len(starts), d))
        n += len(starts)
    if not n or labels.min() == labels.max():
        sure = 4.0 if len(labels) and labels.min() == 1 else -4.0
        return SubwordModel(np.zeros(2**BUCKET_BITS, np.float32), sure)
    doc = np.concatenate(doc)
    every = _Bags(np.concatenate(buckets).astype(np.int64), np.concatenate(passages), n)
    common = seen_in >= LEAST_DOCUMENTS
    doc_start = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    per_doc = np.diff(np.append(doc_start, n))
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (2**BUCKET_BITS, DIMENSIONS)).astype(np.float32) * common[:, None]
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    step = 0
    for r in range(rounds):
        if r == 0:
            bags, of, weight = every, doc, balance[doc] / np.repeat(per_doc, per_doc)
        else:
            means = every.means(vectors @ (softmax[:, 1] - softmax[:, 0]))
            chosen = means >= np.repeat(np.maximum.reduceat(means, doc_start), per_doc)
            bags, of = every.only(chosen), doc[chosen]
            weight = balance[of] / np.bincount(of, minlength=len(labels))[of]
        for _ in range(steps):
            step += 1
            direction = softmax[:, 1] - softmax[:, 0]
            logit = bags.means(vectors @ direction) + bias[1] - bias[0]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[of]) * weight
            pushed = np.bincount(bags.bucket, (error / bags.size)[bags.passage], 2**BUCKET_BITS) * common
            pull = pushed.astype(np.float32) @ vectors
            grads = (pushed[:, None].astype(np.float32) * direction, np.stack([-pull, pull], axis=1),
                     np.array([-error.sum(), error.sum()], np.float32))
            for x, g, (m, v) in zip((vectors, softmax, bias), grads, state):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                x *= 1 - decay
                x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return SubwordModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def document_toxicity(
    spark: SparkSession, sf_dir: str, per_class: int = 2000, max_bytes: int = 10_000,
) -> DataFrame:
    """The probability that each document is toxic, from its whole text.

    The model learns from at most ``per_class`` toxic and as many clean
    documents of at most ``max_bytes``, none of them in the held-out fifth.
    """
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train(*training_sample(docs.where(~held_out), read(spark, sf_dir, "labels"), "toxic", per_class, max_bytes))
    return with_score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"))
