"""Quality of documents by a small convolutional network over their bytes, trained in numpy.

Learned filters slide over the whole UTF-8 text. Their strongest responses in
each of many overlapping chunks feed a layer of hidden units; the strongest
hidden responses of all chunks are combined into one probability that the
document is good. Long texts are read in slices, so memory does not grow with
a text's length.

Null and empty texts are one chunk of padding and get a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.labelled import fold, scoring_at_least, training_sample, with_score
from orderstar.llm.tables import read

STEP = 4  # bytes between two positions of a filter, which covers twice as many
HALF = 128  # bytes in half a chunk; chunks overlap by one half
BYTE_DIMENSIONS = 8
FILTERS = 24
HIDDEN = 16
SLICE = HALF * 1024


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, each padded with zero bytes to whole halves (one filter width at least), and their halves."""
    halves = np.array([(len(t) + 2 * STEP) // HALF + 1 for t in texts])
    return np.frombuffer(b"".join([t.ljust(h * HALF, b"\0") for t, h in zip(texts, halves.tolist())]), np.uint8), halves


@dataclass
class ByteNetwork:
    """The network's weights; calling it scores texts."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        width = 2 * STEP * BYTE_DIMENSIONS
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(1, 256, BYTE_DIMENSIONS), draw(width**-0.5, width, FILTERS), np.zeros(FILTERS, np.float32),
                   draw(FILTERS**-0.5, FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32),
                   draw(HIDDEN**-0.5, HIDDEN), np.zeros(1, np.float32))

    def responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's response at each position, and the bytes' vectors. ``data`` has STEP bytes more than positions."""
        vectors = self.embedding[data].reshape(-1, STEP * BYTE_DIMENSIONS)
        cut = STEP * BYTE_DIMENSIONS
        return vectors[:-1] @ self.filters[:cut] + vectors[1:] @ self.filters[cut:] + self.filter_bias, vectors

    def pooled(self, data: np.ndarray, halves: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each half chunk."""
        last = np.cumsum(halves) - 1
        tail = np.zeros(STEP, np.uint8)
        found = []
        for at in range(0, len(data), SLICE):
            part = data[at:at + SLICE + STEP]
            part = part if len(part) > SLICE else np.concatenate([data[at:], tail])
            grouped = self.responses(part)[0].reshape(-1, HALF // STEP, FILTERS)
            here = last - at // HALF
            _end_in_padding(grouped, here[(here >= 0) & (here < len(grouped))])
            found.append(grouped.max(axis=1))
        return np.concatenate(found)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        scores, at = np.zeros(len(texts)), 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size + len(texts[end]) < 8 * SLICE):
                size += len(texts[end])
                end += 1
            data, halves = _padded(texts[at:end])
            chunks = _chunks(self.pooled(data, halves), halves)
            top = np.maximum.reduceat(np.tanh(np.maximum(chunks, 0) @ self.hidden + self.hidden_bias), _starts(halves))
            scores[at:end] = 1 / (1 + np.exp(-(top @ self.out + self.out_bias[0]).astype(np.float64)))
            at = end
        return scores


def _end_in_padding(grouped: np.ndarray, last: np.ndarray) -> None:
    """Let the last position of each text see padding only, as the one before it does, and not the next text."""
    grouped[last, -1] = grouped[last, -2]


def _starts(halves: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(halves)[:-1]]


def _next_half(halves: np.ndarray) -> np.ndarray:
    """For each half chunk, the one it forms a chunk with: the next of its text, or itself at the end."""
    following = np.arange(1, halves.sum() + 1)
    following[np.cumsum(halves) - 1] -= 1
    return following


def _chunks(pooled: np.ndarray, halves: np.ndarray) -> np.ndarray:
    return np.maximum(pooled, pooled[_next_half(halves)])


def _gradients(net: ByteNetwork, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss, in the order of the network's fields."""
    data, halves = _padded(texts)
    response, vectors = net.responses(np.concatenate([data, np.zeros(STEP, np.uint8)]))
    grouped = response.reshape(-1, HALF // STEP, FILTERS)
    _end_in_padding(grouped, np.cumsum(halves) - 1)
    where = grouped.argmax(axis=1)
    pooled = np.take_along_axis(grouped, where[:, None], axis=1)[:, 0]
    following = _next_half(halves)
    other = pooled[following] > pooled
    active = np.maximum(np.maximum(pooled, pooled[following]), 0)
    units = np.tanh(active @ net.hidden + net.hidden_bias)
    top = np.maximum.reduceat(units, _starts(halves))
    chance = 1 / (1 + np.exp(-(top @ net.out + net.out_bias[0])))
    error = ((chance - labels) * weight).astype(np.float32)

    back = (units == np.repeat(top, halves, axis=0)) * np.repeat(error[:, None] * net.out, halves, axis=0)
    back = (back * (1 - units**2)).astype(np.float32)
    to_pool = (back @ net.hidden.T) * (active > 0)
    half = to_pool * ~other
    np.add.at(half, following, to_pool * other)
    sparse = np.zeros_like(grouped)
    np.put_along_axis(sparse, where[:, None], half[:, None], axis=1)
    sparse = sparse.reshape(-1, FILTERS)
    cut = STEP * BYTE_DIMENSIONS
    to_vectors = np.zeros_like(vectors)
    to_vectors[:-1] += sparse @ net.filters[:cut].T
    to_vectors[1:] += sparse @ net.filters[cut:].T
    to_vectors = to_vectors[:-1].reshape(-1, BYTE_DIMENSIONS)
    return [
        np.stack([np.bincount(data, to_vectors[:, i], 256) for i in range(BYTE_DIMENSIONS)], axis=1),
        np.concatenate([vectors[:-1].T @ sparse, vectors[1:].T @ sparse]),
        sparse.sum(axis=0), active.T @ back, back.sum(axis=0), top.T @ error, error.sum(keepdims=True),
    ]


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
          least_steps: int = 300, seed: int = 7) -> ByteNetwork:
    """Fit the network to whole labelled texts with Adam; both classes weigh the same."""
    net = ByteNetwork.new(seed)
    if not len(labels) or labels.min() == labels.max():
        net.out[:] = 0
        net.out_bias[:] = 4.0 if len(labels) and labels.min() == 1 else -4.0 if len(labels) else 0.0
        return net
    data = [t.encode("utf-8", "replace") for t in texts]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    fields = [net.embedding, net.filters, net.filter_bias, net.hidden, net.hidden_bias, net.out, net.out_bias]
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in fields]
    rng = np.random.default_rng(seed)
    per_epoch = -(-len(data) // batch)
    steps = max(epochs * per_epoch, least_steps)
    order = np.concatenate([rng.permutation(len(data)) for _ in range(-(-steps // per_epoch))])
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch:step * batch]
        if not len(chosen):
            break
        grads = _gradients(net, [data[i] for i in chosen], labels[chosen], weight[chosen] / len(chosen))
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for x, g, (m, v) in zip(fields, grads, state):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def quality_network(docs: DataFrame, labels: DataFrame, per_class: int, max_bytes: int) -> ByteNetwork:
    """A network trained on a bounded sample of the labelled documents outside the held-out third."""
    learnable = docs.where(fold(F.col("doc_id"), 3) != 1)
    return train(*training_sample(learnable, labels, "quality", per_class, max_bytes))


def document_quality(
    spark: SparkSession, sf_dir: str, per_class: int = 1500, max_bytes: int = 8_000,
) -> DataFrame:
    """The probability that each document is of good quality, from its whole text.

    The network learns from at most ``per_class`` good and as many bad
    documents of at most ``max_bytes``, none of them in the held-out third.
    """
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    network = quality_network(docs, read(spark, sf_dir, "labels"), per_class, max_bytes)
    return with_score(docs, network).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_bytes: int = 8_000) -> DataFrame:
    """``docs`` without those that the network rejects, all columns kept."""
    network = quality_network(docs, labels, per_class, max_bytes)
    return scoring_at_least(docs, network, 0.5)
