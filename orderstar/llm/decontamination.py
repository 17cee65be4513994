"""Finding benchmark items inside training documents.

The benchmark items form a BM25 inverted index. Every passage of every
document is a query against it: block-max WAND walks the postings and returns
all items that score at least ``threshold`` of what their own text would. An
item found this way counts only if its question and its answer are both there,
measured by shared word sequences.

Passages overlap by half and are twice as long as the longest item, so each
copied item lies whole in one of them. Items of like length stand together and
share bounds: the most that each word can add to any of them. Most passages
stay under the threshold with these bounds alone, and the postings are walked
only for the rest.

An item's answer is its last sentence; items of one sentence are all question.
Null and empty texts contain nothing, and items without words are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstar.llm.tables import read
from orderstar.session import stored

K1, B = 1.2, 0.75
BLOCK = 64
SEQUENCE = 5
THRESHOLD = 0.8
OVERLAP = 0.8
#: Benchmark text in one index; larger benchmarks are searched index by index.
INDEX_BYTES = 8 * 2**20
#: Groups of items that share bounds, and the least items in one.
GROUPS, GROUP_ITEMS = 64, 8
#: Words of a text looked at together.
SLICE = 2**18

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 text without regard to case in any script; ASCII signs and white space part them."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").casefold().encode()
    return text.translate(_LETTERS).split()


def sequences(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of SEQUENCE words, or all words if there are fewer."""
    n = min(SEQUENCE, len(words))
    return set(zip(*[words[i:] for i in range(n)])) if n else set()


def question_and_answer(text: str) -> tuple[bytes, bytes]:
    """The item's text up to its last sentence, and that sentence."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n+", text) if words_of(s.encode())]
    if len(sentences) < 2:
        return text.encode(), b""
    return " ".join(sentences[:-1]).encode(), sentences[-1].encode()


@dataclass
class Benchmark:
    """What scores depend on besides the item: number, mean and largest length of all items, and items by word."""

    items: int
    mean: float
    longest: int
    known: dict[bytes, int]


class ItemIndex:
    """Postings of benchmark items, each score as a share of what the item's own text scores.

    ``whole`` describes the benchmark that the items are a part of; without it they are all there is.
    """

    def __init__(self, items: list[tuple[object, str]], whole: Benchmark | None = None) -> None:
        items = sorted([(i, t) for i, t in items if t and words_of(t.encode())], key=lambda x: len(words_of(x[1].encode())))
        self.ids = [i for i, _ in items]
        counts = [Counter(words_of(t.encode())) for _, t in items]
        self.parts = [[sequences(words_of(p)) for p in question_and_answer(t)] for _, t in items]
        lengths = [sum(c.values()) for c in counts]
        known = Counter(w for c in counts for w in c)
        whole = whole or Benchmark(len(items), sum(lengths) / max(1, len(lengths)), max(lengths, default=0), known)
        mean = whole.mean
        self.hop = max(32, whole.longest)
        rarity = {w: math.log(1 + (whole.items - whole.known[w] + 0.5) / (whole.known[w] + 0.5)) for w in known}
        self.terms = {w: i for i, w in enumerate(known, 1)}
        postings = defaultdict(list)
        for item, (c, n) in enumerate(zip(counts, lengths)):
            scores = {w: rarity[w] * f * (K1 + 1) / (f + K1 * (1 - B + B * n / mean)) for w, f in c.items()}
            own = sum(scores.values())
            for w, s in scores.items():
                postings[self.terms[w]].append((item, s / own))
        self.postings = {
            t: ([i for i, _ in p], [s for _, s in p],
                [max(s for _, s in p[a:a + BLOCK]) for a in range(0, len(p), BLOCK)])
            for t, p in postings.items()
        }
        self.best = [0.0, *[max(self.postings[t][2]) for t in range(1, len(known) + 1)]]
        group = max(GROUP_ITEMS, -(-len(items) // GROUPS))
        self.bounds = np.zeros((len(self.best), -(-len(items) // group)), np.float32)
        for t, (at, scores, _) in self.postings.items():
            np.maximum.at(self.bounds[t], np.array(at) // group, np.array(scores, np.float32))

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for a query of distinct terms, by block-max WAND."""
        least = threshold - 1e-9
        lists = [[self.postings[t][0][0], 0, t] for t in terms]
        found = []
        while lists:
            lists.sort()
            reach, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(lists):
                reach += self.best[t]
                if reach >= least:
                    pivot = i
                    break
            if pivot < 0:
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            blocks = [self._block(entry, item) for entry in lists[:pivot + 1]]
            if sum(top for top, _ in blocks) < least:
                after = [end + 1 for _, end in blocks] + [e[0] for e in lists[pivot + 1:pivot + 2]]
                target = max(item + 1, min(after))
            elif lists[0][0] == item:
                score = sum(self.postings[t][1][at] for _, at, t in lists[:pivot + 1])
                if score >= least:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for entry in lists[:pivot + 1]:
                self._advance(entry, target)
            lists = [e for e in lists if e[1] >= 0]
        return found

    def _block(self, entry: list, item: int) -> tuple[float, int]:
        """The best score and last item of the block that would hold ``item``."""
        items, _, tops = self.postings[entry[2]]
        at = entry[1] // BLOCK
        while at < len(tops) and items[min((at + 1) * BLOCK, len(items)) - 1] < item:
            at += 1
        if at == len(tops):
            return 0.0, 2**62
        return tops[at], items[min((at + 1) * BLOCK, len(items)) - 1]

    def _advance(self, entry: list, item: int) -> None:
        items, at = self.postings[entry[2]][0], entry[1]
        while at < len(items) and items[at] < item:
            at += 1
        entry[0], entry[1] = (items[at], at) if at < len(items) else (0, -1)

    def found_in(self, text: bytes, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Items in a text: item, first word of the passage, score, question overlap, answer overlap."""
        words = words_of(text)
        if not words or not self.ids:
            return []
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int64, len(words))
        found: dict[int, tuple] = {}
        for a in self._promising(terms, threshold):
            b = a + 2 * self.hop
            query = set(terms[a:b].tolist()) - {0}
            there = None
            for item, score in self.search(query, threshold):
                there = there or [set(zip(*[words[a + i:b] for i in range(n)])) for n in range(1, SEQUENCE + 1)]
                shared = [self._share(part, there) for part in self.parts[item]]
                if min(shared) >= overlap and (item not in found or found[item][2] < score):
                    found[item] = (item, a, score, *shared)
        return list(found.values())

    def _promising(self, terms: np.ndarray, threshold: float) -> Iterator[int]:
        """Where the passages begin whose distinct words could reach the threshold for some group of items."""
        hop, size = self.hop, len(self.best)
        step = max(1, SLICE // hop) * hop
        for first in range(0, len(terms), step):
            part = terms[first:first + step + hop]
            halves = -(-len(part) // hop)
            keys = np.unique(np.arange(len(part)) // hop * size + part)
            half = keys // size
            reach = np.zeros((halves + 1, self.bounds.shape[1]), np.float32)
            starts = np.flatnonzero(np.r_[True, half[1:] != half[:-1]])
            reach[half[starts]] = np.add.reduceat(self.bounds[keys % size], starts)
            both = (reach[:-1] + reach[1:]).max(axis=1) >= threshold - 1e-4
            yield from (first + hop * np.flatnonzero(both[:step // hop])).tolist()

    @staticmethod
    def _share(part: set, there: list[set]) -> float:
        if not part:
            return 1.0
        return len(part & there[len(next(iter(part))) - 1]) / len(part)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item with words: its shard, its length in words and its distinct words."""
    for batch in batches:
        words = [words_of(t.encode()) for t in batch.column("text").to_pylist()]
        rows = [(s, len(w), sorted(set(w))) for s, w in zip(batch.column("shard").to_pylist(), words) if w]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.binary())))],
            ["shard", "length", "words"])


def item_indexes(items: DataFrame, index_bytes: int = INDEX_BYTES) -> Iterator[ItemIndex]:
    """Indexes over all items, each built from at most about ``index_bytes`` of text."""
    items = items.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / index_bytes))
    in_order = lambda part: sorted(map(tuple, part.collect()), key=lambda x: (str(x[0]), x[1]))
    if shards == 1:
        yield ItemIndex(in_order(items))
        return
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    words = stored(items.select("shard", "text").mapInArrow(_item_words, "shard bigint, length bigint, words array<binary>"),
                   "item-words")
    number, total, longest = words.agg(F.count("*"), F.sum("length"), F.max("length")).first()
    each = words.select("shard", F.explode("words").alias("word"))
    known = stored(each.groupBy("word").count(), "word-counts")
    for shard in range(shards):
        own = each.where(F.col("shard") == shard).select("word").distinct()
        counts = {bytes(w): n for w, n in known.join(own, "word", "left_semi").collect()}
        yield ItemIndex(in_order(items.where(F.col("shard") == shard).drop("shard")),
                        Benchmark(number, (total or 0) / max(1, number), longest or 0, counts))


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                      overlap: float = OVERLAP) -> DataFrame:
    """One row for each benchmark item in each document (doc_id, text) that contains it.

    Returns doc_id, item_id, first_word of the best passage, score, question_overlap and answer_overlap.
    """
    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    types = [rows.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = (f"doc_id {types[0]}, item_id {types[1]}, first_word bigint, score double, "
              "question_overlap double, answer_overlap double")
    out = to_arrow_schema(StructType.fromDDL(schema))
    result = None
    for index in item_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                found = [(i, *hit) for i, t in enumerate(texts) if t
                         for hit in shared.value.found_in(t, threshold, overlap)]
                if found:
                    at, item, *rest = zip(*found)
                    ids = [shared.value.ids[i] for i in item]
                    columns = [batch.column("doc_id").take(pa.array(at)), ids, *rest]
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

        part = rows.mapInArrow(run, schema)
        result = part if result is None else result.unionByName(part)
    return result


def without_benchmark(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                      overlap: float = OVERLAP) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns kept."""
    at = docs.columns.index("text")
    for number, index in enumerate(item_indexes(items)):
        if number:
            docs = stored(docs, "decontaminated")
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(at).cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array(
                    [not t or not shared.value.found_in(t, threshold, overlap) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return benchmark_matches(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
