"""Aligning the tokens of two tokenizers over the same text.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) cut a text
differently. Their tokens are intervals of its bytes: sorted by start, a new
group begins wherever an interval starts at or beyond the furthest end so far,
which is where both tokenizers end a token. Inside a group tokens overlap.
The last tokens of a group end together and are linked; how often a pair of
ids is linked in the whole corpus says which id of A stands for an id of B.

The text is read with a space in front, as B adds one itself. Texts that are
null, empty or changed by a tokenizer (B takes U+2581 for a space) have no
tokens. Strings of special tokens are plain text. Repeated rows stay repeated,
columns other than doc_id and text are not read.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.tables import read, row_slices
from orderstar.llm.tokens import SPLIT, read_ranks, vocabulary_file
from orderstar.session import stored

#: Bytes of text or ids that are worked on together.
SLICE = 2**21
#: Words remembered by one task.
REMEMBERED = 2**17
#: Spaces that a tokenizer may join with what follows: such texts are encoded whole.
_SPACES_MEET = re.compile(r" (\s|\Z)")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class TokenizerPair:
    """Ids of a text under both vocabularies, remembered word by word: no token of either reaches over a word's space."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        if max(len(self.a_bytes), len(self.b_bytes)) > 2**16:
            raise ValueError("ids must fit into 16 bits")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.words: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes.fromhex(_BYTE_PIECE.fullmatch(piece)[1])
        return piece.replace("▁", " ").encode()

    def _encode(self, text: str) -> tuple[bytes, bytes] | None:
        """Ids of a space and ``text`` as 16-bit numbers, or None if a tokenizer changes the text."""
        whole = b" " + text.encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
            return None
        return array("H", a).tobytes(), array("H", b).tobytes()

    def ids(self, text: str) -> tuple[bytes, bytes]:
        """Both id sequences of a text as 16-bit numbers, empty if it has no tokens."""
        if not text:
            return b"", b""
        if _SPACES_MEET.search(" " + text):
            return self._encode(text) or (b"", b"")
        if len(self.words) > REMEMBERED:
            self.words.clear()
        words, known = text.split(" "), self.words
        for word in words:
            if word not in known:
                known[word] = self._encode(word)
        found = [known[word] for word in words]
        if None in found:
            return b"", b""
        return b"".join([x[0] for x in found]), b"".join([x[1] for x in found])


def token_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, given the tokens' bytes; both must cover the same bytes without gaps."""
    sizes = np.concatenate([a_sizes, b_sizes])
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - sizes
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    first = np.ones(len(order), bool)
    first[1:] = starts[order][1:] >= furthest[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(first) - 1
    return group[:len(a_sizes)], group[len(a_sizes):]


def aligned(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Tokens of each row of ``docs`` (doc_id, text) under both vocabularies, and their groups.

    Returns doc_id, a_ids and b_ids as 16-bit numbers, and a_last and b_last
    with one bit for each of them, set if the token is the last of its group.
    """
    context = docs.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        shared = context.broadcast((read_ranks(ranks_path), file.read()))
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*shared.value)
        for part in row_slices(batches, "text", SLICE):
            ids = list(zip(*map(pair.ids, part.column("text").to_pylist())))
            tokens = [np.frombuffer(b"".join(x), np.uint16) for x in ids]
            groups = token_groups(pair.a_sizes[tokens[0]], pair.b_sizes[tokens[1]])
            last = []
            for found, parts in zip(groups, ids):
                ends = np.diff(found, append=-1) != 0
                last.append([np.packbits(x).tobytes() for x in np.split(ends, np.cumsum([len(x) // 2 for x in parts])[:-1])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *[pa.array(x, pa.binary()) for x in (*ids, *last)]],
                ["doc_id", "a_ids", "b_ids", "a_last", "b_last"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, a_ids binary, b_ids binary, a_last binary, b_last binary")


class _Tokens:
    """The tokens of one vocabulary in several rows of :func:`aligned`."""

    def __init__(self, batch: pa.RecordBatch, side: str) -> None:
        ids, last = (batch.column(f"{side}_{x}").to_pylist() for x in ("ids", "last"))
        self.ids = np.frombuffer(b"".join(ids), np.uint16).astype(np.int64)
        self.counts = np.array([len(x) // 2 for x in ids], np.int64)
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(last, self.counts.tolist())]
        self.last = np.flatnonzero(np.concatenate(bits))


def _links(a: _Tokens, b: _Tokens) -> np.ndarray:
    """The linked ids of each group as one number, A's in the upper half."""
    return a.ids[a.last] << 32 | b.ids[b.last]


def link_counts(alignments: DataFrame) -> DataFrame:
    """a_id, b_id, links: how often each pair of ids is linked in all rows of :func:`aligned`.

    Of two tokens that end together one is the end of the other, so there are
    never more pairs than the bytes of both vocabularies.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "a_ids", SLICE):
            pairs, counts = np.unique(_links(*(_Tokens(part, x) for x in "ab")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs >> 32, pairs & (2**32 - 1), counts)],
                                             ["a_id", "b_id", "links"])

    found = alignments.mapInArrow(run, "a_id bigint, b_id bigint, links bigint")
    return found.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def _written(a: _Tokens, b: _Tokens, texts: list[str]) -> list[str]:
    """Each row's groups as text, like ``a1,a2|b1;a3|b2,b3``.

    ``texts`` holds every id with each sign that may follow it: those of A with , and |, then those of B with , and ;.
    """
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    a_counts, b_counts = (np.diff(x.last, prepend=-1) for x in (a, b))
    a_codes, b_codes = 2 * a.ids, 2 * b.ids + 2**17
    a_codes[a.last] += 1
    b_codes[b.last] += 1
    # Tokens of A stand behind all B tokens of earlier groups, those of B behind the A tokens of their own group too.
    codes[np.arange(len(a.ids)) + np.repeat(np.cumsum(b_counts) - b_counts, a_counts)] = a_codes
    codes[np.arange(len(b.ids)) + np.repeat(np.cumsum(a_counts), b_counts)] = b_codes
    ends = np.r_[0, np.cumsum(a.counts + b.counts)]
    return ["".join([texts[i] for i in codes[x:y].tolist()])[:-1] for x, y in zip(ends[:-1], ends[1:])]


def alignment_report(alignments: DataFrame) -> DataFrame:
    """One row for each row of ``alignments``: its tokens, groups and links, and how common its links are.

    ``n_best`` counts links whose pair is the most frequent one of its id of B,
    ties included; ``count_sum`` adds up the links that each link's pair has in
    all rows; ``groups`` writes the groups' ids as ``a1,a2|b1;a3|b2,b3``.
    """
    counts = link_counts(alignments).toPandas().sort_values(["a_id", "b_id"])
    best = counts["links"] == counts.groupby("b_id")["links"].transform("max")
    pairs = counts["a_id"].to_numpy(np.int64) << 32 | counts["b_id"].to_numpy(np.int64)
    shared = alignments.sparkSession.sparkContext.broadcast((pairs, counts["links"].to_numpy(np.int64), best.to_numpy(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared.value
        texts = [f"{i}{sign}" for signs in (",|", ",;") for i in range(2**16) for sign in signs]
        for part in row_slices(batches, "a_ids", SLICE):
            a, b = (_Tokens(part, x) for x in "ab")
            at = np.searchsorted(pairs, _links(a, b))
            ends = np.searchsorted(a.last, np.r_[0, np.cumsum(a.counts)])
            sums = [np.diff(np.r_[0, np.cumsum(x[at])][ends]) for x in (best, links)]
            numbers = [pa.array(x.astype(np.int64)) for x in (a.counts, b.counts, np.diff(ends), np.diff(ends), *sums)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *numbers, pa.array(_written(a, b, texts), pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = alignments.schema["doc_id"].dataType.simpleString()
    return alignments.mapInArrow(run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                      "n_best bigint, count_sum bigint, groups string")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of both vocabularies meet in each document, its groups given by their SHA-256."""
    alignments = stored(aligned(read(spark, sf_dir, "documents"), vocabulary_file(), vocabulary_file("piece_bpe_32k.model")),
                        "token-alignments")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment_report(alignments).select("*", digest.alias("groups_sha256")).drop("groups")
