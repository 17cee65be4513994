"""Token alignment against a plain recomputation with both tokenizer libraries."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from orderstar.llm import token_alignment
from orderstar.llm.tokens import vocabulary_file

#: Invented texts with odd spacing, signs of the tokenizers themselves and several scripts.
ODD = [None, "", " ", "  two  spaces ", "a \n b", "tab\tand\r\nline", "x▁y", "<s> <|endoftext|> <0x41>", "é ü ﬁ ① 漢字 🙂", " a",
       "\x00", "x" * 50_000, "the the the", "the the the"]


def byte_table() -> dict[str, int]:
    """The letters with which a byte-level vocabulary writes bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


def expected(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_best, count_sum and groups of each text, offset by offset."""
    tokenizers = pytest.importorskip("tokenizers")
    a = tokenizers.Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    letters = byte_table()
    groups = []
    for text in texts:
        found = a.encode(" " + text, add_special_tokens=False) if text else None
        ids = [found.ids, b.encode(text)] if text else [[], []]
        spelled = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                    for i in ids[1]]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            groups.append([])
            continue
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in spelled]
        parts = defaultdict(lambda: ([], []))
        common = sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                parts[common[bisect_left(common, end)]][side].append(i)
        groups.append([parts[c] for c in common])
    links = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    most: dict[int, int] = {}
    for (_, y), n in links.items():
        most[y] = max(most.get(y, 0), n)
    return [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(links[x[-1], y[-1]] == most[y[-1]] for x, y in g),
             sum(links[x[-1], y[-1]] for x, y in g),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)) for g in groups]


def test_alignment_equals_plain_recomputation(spark):
    rng = random.Random(7)
    words = "Alignment of tokenizers, l'école naïve; 12345 x_y running unbelievably: don't… über-straße".split()
    texts = [*ODD, *(" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, links int")
    found = token_alignment.aligned(docs, vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in token_alignment.alignment_report(found).collect()}
    for i, wanted in enumerate(expected(texts)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, r.groups) == wanted, i
        assert r.n_links == r.n_groups


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = token_alignment.aligned(docs, vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    assert token_alignment.alignment_report(found).count() == 0


def test_groups_break_where_both_tokens_end():
    a, b = token_alignment.token_groups(np.array([2, 3, 1, 4]), np.array([5, 2, 2, 1]))
    assert a.tolist() == [0, 0, 1, 1] and b.tolist() == [0, 1, 1, 1]
