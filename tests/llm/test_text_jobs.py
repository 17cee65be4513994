"""Text jobs against brute force on small rows that the tests make up, odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderstar.llm import (
    byte_cnn, decontamination, exact_dedup, html_text, packing, simhash, subwords, url_filter, warc,
)
from orderstar.llm.components import connected_components
from orderstar.llm.tokens import WordTokenizer, read_ranks, vocabulary_file

WORDS = "the cat sat on a mat while seven grey birds sang old songs above quiet river stones".split()


def made_up_texts() -> list[tuple]:
    """Invented documents: copies, near copies, white-space variants, nulls, empty texts, a repeated row."""
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(20)]
    texts = [*base, *base[:6], base[0].replace(" ", " \n"), base[1] + " extra", None, "", " ", "x" * 100_000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, base[3], "s1")]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results and helpers must not get in the way.
    return spark.createDataFrame([(*r, 1, "k") for r in made_up_texts()],
                                 "doc_id long, text string, source string, count int, kept string")


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, t, _ in made_up_texts():
        words = (t or "")
        groups[" ".join(words.replace("\n", " ").split(" ")) if "\n" not in words else " ".join(words.split())].append(i)
    got = exact_dedup.exact_copies(docs, hash_all=True).collect()
    assert len(got) == len(made_up_texts())
    for r in got:
        members = next(g for g in groups.values() if r.doc_id in g and (r.doc_id is not None or len(g) > 1))
        if r.doc_id is not None:
            assert r.keep_id == min(i for i in members if i is not None) and r.group_size == len(members)
    stay = exact_dedup.without_copies(docs)
    assert stay.columns == docs.columns and stay.count() == len(groups)


def test_near_copies_equal_brute_force(docs):
    got = simhash.near_copies(docs, 4, 4, tile=3).collect()
    prints = np.array([int(r.fingerprint, 16) for r in got], np.uint64)
    ids = np.array([10**6 if r.doc_id is None else r.doc_id for r in got])
    near, label = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4, ids
    for _ in ids:
        label = np.where(near, label[None], 10**7).min(axis=1)
    assert label.tolist() == [r.component_id for r in got]
    assert simhash.fingerprint(b"", 4) == 0
    assert simhash.without_near_copies(docs, 4, 4).count() == len(set(label))


def test_fingerprints_equal_plain_recomputation(docs):
    got = {(r.doc_id, r.fingerprint) for r in simhash.near_copies(docs, 4, 4).select("doc_id", "fingerprint").collect()}
    wanted = set()
    for i, text, _ in made_up_texts():
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()
        words = lower.split()
        shingles = [b" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        wanted.add((i, f"{bits:016x}"))
    assert got == wanted


def test_hashes_of_equal_texts(docs):
    got = {(r.doc_id, r.text_sha256) for r in exact_dedup.exact_copies(docs, hash_all=True).collect()}
    assert got == {(i, hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()) for i, text, _ in made_up_texts()}


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (60, 60), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, 40: 40, 50: 40}


def test_empty_pages_labels_and_benchmark(spark, docs, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert html_text.extracted(pages).count() == 0
    assert url_filter.judged(pages, rules).count() == 0
    assert warc.read_archives(warc.write_archives(pages, scratch_dir)).count() == 0
    assert decontamination.benchmark_matches(docs, items).count() == 0
    assert decontamination.without_benchmark(docs, items).count() == docs.count()
    assert byte_cnn.good_documents(docs, labels).columns == docs.columns


def test_filters_leave_columns_with_helpers_names_alone(spark):
    names = ["_score", "_row_id", "_row_hash", "copy", "doc", "bucket", "fingerprint", "text_sha256", "item_id", "label"]
    schema = "doc_id long, text string, quality int, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(i, "good plain words about birds" if i % 2 else "zzzz qqqq !!!! ####", i % 2, *names) for i in range(60)]
    docs = spark.createDataFrame([*rows, (None,) * len(rows[0])], schema)
    items = spark.createDataFrame([(1, "an item that no document holds")], "item_id long, text string")
    for kept, least in ((byte_cnn.good_documents(docs, docs), 30), (exact_dedup.without_copies(docs), 3),
                        (simhash.without_near_copies(docs, 4, 4), 3), (decontamination.without_benchmark(docs, items), 61)):
        assert kept.columns == docs.columns and kept.count() >= least
        assert all(tuple(r)[3:] in (tuple(names), (None,) * len(names)) for r in kept.collect())


def test_packing_is_a_round_trip(docs):
    tokenizer = WordTokenizer(read_ranks(vocabulary_file()))
    pieces = packing.pack(docs, vocabulary_file(), bucket_tokens=3000).collect()
    wanted = defaultdict(int)
    for i, t, _ in made_up_texts():
        wanted[i] += len(tokenizer.ids(t or "")) // 2 + 1
    found, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        found[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == wanted
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_pieces_hold_the_documents_ids(docs):
    tokenizer = WordTokenizer(read_ranks(vocabulary_file()))
    texts = [(i, t) for i, t, _ in made_up_texts() if i not in (None, 2)]
    ids = {i: [*np.frombuffer(tokenizer.ids(t or ""), np.uint16).tolist(), 0] for i, t in texts}
    ends = dict.fromkeys(ids, 0)
    for p in sorted(packing.pack(docs, vocabulary_file(), bucket_tokens=3000).where("doc_id <> 2").collect(), key=lambda p: p.start):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] += p.length
        piece = np.array(ids[p.doc_id][p.start:ends[p.doc_id]], "<u4")
        assert p.ids_crc32 == zlib.crc32(piece.tobytes())
    assert ends == {i: len(x) for i, x in ids.items()}


def test_windows_follow_the_mixture():
    queues = {s: packing._Queue(share, 0.0) for s, share in (("a", 0.5), ("b", 0.3), ("c", 0.2))}
    for s, q in queues.items():
        q.left = int(q.share * 100_000)
        q.rows.append((s, 0, q.left, np.zeros(q.left, np.uint32), 0))
    served = defaultdict(int)
    for number, _, source, (_, _, ids, _) in packing.fill(queues):
        served[source] += len(ids)
        if number == 50:
            break
    total = sum(served.values())
    assert all(abs(served[s] - share * total) < 1024 for s, share in (("a", 0.5), ("b", 0.3), ("c", 0.2)))


def test_token_ids_equal_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer = WordTokenizer(read_ranks(vocabulary_file()))
    for text in ["a  b   c", "a \n b", "\n \n x", " lead", "trail ", "", "<|endoftext|> x", "it's  we'll\t\tx", "é  ü 12"]:
        assert np.frombuffer(tokenizer.ids(text), np.uint16).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_block_max_wand_finds_all_above_the_threshold():
    rng = random.Random(1)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(4, 14))) + f" rare{i}") for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(60):
        query = set(rng.sample(range(1, len(index.terms) + 1), 20))
        scores = defaultdict(float)
        for t in query:
            for i, s in zip(*index.postings[t][:2]):
                scores[i] += s
        for threshold in (0.1, 0.3, 0.6):
            assert {i for i, _ in index.search(query, threshold)} == {i for i, s in scores.items() if s >= threshold - 1e-9}


def test_benchmark_items_are_found_in_documents(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(12)) + ". " + " ".join(word() for _ in range(6)) + ".") for i in range(5)]
    question = items[2][1].split(". ")[0]
    filler = " ".join(word() for _ in range(90))
    texts = [(1, f"{filler} {items[0][1].upper()} {filler}"), (2, filler), (3, None), (4, ""), (5, f"{filler} {question}"),
             (None, items[1][1])]
    docs = spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id long, text string, score double")
    bench = spark.createDataFrame([*items, (9, None), (10, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert got == {(1, 0), (None, 1)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()} == {2, 3, 4, 5}


def test_scores_do_not_depend_on_how_items_are_split(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(5, 40))) + f" rare{i}") for i in range(40)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    text = " ".join(t.rsplit(" ", 1)[0] for _, t in items[::3]).encode()
    found = [{(index.ids[i], a, round(score, 9)) for index in decontamination.item_indexes(bench, size)
              for i, a, score, *_ in index.found_in(text, 0.3, 0.5)} for size in (2**20, 2000)]
    assert found[0] and found[0] == found[1]


def test_benchmark_items_in_accented_capitals_are_found(spark):
    # An invented item and an invented document that quotes it.
    item = "Où était né l'élève français à l'école près du château? Il était né à Orléans, où l'été est très doux."
    docs = spark.createDataFrame([(1, f"Avant. {item.upper()} Après."), (2, "Où était né le château?")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()] == [(1, 7)]
    assert [r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()] == [2]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def long_distance(one: str, other: str, most: int) -> int:
    """The edit distance of two lines of any length, or ``most + 1`` if it is more.

    One column of the distance table at a time, its steps up and down held as the bits of two integers.
    """
    start, end = 0, min(len(one), len(other))
    while start < end and one[start] == other[start]:
        start += 1
    tail = 0
    while tail < end - start and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    one, other = one[start:len(one) - tail], other[start:len(other) - tail]
    if not one or not other:
        return min(most + 1, max(len(one), len(other)))
    if len(one) > len(other):
        one, other = other, one
    places: dict[str, int] = {}
    for i, c in enumerate(one):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(one)) - 1, 1 << len(one) - 1
    up, down, found = full, 0, len(one)
    for left, c in zip(range(len(other) - 1, -1, -1), other):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        right, back = down | full & ~(level | up), up & level
        found += bool(right & last) - bool(back & last)
        if found - left > most:
            return most + 1
        right, back = right << 1 | 1, back << 1
        up, down = (back | ~(same | down | right)) & full, right & (same | down) & full
    return found


def test_long_distances_equal_the_plain_table():
    rng = random.Random(6)
    for _ in range(300):
        x, y = ("".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(2))
        y = x[:40] + y[:9] + x[45:] if rng.random() < 0.5 else y
        for most in (3, 20, 90):
            assert long_distance(x, y, most) == min(distance(x, y), most + 1)


def test_main_text():
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First <b>long</b> paragraph of the "
            "article,<br>with  more words than any menu has.<p>Short.<form>Mail <input></form><aside>Related</aside>"
            "<p>Last paragraph of the article with a good many words in it.</p><div id=comments><p>I disagree with all of "
            "this and say so at length.</p></div></article><footer>&copy; site</footer></body></html>")
    assert html_text.main_text(page) == (
        "A & B\nFirst long paragraph of the article, with more words than any menu has.\nShort.\n"
        "Last paragraph of the article with a good many words in it.")
    assert html_text.main_text("") == "" and html_text.main_text("<nav>x</nav>") == ""


LONG = "A paragraph of the article that says a good many things at length, as such paragraphs do, before it ends."


@pytest.mark.parametrize("part, stays", [
    ("<div class='article-header'><h1>Headline</h1></div>", "Headline"),
    (f"<p class='social-history'>{LONG}</p>", LONG),
    ("<p class='search-engines'>Short.</p>", "Short."),
    ("<div class='header'><h2>Part two</h2></div>", "Part two"),
    ("<div class='related-stories'><a href=/1>One other story</a> <a href=/2>Another</a></div>", None),
    ("<ul class='main-nav-list'><li>Home<li>News</ul>", None),
    (f"<div class='ad-box wide'>{LONG}</div>", None),
    (f"<section id='reader-comments'><p>{LONG}</p></section>", None),
    ("<div class='cookie-notice'>We use cookies.</div>", None),
    ("text<hr class='ad'>", "text"),
])
def test_names_of_page_parts(part, stays):
    # Made-up pages around one part whose name holds a word for menus, adverts and the like.
    page = f"<body><article><p>First. {LONG}</p>{part}<p>Last. {LONG}</p></article></body>"
    assert html_text.main_text(page) == "\n".join(x for x in (f"First. {LONG}", stays, f"Last. {LONG}") if x)


def test_odd_pages(spark):
    html = f"<article><p>{LONG}</p></article>"
    rows = [(1, "u", html), (1, "u", html), (2, None, None), (None, "v", ""), (3, "w", "<p>" + f"{LONG} <b>x</b>" * 20_000)]
    pages = spark.createDataFrame([(*r, "k", 5) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    got = sorted(((r.page_id or 0, r.n_chars) for r in html_text.extracted(pages).collect()))
    assert got == [(0, 0), (1, len(LONG)), (1, len(LONG)), (2, 0), (3, 20_000 * (len(LONG) + 2))]


def test_url_rules(spark):
    urls = ["https://www.Example.com/en/1", "http://example.com/en/?q", "http://a.example.com/en/x", "http://b.com", "http://b.com/",
            "http://x.net/es/1#f", "http://x.net/es", "mailto:x", None, "http://notexample.com/en/"]
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judged(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("example.com/en/", "block"), (None, "allow"),
        ("com/", "allow"), ("net/es/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow")]


def test_archives_are_a_round_trip(spark, scratch_dir):
    rows = [(1, "u", "a"), (2, "u", "a"), (3, None, None), (4, "", ""), (5, "x y\n", "é" * 700_000), (None, "q", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, scratch_dir)).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 2, 3: 4}


def test_damaged_archives_are_refused():
    good = warc.record(1, "http://a/", b"payload", None, "2024-01-01T00:00:00Z")
    assert [r["page_id"] for r in warc.records(io.BytesIO(good + good))] == [1, 1]
    plain = zlib.decompress(good, 31).replace(b"payload\r\n", b"PAYLOAD\r\n")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    for bad in (good[:-20], packer.compress(plain) + packer.flush()):
        with pytest.raises(warc.DamagedArchive):
            list(warc.records(io.BytesIO(bad)))


@pytest.mark.parametrize("job, least", [(byte_cnn.document_quality, 0.9), (subwords.document_toxicity, 0.85)])
def test_held_out_accuracy(spark, sf001, job, least):
    label = "quality" if job is byte_cnn.document_quality else "toxic"
    scored = job(spark, sf001)
    assert scored.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_does_not_depend_on_neighbours():
    network = byte_cnn.ByteNetwork.new(3)
    texts = [b"", b"some words", b"x" * 119, b"", b"\xff\xfe\xfd\xfc", "é".encode() * 300, b"", b"QZ!?"]
    alone = np.concatenate([network([t]) for t in texts])
    assert np.allclose(network(texts), alone, rtol=0, atol=1e-6)


def test_models_without_labels_still_score():
    for module in (byte_cnn, subwords):
        model = module.train([], np.zeros(0, np.int64))
        assert np.isfinite(model([b"", b"text", "é".encode() * 10])).all()
