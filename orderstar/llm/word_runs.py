"""Periodic runs: stretches of a text that say the same words again and again.

A run repeats its first ``period`` words at least four times and cannot be made
longer. Runs are found on a grammar of the text. Re-Pair gives the most frequent
pairs of neighbouring symbols symbols of their own until no pair occurs twice.
Every run crosses the boundary between the two halves of some symbol, or one
between symbols of the remaining text. So each boundary is searched once, and
what is found there holds wherever the symbol was derived. The intervals
are merged into maximal ones.

Most texts hardly repeat: only stretches in which every pair of neighbouring
words is frequent enough for a run go into the grammar.

Words are what white space (0x20 and 0x09 to 0x0D) leaves. Null and empty texts
have no words and no runs. Rows are read one by one, repeated ones too; columns
other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import row_slices

#: Fewest repeats and words of a run. The search needs at least four repeats.
REPEATS, WORDS = 4, 6
#: Bytes of text whose words share a grammar.
SLICE = 2**22


def neighbours_ranked(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number its rank among all different ones, and how often it occurs."""
    _, rank, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    return rank, counts[rank]


def repetitive(words: np.ndarray, text: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Positions of words that may lie in a run; ``text`` numbers the text of each word.

    Each pair of neighbouring words in a run occurs there ``repeats - 1`` times at least.
    """
    if len(words) < least:
        return np.zeros(0, np.int64)
    kinds = int(words.max()) + 1
    pairs = (text[:-1] * kinds + words[:-1]) * kinds + words[1:]
    ordered = np.sort(pairs)
    often = np.unique(ordered[repeats - 2:][ordered[repeats - 2:] == ordered[:len(ordered) - repeats + 2]])
    if not len(often):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(often, pairs), len(often) - 1)
    fits = np.r_[False, (often[at] == pairs) & (text[1:] == text[:-1]), False]
    starts, ends = np.flatnonzero(~fits[:-1] & fits[1:]), np.flatnonzero(fits[:-1] & ~fits[1:]) + 1
    long = ends - starts >= least
    return _ranges(starts[long], ends[long])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _chosen(weight: np.ndarray, touches: np.ndarray) -> np.ndarray:
    """Pairs heavier than both neighbours, and every other one of equal neighbours; none overlaps another.

    ``touches`` says whether a pair shares a symbol with the one before it.
    """
    new = ~touches | (weight != np.r_[-1, weight[:-1]])
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    own = weight[starts]
    before = np.where(touches[starts], np.r_[0, own[:-1]], 0)
    after = np.where(np.r_[touches[starts][1:], False], np.r_[own[1:], 0], 0)
    wins = (own > before) & (own > after)
    return np.flatnonzero(wins[group] & ((np.arange(len(weight)) - starts[group]) % 2 == 0))


def re_pair(words: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Places of each new symbol as (symbol, start, middle, end), then what remains, with -1 for its symbols.

    In each round the pairs that occur most often win against those they
    overlap. Ties are broken by a hash, which keeps the grammar shallow.
    What remains gives one place for each boundary, its stretch from start to end.
    """
    symbols, start = words.astype(np.int64), np.arange(len(words))
    end, names = start + 1, int(words.max()) + 1
    stretch = stretch.copy()
    while len(symbols) > 1:
        pairs = symbols[:-1] * names + symbols[1:]
        same = np.flatnonzero(stretch[:-1] == stretch[1:])
        kind, count = neighbours_ranked(pairs[same])
        often = count > 1
        same, kind, count = same[often], kind[often], count[often]
        if not len(same):
            break
        mixed = (kind.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(34)
        touches = np.r_[False, same[1:] == same[:-1] + 1]
        won = _chosen(count.astype(np.int64) << 30 | mixed.astype(np.int64), touches)
        at = same[won]
        _, symbol = np.unique(kind[won], return_inverse=True)
        yield symbol + names, start[at], end[at], end[at + 1]
        symbols[at], end[at] = symbol + names, end[at + 1]
        names += int(symbol.max()) + 1
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, start, end, stretch = symbols[left], start[left], end[left], stretch[left]
    cuts = np.r_[True, stretch[1:] != stretch[:-1]]
    whole = np.cumsum(cuts) - 1
    first, last = start[cuts], end[np.r_[cuts[1:], True]]
    inner = np.flatnonzero(~cuts)
    yield np.full(len(inner), -1), first[whole[inner]], start[inner], last[whole[inner]]


def next_equal(names: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """How far behind each position its name occurs again in its stretch; 0 if it doesn't or the name is negative."""
    order = np.argsort(names, kind="stable")
    again = (names[order[1:]] == names[order[:-1]]) & (names[order[1:]] >= 0) & (stretch[order[1:]] == stretch[order[:-1]])
    gap = np.zeros(len(names), np.int64)
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return gap


def _equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two sequences have in common from the start on."""
    at, step, most = 0, 16, min(len(one), len(other))
    while at < most:
        differs = one[at:at + step][:most - at] != other[at:at + step][:most - at]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return most


def runs_across(words: np.ndarray, stretch: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray,
                repeats: int, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs that cross the middle of a window, cut at its ends, as (window, start, end, period).

    For periods up to ``size``, the next place of the ``size`` words at a
    position inside the run is one period away. One of five positions at and
    before the middle has enough of the run behind it.
    """
    size, names = 1, np.where(np.bincount(words)[words] > 1, words, -1)
    bounds = np.r_[np.flatnonzero(np.r_[True, stretch[1:] != stretch[:-1]]), len(words)]
    wide = np.flatnonzero(high - low >= least)
    while len(wide):
        gap, step, found = next_equal(names, stretch), max(1, size // 2), []
        for back in range(5):
            at = middle[wide] - back * step
            inside = at >= low[wide]
            window, at = wide[inside], at[inside]
            period = gap[at]
            fits = (period > size // 2) & (period <= size) & (high[window] - low[window] >= repeats * period)
            found.append(np.stack([period[fits], at[fits], window[fits]]))
        periods, places, windows = np.concatenate(found, axis=1)
        run = (0, 0, 0)
        for i in np.lexsort((places, periods)).tolist():
            period, at, window = int(periods[i]), int(places[i]), int(windows[i])
            if run[2] != period or not run[0] <= at <= run[1] - 2 * period:
                part = np.searchsorted(bounds, at, "right")
                first, last = bounds[part - 1], bounds[part]
                end = at + period + _equal_words(words[at:last - period], words[at + period:last])
                start = at - _equal_words(words[first:at][::-1], words[first + period:at + period][::-1])
                run = (int(start), int(end), period)
            start, end = max(run[0], low[window]), min(run[1], high[window])
            if start < middle[window] < end and end - start >= max(least, repeats * period):
                yield window, int(start), int(end), period
        size *= 2
        wide = wide[high[wide] - low[wide] >= repeats * (size // 2 + 1)]
        if len(wide):
            half = size // 2
            joined = np.full(len(names), -1)
            both = np.flatnonzero((names[:-half] >= 0) & (names[half:] >= 0) & (stretch[:-half] == stretch[half:]))
            rank, count = neighbours_ranked(names[both] * (len(names) + int(words.max()) + 1) + names[both + half])
            joined[both[count > 1]] = rank[count > 1]
            names = joined


def maximal(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) without those that lie inside another of the same period, by start and period."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 1] + runs[:, 2] * (runs[:, 1].max() + 1))
    reach -= runs[:, 2] * (runs[:, 1].max() + 1)
    kept = np.ones(len(runs), bool)
    kept[1:] = (runs[1:, 2] != runs[:-1, 2]) | (runs[1:, 1] > reach[:-1])
    runs = runs[kept]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, text: np.ndarray, repeats: int = REPEATS, least: int = WORDS) -> np.ndarray:
    """All runs as rows (start, end, period), for words given as small numbers and the number of each word's text."""
    place = repetitive(words, text, repeats, least)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    stretch = np.cumsum(np.r_[True, (place[1:] != place[:-1] + 1) | (text[place[1:]] != text[place[:-1]])])
    words = np.unique(words[place], return_inverse=True)[1]
    places = [np.concatenate(x) for x in zip(*re_pair(words, stretch))]
    symbol, low, middle, high = places
    # One place of each symbol is searched; boundaries of what remains stand for themselves.
    own = np.where(symbol < 0, -1 - np.arange(len(symbol)), symbol)
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.r_[True, own[order][1:] != own[order][:-1]][:len(order)])
    ends = np.r_[first[1:], len(order)]
    one = order[first]
    found = []
    for window, start, end, period in runs_across(words, stretch, low[one], middle[one], high[one], repeats, least):
        derived = low[order[first[window]:ends[window]]] - low[one[window]]
        found.append(np.stack([derived + start, derived + end, np.full(len(derived), period)], axis=1))
    runs = maximal(np.concatenate(found)) if found else np.zeros((0, 3), np.int64)
    runs[:, 1] += place[runs[:, 0]] - runs[:, 0]
    runs[:, 0] = place[runs[:, 0]]
    return runs


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, least: int = WORDS) -> DataFrame:
    """Runs of each row of ``docs`` (doc_id, text) and its text without their repeats.

    Returns doc_id, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``: the words, joined by single spaces, that no run
    holds after its first period.
    """
    if repeats < 4:
        raise ValueError("runs must repeat at least four times")
    rows = docs.select(docs["doc_id"].alias("doc_id"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("text"))
    run_type = pa.struct([(x, pa.int64()) for x in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "text", SLICE):
            split = [x.split() for x in part.column("text").to_pylist()]
            names: dict[bytes, int] = {}
            words = np.array([names.setdefault(w, len(names)) for x in split for w in x], np.int64)
            ends = np.cumsum([0] + [len(x) for x in split])
            text = np.repeat(np.arange(len(split)), np.diff(ends))
            runs = find_runs(words, text, repeats, least)
            cuts = np.searchsorted(runs[:, 0], ends)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                split[i] = [split[i][j] for j in np.flatnonzero(kept[ends[i]:ends[i + 1]]).tolist()]
            start = runs[:, 0] - ends[text[runs[:, 0]]]
            values = [pa.array(x) for x in (start, runs[:, 1] - runs[:, 0], runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(values, fields=list(run_type)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists, pa.array([b" ".join(x).decode() for x in split], pa.string())],
                ["doc_id", "runs", "collapsed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: how many runs it has, its longest one, and SHA-256 sums of its runs and its
    collapsed text. Of equally long runs the first counts, then the one with the smallest period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return (
        periodic_runs(docs).withColumn("longest", longest)
        .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest")["col2"]).alias("start"),
                F.col("longest")["length"].alias("length"), (-F.col("longest")["col3"]).alias("period"),
                F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
        .withColumn("exponent_milli", F.expr("1000 * length div period"))
    )
