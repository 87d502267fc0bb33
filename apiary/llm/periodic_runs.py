"""Finds stretches of a text that repeat with a period, and collapses each to its first period.

A run is a stretch of consecutive words in which words ``q`` apart are identical, ``q`` being
its smallest period, and which no neighbouring word extends.  Suppose it starts at ``i`` and
ends before ``e``.  Then the suffixes that start at ``i`` and at ``i + q`` share exactly
``e - i - q`` words, and no suffix that starts between them shares as many.  So runs are found
from the suffixes of a text alone:

* suffixes are sorted by prefix doubling, and neighbours compared (their LCP, the number of
  words they share);
* suffix classes are united by decreasing LCP, as Kruskal's algorithm takes edges.  Each class
  keeps its positions in order, and the smaller class is merged into the larger one;
* two positions that become neighbours in a class, no further apart than the LCP, are the start
  of a run and its first repetition, unless the word before continues the period.

Only suffixes that share many words matter, so most texts end at a first test: no sequence of
that length occurs in them twice.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words at least, and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Words that are searched for repeated sequences at once.
CHUNK_WORDS = 1 << 17

RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shared_at_least(min_words: int, min_periods: int) -> int:
    """The fewest words that the suffixes at the start of a run and one period later share."""
    return -(-min_words * (min_periods - 1) // min_periods)


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def with_repeated_sequences(texts: list[np.ndarray], length: int) -> np.ndarray:
    """Which texts (word numbers) hold some sequence of ``length`` words twice.

    Sequences are compared by 64-bit hashes, so a text may be named in error, never missed.
    """
    sizes = np.array([len(x) for x in texts])
    hashes = (np.concatenate(texts).astype(np.uint64) + np.uint64(1)) * _MIX
    hashes ^= hashes >> np.uint64(29)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * _MIX + (hashes[step:] ^ (hashes[step:] >> np.uint64(31)))
        covered += step
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(hashes)]
    inside = np.arange(len(hashes)) + length <= np.cumsum(sizes)[owner]
    owner = owner[inside]
    hashes = (hashes[inside] ^ owner.astype(np.uint64)) * _MIX
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    found = np.zeros(len(texts), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
        found[owner[twice[at] == hashes]] = True
    return found


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and how many words each shares with the one before.

    ``words`` holds a number per word.  Ranks of prefixes double in length until all differ.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while (reach := 1 << len(ranks) - 1) < n:
        key = ranks[-1] * (n + 1)
        key[:-reach] += ranks[-1][reach:] + 1
        order = np.argsort(key)
        key = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        ranks.append(new)
        if new[order[-1]] == n - 1:
            break
    order = np.argsort(ranks[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        rank = np.append(ranks[level], -1)
        same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (a < n) & (b < n)
        step = same.astype(np.int64) << level
        a, b, shared = a + step, b + step, shared + step
    return order, np.append(0, shared)


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``min_words`` words and ``min_periods``
    periods, by start, then period."""
    if len(words) < min_words:
        return []
    order, shared = sorted_suffixes(words)
    edges = np.flatnonzero(shared >= shared_at_least(min_words, min_periods))
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    before = np.append(-1, words[:-1]).tolist()  # the word before each position
    of, follows = [None] * len(words), [-1] * len(words)  # the class of a position; the next position in it
    runs, open_, level = [], [], 0
    for a, b, lcp in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist()):
        if lcp < level:
            runs += [x for x in open_ if follows[x[0]] == x[0] + x[2]]
            open_ = []
        level = lcp
        small, large = of[a] or [a], of[b] or [b]
        of[a], of[b] = small, large
        if len(small) > len(large):
            small, large = large, small
        inserted = -1
        for x in small:
            i = bisect_left(large, x)
            if i:
                left = large[i - 1]
                follows[left] = x
                if left != inserted:
                    near(open_, left, x, lcp, before, min_words, min_periods)
            if i < len(large):
                follows[x] = large[i]
                near(open_, x, large[i], lcp, before, min_words, min_periods)
            large.insert(i, x)
            of[x] = large
            inserted = x
    return sorted((runs + [x for x in open_ if follows[x[0]] == x[0] + x[2]]), key=lambda r: (r[0], r[2]))


def near(found: list, a: int, b: int, lcp: int, before: list[int], min_words: int, min_periods: int) -> None:
    """Notes the run that two new neighbours start, if it is long enough and starts there."""
    period = b - a
    if period * (min_periods - 1) <= lcp and period + lcp >= min_words and (not a or before[a] != before[b]):
        found.append((a, period + lcp, period))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most periods, compared exactly; ties go to the smallest start, then period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside every run's repetitions of its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _search(texts: list[bytes], min_words: int, min_periods: int):
    """For each text the number of its words, its runs, and the text without repetitions."""
    shared, first = shared_at_least(min_words, min_periods), 0
    while first < len(texts):
        split, numbers, known, size = [], [], WordNumbers(), 0
        while first + len(split) < len(texts) and size < CHUNK_WORDS:
            words = texts[first + len(split)].split()
            split.append(words)
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            size += len(words)
        for words, x, repeats in zip(split, numbers, with_repeated_sequences(numbers, shared)):
            runs = periodic_runs(x, min_words, min_periods) if repeats else []
            yield len(words), runs, b" ".join(without_repetitions(words, runs) if runs else words)
        first += len(split)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Adds what repeats in each text.

    * ``n_words``: words of the text;
    * ``runs``: an array of (start, length, period) in words, by start, then period;
    * ``strongest``: the run with the most periods (length / period, compared exactly; ties go
      to the smaller start, then period), null without runs;
    * ``collapsed``: the words, joined by one space, without those that a run contains after its
      first period.

    ``docs`` needs ``text``; other columns pass through, and those with these names are
    replaced.  A word is a run of characters other than ASCII white space.  Null and empty texts
    have no words, no runs and an empty ``collapsed``.  Repeated rows all stay.  An empty table
    gives an empty result.  Texts are searched whole; memory follows the longest one.
    """

    @F.arrow_udf(f"struct<n_words: long, runs: array<{RUN}>, strongest: {RUN}, collapsed: binary>")
    def search(texts: pa.Array) -> pa.Array:
        sizes, runs, collapsed = zip(*_search(texts.to_pylist(), min_words, min_periods))
        as_rows = lambda runs: [r and dict(zip(("start", "length", "period"), r)) for r in runs]
        return pa.StructArray.from_arrays([
            pa.array(sizes, pa.int64()), pa.array([as_rows(x) for x in runs], pa.list_(_RUN)),
            pa.array(as_rows([strongest(x) for x in runs]), _RUN), pa.array(collapsed, pa.binary()),
        ], ["n_words", "runs", "strongest", "collapsed"])

    searched = docs.withColumn("_found", search(F.coalesce("text", F.lit("")).cast("binary")))
    return searched.withColumns({
        "n_words": F.col("_found.n_words"), "runs": F.col("_found.runs"), "strongest": F.col("_found.strongest"),
        "collapsed": F.col("_found.collapsed").cast("string")}).drop("_found")
