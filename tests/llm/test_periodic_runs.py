"""Periodic runs against a search of every period, on small made-up texts."""

import random

import numpy as np
import pytest

from apiary.llm import queries
from apiary.llm.periodic_runs import find_periodic_runs, periodic_runs, strongest


def every_run(words, min_words, min_periods):
    """Runs found by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // min_periods + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            smaller = any(words[i : i + length - d] == words[i + d : i + length] for d in range(1, period))
            if j > i and length >= max(min_words, min_periods * period) and not smaller:
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (6, 3), (4, 2), (1, 2)])
def test_runs_are_those_of_every_period(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(300):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(80))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            for i in range(start + period, min(len(words), start + 50)):
                words[i] = words[i - period]
        assert periodic_runs(np.array(words, np.int64), min_words, min_periods) == every_run(words, min_words, min_periods)


def test_the_strongest_run_is_exact_and_ties_go_to_the_first():
    assert strongest([(0, 30, 10), (5, 301, 100), (9, 3, 1)]) == (5, 301, 100)
    assert strongest([(4, 30, 10), (6, 60, 20)]) == (4, 30, 10)
    assert strongest([]) is None


def test_texts_keep_one_period(spark):
    """Null, empty and very long texts, repeated rows and columns with clashing names."""
    texts = [None, "", " \n ", "one two three", "start " + "a b c  " * 20 + "end", "é " * 200_000, "x y " * 12, "x y " * 12]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(4, texts[4], "mine")], "doc_id long, text string, runs string")
    rows = find_periodic_runs(docs).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 3, 62, 62, 200_000, 24, 24]
    assert [r.collapsed for r in rows] == ["", "", "", "one two three", "start a b c end", "start a b c end", "é", "x y", "x y"]
    assert [tuple(r.strongest) if r.strongest else None for r in rows][3:7] == [None, (1, 60, 3), (1, 60, 3), (0, 200_000, 1)]
    assert [len(r.runs) for r in rows] == [0, 0, 0, 0, 1, 1, 1, 1, 1]
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_digests_of_runs_and_collapsed_text(spark):
    import hashlib

    text = "start " + "a b c " * 20 + "end"
    row = queries.collapse_periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(row[0]) == (1, 1, 1, 60, 3, 20_000, digest("1,60,3\n"), digest("start a b c end"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
