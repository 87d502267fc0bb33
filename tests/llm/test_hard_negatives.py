"""Hard negatives against plain Python integers, on small made-up vectors."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from apiary.llm import hard_negatives, queries
from apiary.llm.hard_negatives import exact_products, mine_negatives, window_of

SCHEMA = "vec_id long, label int, vector array<long>, rank string"


@pytest.mark.parametrize("size, largest", [(1, 10), (64, 300), (3000, 50_000), (7, 1 << 29)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-largest, largest + 1, (5, size)), rng.integers(-largest, largest + 1, (9, size))
    a[0], b[0], b[1] = largest, largest, -largest
    plain = [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]
    assert exact_products(a, b).tolist() == plain


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        exact_products(np.full((1, 2), 1 << 40), np.full((1, 2), 1 << 40))


def test_windows_are_exact():
    for score in (-101, -1, 0, 1, 7, 99, 1000, 12_345):
        low, high = window_of(score, 30, 90)
        assert [s for s in range(-200, 12_400) if 30 * score <= 100 * s <= 90 * score] == list(range(low, high + 1))


def expected(rows, is_anchor, positives, negatives):
    rows, out = sorted({(i, label, tuple(v)) for i, label, v, _ in rows if None not in (i, label, v)}), Counter()
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        score = lambda r: sum(x * y for x, y in zip(anchor[2], r[2]))
        ranked = sorted((r for r in rows if r != anchor and len(r[2]) == len(anchor[2])), key=lambda r: (-score(r), r[0]))
        for p in [r for r in ranked if r[1] == anchor[1]][:positives]:
            hard = [r for r in ranked if r[1] != anchor[1] and 30 * score(p) <= 100 * score(r) <= 90 * score(p)][:negatives]
            out.update((anchor[0], p[0], i + 1, r[0], score(p), score(r)) for i, r in enumerate(hard))
    return out


def test_negatives_are_those_of_a_full_search(spark, monkeypatch):
    """Ties, repeated rows, null labels and vectors, vectors of other lengths, over many blocks."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 40)
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.randrange(-3, 9) for _ in range(4 if i % 10 else 2)], "x") for i in range(150)]
    rows += [(200, None, [1, 2, 3, 4], "x"), (204, 1, None, "x"), (208, 1, [], "x"), rows[4], rows[5]]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, 3, 4).collect()
    assert Counter(map(tuple, got)) == expected(rows, lambda i: i % 4 == 0, 3, 4)


def test_odd_embeddings_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5]), (3, 2, [nan, 1.0]), (4, 2, [1.0, None]), (5, 1, [inf, 1.0]), (6, None, [1.0, 1.0]), (7, 2, None)]
    found = queries.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 256 * 384, 256 * 256)]


def test_empty_table(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
