"""Benchmark passages in documents, against a search of every window in every document."""

import random
import re

import numpy as np

from apiary.llm import decontamination
from apiary.llm.decontamination import find_leaks, positional_index, stretches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, items, window):
    words = lambda text: WORD.findall((text or "").translate(LOWER))
    out = []
    for doc_id, text in docs:
        own, hit, leaked = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            length = min(window, len(item))
            windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if item else set()
            for i in range(len(own) - length + 1):
                if tuple(own[i : i + length]) in windows:
                    hit |= set(range(i, i + length))
                    leaked.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(leaked)))
    return sorted(out, key=str)


def found(spark, docs, items, window=10):
    index = positional_index(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = find_leaks(index, spark.createDataFrame(items, "item_id long, text string"), window).collect()
    return sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r.items)) for r in rows], key=str), rows


def test_leaks_are_those_of_every_window(spark, monkeypatch):
    """Frequent words, short items, copies inside long texts, odd rows, many shards and blocks."""
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 300)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    rng = random.Random(3)
    some = lambda n, of=30: " ".join(rng.choice(["w", "W", "é"]) + str(rng.randrange(of)) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 12, 25]), 5 if i % 2 else 30)) for i in range(25)] + [(90, None), (91, ""), (92, "?!"), (3, "w1 w2")]
    docs = []
    for i in range(60):
        text = some(rng.randrange(60), 6)
        docs.append((i, text + " ... " + (rng.choice(items[:25])[1]).replace(" ", ", ") + "\n" + some(5) if i % 3 else text))
    docs += [(100, None), (101, ""), (102, "-- !"), (103, some(3000, 8)), docs[1], docs[1]]
    for window in (10, 4):
        assert found(spark, docs, items, window)[0] == expected(docs, items, window)


def test_a_phrase_does_not_reach_into_the_next_document(spark):
    passage = " ".join(f"t{i}" for i in range(12))
    halves = [(1, passage[:20]), (2, passage[20:])]
    rows, _ = found(spark, halves, [(1, passage)])
    assert [r[2] for r in rows] == [0, 0]


def test_words_out_of_place_make_a_near_match(spark):
    words = [f"t{i}" for i in range(10)]
    swapped = words[:4] + [words[5], words[4]] + words[6:]
    inserted = words[:5] + ["new"] + words[5:]
    far = words[:5] + ["new"] * 4 + words[5:]
    texts = [(i, "before it " + " ".join(x) + " after") for i, x in enumerate([words, swapped, inserted, far])]
    _, rows = found(spark, texts, [(7, " ".join(words))])
    assert sorted((r.doc_id, r.items, r.near_items) for r in rows) == [(0, [7], []), (1, [], [7]), (2, [], [7]), (3, [], [])]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c")])[0] == []
    assert found(spark, [(1, "a b c")], [])[0] == [(1, 3, 0, [])]


def test_stretches_cover_without_overlap():
    assert stretches(np.array([0, 2, 2, 9, 20]), np.array([10, 3, 4, 2, 1])).tolist() == [[0, 11], [20, 21]]
