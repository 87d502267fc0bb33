"""Mines hard negatives: rows of another label that score close to an anchor's positives.

All scores are inner products of integers, and they are exact.  Matrix products are fastest in
float32, which holds integers up to 2**24 only, so every product is taken modulo several small
primes: components are replaced by their residues, the products of residues stay below 2**24,
and the Chinese remainder theorem turns the residues of a score back into the score, with its
sign.  There are as many primes as the longest vectors ask for.

The best positives of each anchor are found first.  Each of them sets a window of scores, and
the best rows of other labels inside it are its hard negatives.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apiary.llm.common import saved

#: Vector components in a block of anchors, and in a block of candidates.
ANCHOR_BLOCK, BLOCK = 1 << 19, 1 << 20
#: Scores held at once.
STEP_SCORES = 1 << 21
#: Components multiplied at once.
PIECE = 1024
#: float32 holds all integers up to this one.
EXACT = 1 << 24


@cache
def primes_for(bound: int, piece: int) -> tuple[int, ...]:
    """The largest primes for which float32 sums ``piece`` products of residues exactly, as many
    as it takes to tell all integers from ``-bound`` to ``bound`` apart."""
    primes = []
    for p in range(2 * math.isqrt(EXACT // piece) - 1, 2, -1):
        if all(p % d for d in range(2, math.isqrt(p) + 1)):
            primes.append(p)
            if math.prod(primes) > 2 * bound:
                return tuple(primes)
    raise OverflowError("scores are too large")


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two matrices of int64; they must stay below 2**62."""
    longest = lambda x: math.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0))
    bound, piece = math.ceil(longest(a) * longest(b) * (1 + 1e-9)) + 1, max(1, min(PIECE, a.shape[1]))
    if bound >= 1 << 62:
        raise OverflowError("scores do not fit 64 bits")
    score, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_for(bound, piece):
        residues = lambda x: ((x + p // 2) % p - p // 2).astype(np.float32)
        left, right = residues(a), residues(b).T
        rest = -score
        for at in range(0, a.shape[1], piece):
            rest += (left[:, at : at + piece] @ right[at : at + piece]).astype(np.int64)
        # The multiple of the earlier primes' product that also gives the right residue for this one.
        digit = rest % p * pow(product, -1, p) % p
        score += product * (digit - np.where(digit > p // 2, p, 0))
        product *= p
    return score


def first_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; ties go to the first column."""
    if scores.shape[1] > k:
        lowest = np.iinfo(np.int64).min
        allowed = allowed & (scores >= np.partition(np.where(allowed, scores, lowest), -k, axis=1)[:, -k:][:, :1])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


def window_of(score: int, least: int, most: int) -> tuple[int, int]:
    """The integers from ``least`` to ``most`` percent of a score."""
    hundreds, rest = divmod(score, 100)
    return least * hundreds - (-least * rest // 100), most * hundreds + most * rest // 100


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def _in_blocks(anchors: DataFrame, rows: DataFrame, choose, schema: str) -> DataFrame:
    """Every block of anchors meets every block of rows of the same vector length in one task.

    ``choose`` gets some anchors, all rows of the block by id, and their scores, and gives the
    table of what it chooses.
    """
    dealt = lambda df, size: (df.agg(F.sum("size")).first()[0] or 0) // size + 1
    blocks, anchor_blocks = dealt(rows, BLOCK), dealt(anchors, ANCHOR_BLOCK)
    block = lambda count: F.pmod("row", F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ["size", "anchor_block", "block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return choose(left.slice(0, 0), right, np.zeros((0, len(right)), np.int64))
        right = right.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        a, b, step = _matrix(left), _matrix(right), max(1, STEP_SCORES // len(right))
        return pa.concat_tables([choose(left.slice(at, step), right, exact_products(a[at : at + step], b)) for at in range(0, len(left), step)])

    return anchors.withColumns({"anchor_block": block(anchor_blocks), "block": each(blocks)}).groupBy(*keys).cogroup(
        rows.withColumns({"block": block(blocks), "anchor_block": each(anchor_blocks)}).groupBy(*keys)).applyInArrow(search, schema)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """The hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (an array of longs); ``is_anchor`` tells
    which rows are anchors.  Rows are ranked by their inner product with the anchor, ties by the
    smaller id.  An anchor's positives are its first other rows of the same label.  Negatives
    are the first rows of other labels that score from ``least`` to ``most`` percent of the
    positive; a positive that scores below zero has none.

    Rows with a null id, label or vector take no part.  Rows that are equal in all three count
    once; rows that share an id only are told apart.  Vectors are compared with those of their
    own length.  An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "label", "vector", is_anchor.alias("is_anchor")).dropna(subset=["vec_id", "label", "vector"]).distinct()
    rows = saved(rows.withColumns({"size": F.size("vector").cast("long"), "row": F.xxhash64("vec_id", "label", "vector")}), "mining-vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    column = lambda table, name: table.column(name).to_numpy()

    def choose_positives(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        allowed = (column(left, "label")[:, None] == column(right, "label")) & (column(left, "row")[:, None] != column(right, "row"))
        of, hit = first_of_rows(scores, allowed, positives)
        return pa.table({"row": column(left, "row")[of], "positive_id": column(right, "vec_id")[hit], "positive": column(right, "row")[hit],
                         "positive_score": scores[of, hit]})

    found = _in_blocks(anchors, rows, choose_positives, "row long, positive_id long, positive long, positive_score long")
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id", "positive")
    chosen = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    listed = chosen.groupBy("row").agg(F.collect_list(F.struct("positive_score", "positive_id", "positive")).alias("positives"))
    anchors = saved(anchors.join(listed, "row"), "mining-positives")

    def choose_negatives(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        other, lists, parts = column(left, "label")[:, None] != column(right, "label"), left.column("positives").to_pylist(), []
        for i in range(max(map(len, lists), default=0)):
            own = np.array([at for at, x in enumerate(lists) if len(x) > i])
            chosen = [lists[at][i] for at in own]
            low, high = np.array([window_of(x["positive_score"], least, most) for x in chosen]).T[:, :, None]
            of, hit = first_of_rows(scores[own], other[own] & (scores[own] >= low) & (scores[own] <= high), negatives)
            of_chosen = lambda name: np.array([x[name] for x in chosen], np.int64)[of]
            parts.append([column(left, "vec_id")[own[of]], column(left, "row")[own[of]], of_chosen("positive_id"), of_chosen("positive"),
                          of_chosen("positive_score"), column(right, "vec_id")[hit], column(right, "row")[hit], scores[own[of], hit]])
        columns = map(np.concatenate, zip(*parts)) if parts else np.zeros((8, 0), np.int64)
        return pa.table(list(columns), ["anchor_id", "row", "positive_id", "positive", "positive_score", "negative_id", "negative", "negative_score"])

    found = _in_blocks(anchors, rows, choose_negatives, "anchor_id long, row long, positive_id long, positive long, positive_score long, "
                       "negative_id long, negative long, negative_score long")
    best = Window.partitionBy("row", "positive").orderBy(F.desc("negative_score"), "negative_id", "negative")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
