"""Exact search for the vectors with the highest inner products.

For two vectors, the distance between their segments is at least what the means and the
deviations of the segments give, so |q-x|^2 has a lower bound, and the inner product
(|q|^2 + |x|^2 - |q-x|^2) / 2 an upper one.  In a block of queries and a block of
candidates, the best candidates by the coarse bound are scored first.  Candidates whose
bound lies below a query's worst result so far are dropped, first with few segments, then
with many, and only the others are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apiary.llm.common import saved

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (4, 16)
#: Rows of a block of candidates, and of a block of queries.
BLOCK_ROWS = 8192
#: Queries scored at once.
STEP = 256


def scaled(vector: Column, factor: int) -> Column:
    """Components times ``factor``, rounded down; null if a component is null or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, weighted so that the product of two such rows is
    an upper bound of the inner product of the vectors."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    out = [f(p, axis=1) * p.shape[1] ** 0.5 for p in parts for f in (np.mean, np.std) if p.shape[1]]
    return np.column_stack(out) if out else np.zeros((len(vectors), 1))


def best_in_block(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` highest scores, ties to smaller ids: query row, candidate row, score."""
    k, found = min(k, len(candidates)), []
    bounds = [(segment_statistics(queries, n), segment_statistics(candidates, n)) for n in RESOLUTIONS]
    for at in range(0, len(queries), STEP):
        q = queries[at : at + STEP]
        upper = bounds[0][0][at : at + STEP] @ bounds[0][1].T
        first = np.argpartition(-upper, k - 1, axis=1)[:, :k]
        worst = np.einsum("qd,qkd->qk", q, candidates[first]).min(axis=1, keepdims=True)
        slack = 1e-6 * (1 + np.abs(upper).max())
        open_ = upper >= worst - slack
        columns = np.flatnonzero(open_.any(axis=0))
        for fine_q, fine_x in bounds[1:]:
            open_ = open_[:, columns] & (fine_q[at : at + STEP] @ fine_x[columns].T >= worst - slack)
            columns, open_ = columns[open_.any(axis=0)], open_[:, open_.any(axis=0)]
        scores = np.where(open_, q @ candidates[columns].T, -np.inf)
        row, column = np.nonzero(scores >= -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k])
        order = np.lexsort((ids[columns[column]], -scores[row, column], row))
        row, column = row[order], column[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[keep] + at, columns[column[keep]], scores[row[keep], column[keep]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of longs); ``is_query`` tells which
    rows are queries.  A query is compared with every row but itself; ties go to the smaller
    id.  Null vectors take no part, and vectors are compared with those of their own length.
    Repeated rows count as candidates each; as queries, equal rows are answered once.  With
    fewer than ``k`` candidates all are returned.  Scores are exact up to 2^53.

    Queries and candidates are dealt into blocks, and every two blocks meet in one task.
    """
    rows = saved(vectors.where("vector is not null and vec_id is not null").groupBy("vec_id", "vector").agg(
        F.count("*").alias("copies")).withColumns({"size": F.size("vector"), "is_query": is_query}), "search-vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = n // BLOCK_ROWS + 1, n_queries // BLOCK_ROWS + 1
    dealt = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("vec_id", "vector", "copies", "size", dealt(blocks).alias("block"), each(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select("vec_id", "vector", "size", dealt(query_blocks).alias("query_block"), each(blocks).alias("block"))
    keys = ["size", "query_block", "block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        if len(query_ids) and len(ids):
            q, x = _matrix(left), _matrix(right)
            of, hit, scores = best_in_block(q, x, ids, k + 1)
        else:
            q, x, of, hit, scores = np.zeros((0, 1)), np.zeros((0, 1)), *np.zeros((2, 0), np.int64), np.zeros(0)
        itself = (query_ids[of] == ids[hit]) & (q[of] == x[hit]).all(axis=1)
        copies = np.minimum(right.column("copies").to_numpy()[hit] - itself, k)
        return pa.table({"query_id": query_ids[of], "query": left.column("query").to_numpy()[of], "vec_id": ids[hit],
                         "score": scores.astype(np.int64), "copies": copies})

    found = queries.withColumn("query", F.xxhash64("vector")).groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "query_id long, query long, vec_id long, score long, copies long")
    found = found.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
