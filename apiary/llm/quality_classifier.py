"""Scores documents for quality with word vectors and a small neural network.

The word vectors come from random indexing: every word has a fixed random vector of a few
+1 and -1, and a word's own vector is the sum of the random vectors around it, over all
words of the corpus.  Words are hashed to ``BUCKETS`` rows, so the table has one size for
any corpus.  A document is the mean and spread of its words' vectors, with its length and
the shares of distinct words and word pairs.  A network with one hidden layer, fitted on
labelled documents, turns that into a probability; a temperature fitted on labelled
documents that the network did not see keeps it honest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import labelled_sample, utf8_words

BUCKETS, SIZE = 1 << 13, 32
#: Non-zero entries of a random vector; words on either side that count as context.
ENTRIES, REACH = 4, 2
#: Words that a task sums at once.
CHUNK_WORDS = 1 << 18
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 256, 3e-3


def random_vectors(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    for row in out:
        row[rng.choice(SIZE, ENTRIES, replace=False)] = rng.choice([-1, 1], ENTRIES)
    return out


def buckets(text: str) -> np.ndarray:
    """The table rows of a text's words."""
    words = utf8_words(text)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS


def _context_sums(batches):
    """Per partition: for each bucket, the sum of the random vectors around its words."""
    index, sums = random_vectors(), np.zeros((SIZE, BUCKETS))

    def add(parts: list[np.ndarray]) -> None:
        words = np.concatenate(parts)
        around = np.zeros((len(words), SIZE), np.float32)
        own = index[words]
        around += own
        for d in range(1, REACH + 1):
            around[d:] += own[:-d]
            around[:-d] += own[d:]
        for i in range(SIZE):
            sums[i] += np.bincount(words, around[:, i], BUCKETS)

    parts, size = [], 0
    for batch in batches:
        for text in batch.column("text").to_pylist():
            parts.append(buckets(text))
            size += len(parts[-1])
            if size >= CHUNK_WORDS:
                add(parts)
                parts, size = [], 0
    if size:
        add(parts)
    used = np.flatnonzero(sums.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(pa.array(row[used], pa.float32()) for row in sums)],
        names=["bucket", *(f"d{i}" for i in range(SIZE))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, each of length one, summed over all texts.

    Every task sends one row per bucket, Spark adds them up, and ``BUCKETS`` rows come back.
    """
    columns = [f"d{i}" for i in range(SIZE)]
    rows = docs.select("text").mapInArrow(_context_sums, ", ".join(["bucket int", *(f"{c} float" for c in columns)]))
    table = np.zeros((BUCKETS, SIZE))
    for bucket, *vector in rows.groupBy("bucket").agg(*[F.sum(c) for c in columns]).collect():
        table[bucket] = vector
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors, length, shares of distinct words and word pairs."""
    words = buckets(text)
    n = len(words)
    if not n:
        return np.zeros(2 * SIZE + 3, np.float32)
    own = vectors[words]
    pairs = words[:-1].astype(np.int64) * BUCKETS + words[1:]
    return np.concatenate([own.mean(axis=0), own.std(axis=0), [
        np.log1p(n) / 5, len(np.unique(words)) / n, len(np.unique(pairs)) / max(1, n - 1)]]).astype(np.float32)


class Network:
    """Two layers with a calibrated output, fitted by Adam on cross-entropy."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(x))
        held, own = order[: len(x) // 5], order[len(x) // 5 :]
        moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers], 0
        for _ in range(EPOCHS):
            for at in range(0, len(own), BATCH):
                batch, step = own[at : at + BATCH], step + 1
                for w, g, (m, v) in zip(self.layers, self._gradients(x[batch], y[batch]), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            own = rng.permutation(own)
        if len(held):
            logits = self.logits(x[held])
            loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        x = (x - self.mean) / self.scale
        hidden = np.maximum(x @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (hidden > 0)
        return [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -700, 700)))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Adds ``score``, from 0 to 1: how likely a document is a good one.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, one named ``score``
    is replaced.  ``labels`` has ``doc_id`` and ``label`` (1 good, 0 not).  The word vectors
    cover all documents; the network is fitted on a sample of about ``max_labelled`` labelled
    ones.  A score depends on the text alone.  Null and empty texts are scored as texts of no
    words.  Repeated rows all stay.  Without labels every score is 0.5.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    vectors = word_vectors(texts)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(x, vectors) for x in texts])

    # In the order of the ids, so that the fit does not depend on the order of the rows.
    rows = sorted(labelled_sample(texts, labels, max_labelled).select("doc_id", "label", features("text").alias("x")).collect())
    network = Network(np.array([r.x for r in rows]), np.array([r.label for r in rows], float)) if rows else None

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if network is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(network.probability(np.array([pooled(x, vectors) for x in texts])))

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
