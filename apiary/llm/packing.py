"""Packs documents into token sequences of one length, related texts together.

Every document is turned into token ids and ends with an end id.  Full windows of a document
are sequences of their own.  The rest, always shorter than a window, is packed by retrieval:
the rests are dealt by content into shards of about one size, each with an inverted index over
its token ids.  The order of the rests follows min-hashes of their tokens, in which rare tokens
weigh most, and shards are stretches of that order, so related texts tend to share one however
many there are.  In a shard, the first unused rest is the seed of a window; the index returns
the unused rests that score highest for it by BM25, and they fill the window in that order.
The last of them is cut, and what is left of it seeds the next window.  A copy of a text would
always score highest; it goes to another window as long as there are other texts.  Document frequencies
are counted over the whole corpus.  What remains at the end of a shard is cut into sequences
with powers of two as lengths, so no sequence needs padding.
"""

from __future__ import annotations

import base64
import math
import re
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import in_small_batches, saved

WINDOW = 1024
END_ID = 0
#: Tokens of the rests that share an index.
SHARD_TOKENS = 1 << 21
#: Min-hashes that order the rests; each one splits those that are equal in the ones before.
MIN_HASHES = 4
#: Tokens in at least one of so many rests of a shard have a weight stored for every rest.
COMMON = 8
K1, B = 1.2, 0.75
#: In place of the scores of rests that are used, or like one in the window.
USED, TWIN = -2.0, -1.0

#: How byte-level BPE vocabularies of this kind split text before merging.  The long form leaves
#: the last white space before a word to that word; without white space in a row both are equal,
#: and the short one is faster.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPLIT_SPACES = SPLIT.replace(r"|\s+", r"|\s+(?!\S)|\s+")
_SPACES = re.compile(r"\s\s")
#: Strings that are tokens of their own wherever they stand.
SPECIAL = {"<|endoftext|>": 50256}


class Tokenizer:
    """Byte-level BPE; ids are little-endian 16-bit numbers.

    ``ranks_file`` holds a token (base 64) and its id per line; the ids must be below 65,536.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self.coder_for = cache(lambda split: tiktoken.Encoding("text", pat_str=split, mergeable_ranks=ranks, special_tokens={}))
        self.special = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")

    def encode(self, text: str) -> bytes:
        if "<|" in text and len(parts := self.special.split(text)) > 1:
            return b"".join(SPECIAL[x].to_bytes(2, "little") if x in SPECIAL else self.encode(x) for x in parts)
        ids = self.coder_for(SPLIT_SPACES if _SPACES.search(text) else SPLIT).encode_ordinary(text)
        return struct.pack(f"<{len(ids)}H", *ids)


@cache
def _tokenizer(ranks_file: str) -> Tokenizer:
    return Tokenizer(ranks_file)


def tokenized(docs: DataFrame, ranks_file: str, end_id: int = END_ID) -> DataFrame:
    """Replaces ``text`` by ``ids`` (16-bit numbers) with ``end_id`` at the end; null texts are empty."""
    end = int(end_id).to_bytes(2, "little")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _tokenizer(ranks_file)
        return pa.array([coder.encode(x.as_py()) + end for x in texts], pa.binary())  # one text in memory at a time

    return in_small_batches(docs).withColumn("ids", encode(F.coalesce("text", F.lit("")))).drop("text")


def _token_counts(batches):
    """Per partition: in how many rests each token occurs, and the tokens of all rests (token -1)."""
    counts, total = np.zeros(1 << 16, np.int64), 0
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            ids = np.frombuffer(ids, "<u2")
            total += len(ids)
            counts[np.unique(ids)] += 1
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(tokens, -1)), pa.array(np.append(counts[tokens], total))], names=["token", "n"])


class ShardIndex:
    """BM25 index of a shard: for each token, the rests that hold it and its weight in them."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.n, self.idf = len(rests), idf
        tokens, tf, owner = [], [], []
        for i, ids in enumerate(rests):
            t, n = np.unique(ids, return_counts=True)
            tokens.append(t)
            tf.append(n)
            owner.append(np.full(len(t), i, np.int32))
        self.of = [slice(e - len(t), e) for t, e in zip(tokens, np.cumsum([len(t) for t in tokens]))]
        tokens, tf, owner = np.concatenate(tokens), np.concatenate(tf), np.concatenate(owner)
        lengths = np.array([len(x) for x in rests])
        weight = idf[tokens] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[owner] / mean_length))
        self.tokens = tokens.astype(np.int32)
        order = np.argsort(tokens, kind="stable")
        self.posted, self.posted_weight = owner[order], weight[order]
        self.first = np.searchsorted(tokens[order], np.arange((1 << 16) + 1))
        common = np.flatnonzero(np.diff(self.first) * COMMON >= self.n)
        self.common = np.full(1 << 16, -1)
        self.common[common] = range(len(common))
        self.common_weight = np.zeros((len(common), self.n), np.float32)
        for row, t in zip(self.common_weight, common.tolist()):
            row[self.posted[self.first[t] : self.first[t + 1]]] = self.posted_weight[self.first[t] : self.first[t + 1]]

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every rest for all tokens of ``seed``."""
        tokens = self.tokens[self.of[seed]]
        common = self.common[tokens]
        scores = self.common_weight[common[common >= 0]].sum(axis=0)
        rare = tokens[common < 0]
        n = self.first[rare + 1] - self.first[rare]
        at = np.arange(n.sum()) + np.repeat(self.first[rare] - np.cumsum(n) + n, n)  # all postings of the rare tokens
        return scores + np.bincount(self.posted[at], self.posted_weight[at], self.n)


def alike(rests: list[bytes], ids: list) -> list[list[int]]:
    """For each rest, all rests with its tokens or with its document id, itself included."""
    same: dict = {}
    for i, keys in enumerate(zip(rests, ids)):
        for kind, key in enumerate(keys):
            same.setdefault((kind, key), []).append(i)
    return [same[0, rest] if len(same[1, key]) == 1 else same[0, rest] + same[1, key] for rest, key in zip(rests, ids)]


def fill_windows(rests: list[np.ndarray], index: ShardIndex, window: int, twins: list[list[int]]) -> list[tuple[int, int, int, int, int]]:
    """Pieces (rest, start in it, length, sequence, offset) that cover every token once.

    ``twins`` lists, for each rest, those that should not share its window: they are taken only
    when nothing else is left.
    """
    pieces, used, at = [], np.zeros(len(rests), bool), 0
    sequence, offset, seed, start = 0, 0, None, 0
    scores = None
    while True:
        if seed is None:  # a new window without a rest that was cut
            while at < len(rests) and used[at]:
                at += 1
            if at == len(rests):
                break
            seed, start = at, 0
        if scores is None:
            used[seed] = True
            scores = index.scores(seed)
            scores[twins[seed]] = TWIN
            scores[used] = USED
        n = min(len(rests[seed]) - start, window - offset)
        pieces.append((seed, start, n, sequence, offset))
        offset, start = offset + n, start + n
        if start == len(rests[seed]):
            seed, start = None, 0
        if offset == window:
            sequence, offset, scores = sequence + 1, 0, None
        elif scores[best := int(scores.argmax())] > USED:
            seed, used[best] = best, True
            scores[twins[best]] = np.minimum(scores[twins[best]], TWIN)
            scores[best] = USED
    return _cut_last(pieces, sequence, offset)


def _cut_last(pieces: list[tuple[int, int, int, int, int]], last: int, length: int) -> list[tuple[int, int, int, int, int]]:
    """Cuts the last, unfilled sequence into sequences with powers of two as lengths."""
    out = [p for p in pieces if p[3] != last]
    sizes = [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]
    sequence, offset = last, 0
    for rest, start, n, _, _ in (p for p in pieces if p[3] == last):
        while n:
            take = min(n, sizes[0] - offset)
            out.append((rest, start, take, sequence, offset))
            start, n, offset = start + take, n - take, offset + take
            if offset == sizes[0]:
                sizes, sequence, offset = sizes[1:], sequence + 1, 0
    return out


def by_content(rests: DataFrame, idf: np.ndarray, shards: int) -> DataFrame:
    """Deals the rests into partitions so that related ones tend to meet.

    A min-hash is the token that comes first in a random order; the more a token weighs, the
    earlier it tends to come.  Rests with the same min-hashes are split at random.
    """
    times = np.random.default_rng(0).exponential(size=(MIN_HASHES, 1 << 16)) / idf
    order = np.ascontiguousarray(times.argsort(axis=1).argsort(axis=1).T.astype(">u2"))  # places of a token in each order

    @F.arrow_udf("binary")
    def min_hashes(rests: pa.Array) -> pa.Array:
        return pa.array([order[np.frombuffer(x.as_buffer(), "<u2")].min(axis=0).tobytes() for x in rests], pa.binary())

    keyed = rests.withColumns({"near": min_hashes("ids"), "any": F.xxhash64(F.monotonically_increasing_id())})
    return keyed.repartitionByRange(shards, "near", "any").drop("near", "any")


def pack(docs: DataFrame, ranks_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Packs all documents; one row per piece.

    Columns: ``doc_id``; ``start`` (tokens of the document before the piece), ``length`` and
    ``ids`` (little-endian 16-bit numbers) of the piece; ``doc_tokens``; ``sequence_id`` and
    the ``offset`` of the piece in that sequence.  Sequences have ``window`` tokens, a power
    of two, or a smaller power of two.

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts give a piece with the end
    id alone.  Repeated rows are packed each.  An empty table gives an empty result.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    docs = saved(tokenized(docs.select("doc_id", "text"), ranks_file, end_id), "packing-ids").withColumn(
        "doc_tokens", (F.octet_length("ids") / 2).cast("long"))
    full = F.floor(F.col("doc_tokens") / window)
    cut = lambda start, length: F.substring("ids", (2 * start + 1).cast("int"), (2 * length).cast("int"))
    windows = docs.where(full > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), full - 1)).alias("k")).select(
        "doc_id", (F.col("k") * window).alias("start"), F.lit(window).cast("long").alias("length"), "doc_tokens",
        (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        cut(F.col("k") * window, F.lit(window)).alias("ids"))

    rest = F.col("doc_tokens") - full * window
    rests = docs.where(rest > 0).select("doc_id", (full * window).alias("start"), "doc_tokens", cut(full * window, rest).alias("ids"))
    counts = dict(rests.select("ids").mapInArrow(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n")).collect())
    total = counts.pop(-1, 0)
    n_rests = max(1, rests.count())
    frequency = np.zeros(1 << 16)
    frequency[list(counts)] = list(counts.values())
    idf = np.log1p((n_rests - frequency + 0.5) / (frequency + 0.5))
    shards = max(1, math.ceil(total / SHARD_TOKENS))

    def pack_shard(batches):
        batches = [x for x in batches if x.num_rows]
        if not batches:
            return
        rows, shard = pa.Table.from_batches(batches), TaskContext.get().partitionId()
        ids = rows.column("ids").to_pylist()
        texts = [np.frombuffer(x, "<u2") for x in ids]
        twins = alike(ids, rows.column("doc_id").to_pylist())
        pieces = fill_windows(texts, ShardIndex(texts, idf, total / n_rests), window, twins)
        of, start, length, sequence, offset = np.array(pieces, np.int64).T
        own = rows.take(of)
        yield from pa.table({
            "doc_id": own.column("doc_id"), "start": pa.array(own.column("start").to_numpy() + start), "length": length,
            "doc_tokens": own.column("doc_tokens"), "sequence_id": 2 * ((shard << 32) + sequence) + 1, "offset": offset,
            "ids": pa.array([texts[i][a : a + n].tobytes() for i, a, n in zip(of, start, length)], pa.binary())}).to_batches()

    return windows.union(by_content(rests, idf, shards).mapInArrow(pack_shard, windows.schema))
