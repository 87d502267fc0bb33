"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the XXH64 hashes
of its word shingles.  Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked documents form a group.

Candidates come from a segment-popcount embedding.  A fingerprint is cut into 32 segments
of two bits and mapped to the bit count of each segment.  The Manhattan distance between
two such vectors never exceeds the bit distance, so only vectors within ``max_bits`` need
a look.  The 32 counts form ``max_bits + 3`` blocks; vectors that close differ in at most
``max_bits`` blocks and so agree on three of them.  Every choice of three blocks is a grid,
the counts in those blocks are a cell, and only fingerprints that share a cell are compared:
first the lower bound, then the bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import in_small_batches, saved, utf8_words
from apiary.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints compared with each other at once; fuller cells are worked on in parts.
CELL_ROWS = 1 << 13

_LOW = 0x5555555555555555


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number; A-Z count as a-z, no words give 0."""
    words = [x.lower() for x in utf8_words(text)]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > size:
        starts, ends = starts[: 1 - size], ends[size - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the column ``fingerprint`` (a long) computed from ``text``; null texts are empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, size) for x in texts], dtype="int64")

    return in_small_batches(docs).withColumn("fingerprint", of(F.coalesce("text", F.lit(""))))


def segment_counts(bits: Column) -> Column:
    """The bit counts of the 32 two-bit segments, in unary: 0 is 00, 1 is 01 and 2 is 11.

    In this form the Manhattan distance of two vectors is the bit distance of their codes.
    """
    other = F.shiftrightunsigned(bits, 1)
    some, both = bits.bitwiseOR(other).bitwiseAND(F.lit(_LOW)), bits.bitwiseAND(other).bitwiseAND(F.lit(_LOW))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grids(max_bits: int) -> list[int]:
    """Bit masks of the grids: every choice of three out of ``max_bits + 3`` blocks of segments."""
    blocks = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), max_bits + 3)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b | c for a, b, c in combinations(blocks, 3))]


def close_pairs(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints within each cell; rows are sorted by cell.

    Compares every row with the 1st, 2nd, ... next row of its cell.  A pair that earlier
    links connect already is left out, so a cell of n rows gives fewer than n links.
    """
    ends = np.searchsorted(cell, cell, side="right")
    low = np.uint64(_LOW)
    other = bits >> np.uint64(1)
    counts = ((bits | other) & low) | ((bits & other & low) << np.uint64(1))
    parent = np.arange(len(bits))
    left, right = [], []

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    at, step = np.flatnonzero(ends > np.arange(len(bits)) + 1), 1
    while len(at):
        near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        near = near[parent[near] != parent[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        if len(near):
            while not np.array_equal(parent, up := parent[parent]):
                parent[:] = up
        step += 1
        at = at[ends[at] > at + step]
    return np.array(left, np.int64), np.array(right, np.int64)


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cell", pa.int64()), ("part", pa.int64())])


def _link_cells(batches: Iterable[pa.RecordBatch], max_bits: int, split: bool) -> Iterator[pa.RecordBatch]:
    """Links within cells from rows (``cell``, ``bits``) sorted by cell.

    Holds one cell at a time beside the current batch.  With ``split``, a cell that outgrows
    ``CELL_ROWS`` is returned unlinked, dealt into numbered parts.
    """
    cell, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
    crowded, part = None, 0

    def links(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        a, b = close_pairs(cell, bits, max_bits)
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(bits[a].view(np.int64)), pa.array(bits[b].view(np.int64)), none, none], schema=_LINKS)

    def put_off(cell: np.ndarray, bits: np.ndarray, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(bits.view(np.int64)), pa.nulls(len(bits), pa.int64()), pa.array(cell), pa.array(np.full(len(bits), part))], schema=_LINKS)

    for batch in batches:
        cell = np.concatenate([cell, batch.column("cell").to_numpy()])
        bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
        if not len(cell):
            continue
        if crowded is not None:  # more rows of a cell that is being dealt into parts
            n = np.searchsorted(cell, crowded, side="right") if cell[0] == crowded else 0
            if n:
                part += 1
                yield put_off(cell[:n], bits[:n], part)
                cell, bits = cell[n:], bits[n:]
            if not len(cell):
                continue
            crowded = None
        last = np.searchsorted(cell, cell[-1])
        if last:
            yield links(cell[:last], bits[:last])
            cell, bits = cell[last:], bits[last:]
        if split and len(cell) > CELL_ROWS:
            crowded, part = cell[0], 0
            yield put_off(cell, bits, part)
            cell, bits = cell[:0], bits[:0]
    if len(cell):
        yield links(cell, bits)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs within ``max_bits`` bits.

    ``prints`` has distinct longs in ``fingerprint``.  A crowded cell is dealt into parts and
    every two parts meet in a task of their own, so no task holds more than two parts.
    """
    masks = F.array(*[F.lit(m) for m in grids(max_bits)])
    code = segment_counts(F.col("fingerprint"))
    cells = prints.select(F.col("fingerprint").alias("bits"), F.posexplode(F.transform(masks, lambda m: code.bitwiseAND(m)))).select(
        F.xxhash64("pos", "col").alias("cell"), "bits")
    link = lambda rows, split: rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _link_cells(batches, max_bits, split), "a long, b long, cell long, part long")
    found = saved(link(cells, True), "simhash-links")

    crowded = found.where("part is not null").select("cell", "part", F.col("a").alias("bits"))
    parts = crowded.groupBy("cell").agg(F.max("part").alias("last"))
    pairs = crowded.join(parts, "cell").select("cell", "part", "bits", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")).select(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "bits")
    return found.where("part is null").select("a", "b").union(link(pairs, False).select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Adds ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest ``doc_id``
    of the group) and ``component`` (a number that is the same for the whole group).

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, columns with the
    names of added ones are replaced.  Null and empty texts have fingerprint zero and are
    linked like any other.  Repeated rows all stay, each with its group.  ``component_id``
    is null only if no document of the group has an id.  An empty table gives an empty
    result.

    Exact copies share one fingerprint; only distinct fingerprints are compared.
    """
    docs = docs.drop("fingerprint", "component_id", "component")
    prints = saved(with_fingerprint(docs.select("doc_id", "text"), size).groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    prints = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component"))
    groups = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = prints.join(groups, "component").select("fingerprint", "component_id", "component")
    return with_fingerprint(docs, size).join(known, "fingerprint", "left").withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id.

    Of repeated rows with that id one stays.  A group without any id keeps one document.
    """
    grouped = near_duplicates(docs, size, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return grouped.dropDuplicates(["component"]).select(*docs.columns)
