"""Finds passages of benchmark items in a corpus through a positional inverted index.

The corpus is cut into shards of about one size.  For each shard the index lists, for every
word, the positions at which it stands; the index is written once and can answer any number of
benchmarks.  A phrase is searched in a shard as follows: the position lists of its words, each
shifted by the place of the word in the phrase, are intersected, the rarest word first.  What is
left are places where the phrase begins.  A rare word has few positions, so nearly all phrases
end after one or two lists.  Lists are intersected with a tolerance: a place is near if every
word of the phrase stands at most a few words from where it should, and exact if none is off.

Items are searched as windows of consecutive words.  They are dealt into blocks of bounded size,
and every shard meets every block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apiary.llm.common import saved

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: How many words a word of a near match may be off.
SLACK = 2
#: Words of the documents that share a shard.
SHARD_WORDS = 1 << 18
#: Bytes of the items that share a block.
BLOCK_BYTES = 1 << 22
#: Positions left free after every document, so that no phrase reaches into the next one.
GAP = 64
#: Places that are looked at together.
STEP = 1 << 20
#: Tasks that share the shards of a block, if Spark finds the blocks too large to send to all.
SPREAD = 64

#: What words are made of, by byte: lower-case letters, digits and non-ASCII characters.
_WORD_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def phrase_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, ASCII letters in lower case."""
    return text.translate(_WORD_BYTES).split()


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _shard_row(shard: int, ids: list, texts: list[list[bytes]]) -> dict[str, list]:
    """The index of some documents: their sizes, the words, how often each stands there, and where."""
    numbers, sizes = WordNumbers(), np.array([len(x) for x in texts])
    all_ = np.fromiter((n for x in texts for n in map(numbers.__getitem__, x)), np.int64, int(sizes.sum()))
    at = np.arange(len(all_)) + GAP * np.repeat(np.arange(len(texts)), sizes)
    positions = np.sort(all_ << 32 | at).astype("<u4")  # the lower half of each number
    return {"shard": [shard], "doc_ids": [ids], "sizes": [sizes], "words": [b" ".join(numbers)],
            "counts": [np.bincount(all_, minlength=len(numbers)).astype("<u4").tobytes()], "positions": [positions.tobytes()]}


def positional_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``), a row per shard, written to the shared folder.

    Null and empty texts are listed without words; repeated rows are documents each.
    """
    binary = lambda name: T.StructField(name, T.BinaryType())
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())), binary("words"), binary("counts"), binary("positions")])

    def index(batches):
        shard, ids, texts, size, kind = TaskContext.get().partitionId() << 32, [], [], 0, None
        as_batch = lambda: pa.RecordBatch.from_pydict(_shard_row(shard, ids, texts), pa.schema([
            ("shard", pa.int64()), ("doc_ids", pa.list_(kind)), ("sizes", pa.list_(pa.int64())),
            ("words", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())]))
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = phrase_words(text.as_py())
                if ids and size + len(words) >= SHARD_WORDS:
                    yield as_batch()
                    shard, ids, texts, size = shard + 1, [], [], 0
                ids.append(doc_id)
                texts.append(words)
                size += len(words) + 1
        if ids:
            yield as_batch()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return saved(texts.mapInArrow(index, schema), "positional-index")


class Windows:
    """The windows of some items, as word numbers; those of one length together."""

    def __init__(self, texts: list[bytes], window: int):
        self.numbers = WordNumbers()
        found: dict[int, tuple[list, list]] = {}
        for item, text in enumerate(texts):
            words = [self.numbers[w] for w in phrase_words(text)]
            if words:
                length = min(window, len(words))
                phrases, owners = found.setdefault(length, ([], []))
                phrases += [words[i : i + length] for i in range(len(words) - length + 1)]
                owners += [item] * (len(words) - length + 1)
        #: Word numbers, a row per window, and the item of each row.
        self.groups = [(np.array(phrases), np.array(owners)) for phrases, owners in found.values()]


def find_phrases(phrases: np.ndarray, postings: np.ndarray, slack: int):
    """Where phrases of one length stand: their rows, the positions of their beginnings, and
    whether the match is exact.

    ``phrases`` has a row of word numbers per phrase, -1 for words that the shard lacks.
    ``postings`` holds word number * 2**32 + position, in order.
    """
    bounds = np.searchsorted(postings, np.stack([phrases, phrases + 1]) << 32)
    n = np.where(phrases >= 0, bounds[1] - bounds[0], 0)
    rows = np.flatnonzero(n.min(axis=1) > 0)
    places = np.argsort(n[rows], axis=1, kind="stable")  # the rarest word first
    words = np.take_along_axis(phrases[rows], places, axis=1)
    rarest = np.arange(len(rows)), places[:, 0]
    size, begin = n[rows][rarest], bounds[0][rows][rarest]
    for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(size) // STEP)) + 1):
        of = np.repeat(part, size[part])
        at = np.arange(len(of)) - np.repeat(np.cumsum(size[part]) - size[part], size[part]) + begin[of]
        start, exact = (postings[at] & 0xFFFFFFFF) - places[of, 0], np.ones(len(of), bool)
        for step in range(1, phrases.shape[1]):
            wanted = (words[of, step] << 32) + start + places[of, step]
            at = np.searchsorted(postings, wanted - slack)
            near = postings[np.minimum(at, len(postings) - 1)] <= wanted + slack
            near &= at < len(postings)
            of, start, exact, wanted = of[near], start[near], exact[near], wanted[near]
            exact &= postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
        yield rows[of], start, exact


def search_shard(sizes: np.ndarray, words: bytes, counts: bytes, positions: bytes, windows: Windows, slack: int):
    """Per document with a match: its row, the stretches (start, end) of its words that exact
    matches cover, the items with exact matches, and those with near ones only."""
    known = {w: i for i, w in enumerate(words.split())}
    numbers = np.array([known.get(w, -1) for w in windows.numbers] or [-1])
    counts = np.frombuffer(counts, "<u4")
    postings = (np.repeat(np.arange(len(counts)), counts) << 32) + np.frombuffer(positions, "<u4")
    first = np.cumsum(sizes + GAP) - sizes - GAP
    matches = [(items[row], start, np.full(len(row), phrases.shape[1]), exact) for phrases, items in windows.groups
               for row, start, exact in find_phrases(numbers[phrases], postings, slack)] if len(postings) else []
    if not matches:
        return
    item, start, length, exact = map(np.concatenate, zip(*matches))
    order = np.argsort(start, kind="stable")
    item, start, length, exact = item[order], start[order], length[order], exact[order]
    # A near match may seem to begin before its document.
    doc = np.searchsorted(first, np.maximum(start, 0) + slack, "right") - 1
    cuts = np.flatnonzero(np.diff(doc)) + 1
    for part in np.split(np.arange(len(doc)), cuts) if len(doc) else []:
        row, sure = int(doc[part[0]]), part[exact[part]]
        leaked = np.unique(item[sure])
        yield row, stretches(start[sure] - first[row], length[sure]), leaked, np.setdiff1d(item[part], leaked)


def stretches(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Stretches (start, end) that cover the given ones, in order of their starts, without overlap."""
    if not len(start):
        return np.zeros((0, 2), np.int64)
    end = np.maximum.accumulate(start + length)
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return np.column_stack([start[new], end[np.append(new[1:], len(start)) - 1]])


def find_leaks(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """A row for each document of a ``positional_index``, with what it shares with ``items``.

    * ``doc_id``, ``n_words``;
    * ``n_hit``: words inside any occurrence of ``window`` consecutive words of an item (an item
      with fewer words is searched whole);
    * ``items``: the ids of the items that occur, each once;
    * ``near_items``: the ids of others of which some window occurs with words up to ``slack``
      words from their places.

    ``items`` needs ``item_id`` and ``text``; other columns are ignored.  Items with null or
    empty texts never occur; repeated items count once; a null id is left out of the lists.
    An empty index gives an empty result, and without items nothing is hit.
    """
    if window + 2 * slack > GAP:
        raise ValueError(f"window + 2 * slack must be {GAP} at most")
    id_type = items.schema["item_id"].dataType
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = math.ceil(size / BLOCK_BYTES)
    found_schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("row", T.LongType()), T.StructField("hit", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(id_type)), T.StructField("near_items", T.ArrayType(id_type))])

    def search(batches):
        block, windows, ids = None, None, None
        for batch in batches:
            for i, (shard, number) in enumerate(zip(batch.column("shard").to_pylist(), batch.column("block").to_pylist())):
                if number != block:
                    own = batch.column("own")[i].values
                    block, windows, ids = number, Windows(own.field("text").to_pylist(), window), own.field("item_id")
                values = [batch.column(c)[i].as_py() for c in ("words", "counts", "positions")]
                found = list(search_shard(np.array(batch.column("sizes")[i].as_py()), *values, windows, slack))
                named = lambda lists: pa.array([ids.take(pa.array(x)).to_pylist() for x in lists], pa.list_(ids.type))
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(found), pa.int64()), pa.array([f[0] for f in found], pa.int64()),
                    pa.array([f[1].tolist() for f in found], pa.list_(pa.list_(pa.int64()))),
                    named([f[2] for f in found]), named([f[3] for f in found])], found_schema.names)

    blocks = items.groupBy(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, n_blocks))).alias("block")).agg(
        F.collect_list(F.struct("item_id", "text")).alias("own")).withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    shards = index.select("shard", "sizes", "words", "counts", "positions", F.pmod(F.xxhash64("shard"), F.lit(SPREAD)).cast("int").alias("spread"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, n_blocks - 1)).cast("long"))).alias("block"))
    found = shards.join(saved(blocks, "benchmark-blocks"), ["block", "spread"]).mapInArrow(search, found_schema)
    all_of = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    found = found.groupBy("shard", "row").agg(all_of("hit"), all_of("items"), all_of("near_items"))

    docs = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("row", "doc"))
    # Stretches of several blocks can overlap: only words after the last end count.
    covered = F.aggregate(
        F.array_sort("hit"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, x: F.struct((done["n"] + F.greatest(F.lit(0), x[1] - F.greatest(done["end"], x[0]))).alias("n"),
                                 F.greatest(done["end"], x[1]).alias("end")), lambda done: done["n"])
    listed = lambda c: F.coalesce(F.col(c), F.array().cast(T.ArrayType(id_type)))
    return docs.join(found, ["shard", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.sizes").alias("n_words"), F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        listed("items").alias("items"), F.array_except(listed("near_items"), listed("items")).alias("near_items"))
