"""What several operators share: words, saved intermediate tables, label folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.sources.tables import saved

__all__ = ["WORD", "fold", "in_small_batches", "labelled_sample", "saved", "utf8_words"]

#: A word: a run of characters other than ASCII white space, as a regular expression for
#: Spark and for Python.  ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def utf8_words(text: str) -> list[bytes]:
    """The words of a text, UTF-8 encoded."""
    return text.encode("utf-8", "replace").split()


#: Texts that a task hands to Python at once.
BATCH_BYTES = "2m"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows, handed to Python in batches of a few MB from now on in this session.

    Spark makes batches of 10,000 rows by default.  Several copies of one are in memory at a time,
    in Spark and in Python, so with long texts they take more than the work on them.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (null keys: fold of '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Documents joined with their labels, about ``max_rows`` of them at most.

    The sample is drawn by a hash of the document id, so it does not depend on the order
    of the rows.  A label repeated for one document counts once (its largest value);
    rows with a null id or label are left out.  ``labels`` has columns ``doc_id`` and
    ``label``.  The sampled labels are at most ``max_rows`` pairs of numbers, small enough
    to be sent to every task, so the texts themselves are never shuffled.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    n = labels.count()
    if n > max_rows:
        share = int(max_rows / n * (1 << 30))
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    return docs.join(F.broadcast(labels), "doc_id")
