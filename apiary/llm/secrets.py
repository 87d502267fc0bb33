"""Finds credentials in texts: known forms by pattern, unknown ones by their randomness.

Patterns find assignments (``password = ...``), access keys and long hexadecimal strings.
Other unbroken runs of letters, digits and ``+/_=-`` are tested.  The encoding of a run is
inferred from its characters, and its characters become numbers in that alphabet:

* a chi-squared test for an even use of the alphabet,
* a runs test (above or below the middle of the alphabet),
* a test of the correlation between neighbouring characters.

A run that fails one of them is not random.  For the others, the p-value compares the run
with ordinary writing: how often one character follows another is counted in all words of
the corpus that are too short to be tested.  The chance that such writing is t times less
likely than a random string is at most 1 in t, whatever its length, so t gives the p-value.
Within each band of lengths, the Benjamini-Hochberg rule over all runs of the corpus picks
the cutoff that limits the share of false discoveries.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import in_small_batches

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from narrow to wide: a run has the first encoding that holds all its characters.
ALPHABETS = [
    _DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
    _DIGITS + _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS + "+/=", _UPPER + _LOWER + _DIGITS + "-_=",
    _UPPER + _LOWER + _DIGITS + "+/-_=",
]
_CODES = np.full((len(ALPHABETS), 128), -1, np.int64)
for _i, _alphabet in enumerate(ALPHABETS):
    _CODES[_i, [ord(c) for c in _alphabet]] = range(len(_alphabet))

#: Folded characters: 0 is outside a run, 1 a separator, then digits, and letters without their case.
_FOLDED = np.zeros(256, np.uint8)
_FOLDED[[ord(c) for c in "+/_=-"]] = 1
for _letters in (_DIGITS + _LOWER, _DIGITS + _UPPER):
    _FOLDED[[ord(c) for c in _letters]] = range(2, 38)
#: Identifiers join words: share of places where another word may begin, and where the case changes.
JOINED, CASE_CHANGES = 0.1, 0.2
#: Shortest run of each band of lengths.
BANDS = (16, 24, 32, 48, 96)
#: A run is not random if a randomness test is this unlikely or more.
NOT_RANDOM = 0.001
#: p-values are counted in steps of this many tenths of their decimal logarithm, up to a last one.
LAST_STEP = 400


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _pair_counts(batches):
    """Per partition: how often each folded character follows another in words too short to be tested."""
    counts = np.zeros(38 * 38, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            x = _FOLDED[np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8)]
            gaps = np.flatnonzero(x == 0)
            for i in np.flatnonzero(np.diff(gaps) > BANDS[0]).tolist():
                x[gaps[i] : gaps[i + 1]] = 0
            counts += np.bincount(x[:-1] * np.int64(38) + x[1:], minlength=38 * 38)
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], names=["pair", "n"])


def ordinary_writing(docs: DataFrame) -> np.ndarray:
    """Decimal logarithms of the chance that ordinary writing goes on with a character (column)
    after another one (row; 0 at the start), by ASCII code.  Separators are not rated (nan)."""
    texts = in_small_batches(docs).select(F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
    counts = np.zeros(38 * 38)
    for pair, n in rows:
        counts[pair] = n
    counts = counts.reshape(38, 38)[:, 2:]
    begins = counts[:2].sum(axis=0) + 1
    begins /= begins.sum()
    follows = (counts + 36 * begins) / (counts.sum(axis=1, keepdims=True) + 36)
    follows = (1 - JOINED) * follows + JOINED * begins
    follows[:2] = begins
    code = np.arange(128)
    folded, upper = _FOLDED[:128].astype(int), (code >= ord("A")) & (code <= ord("Z"))
    letter = folded >= 12
    chance = np.where(folded >= 2, follows[folded][:, folded - 2], np.nan)
    case = np.where(upper[:, None] == upper, 1 - CASE_CHANGES, CASE_CHANGES)
    return np.log10(chance * np.where(letter, np.where(letter[:, None], case, 0.5), 1))


def randomness_step(run: str, ordinary: np.ndarray) -> int | None:
    """The evidence that a run is random: its p-value against ordinary writing, as -10 log10 p.

    None if a test finds it not random, or if it is a word: letters of one case, apart from
    a capital at the start.
    """
    if run.isalpha() and run[1:].islower() or run.isalpha() and run.isupper():
        return None
    raw = np.frombuffer(run.encode("ascii"), np.uint8)
    encoding = next(i for i in range(len(ALPHABETS)) if (_CODES[i][raw] >= 0).all())
    x, k, n = _CODES[encoding][raw], len(ALPHABETS[encoding]), len(run)
    chi = k / n * float((np.bincount(x, minlength=k) ** 2).sum()) - n
    spread = 2 / (9 * (k - 1))
    uneven = _upper_tail(((chi / (k - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))
    high = x >= k / 2
    runs = (1 + int((high[1:] != high[:-1]).sum()) - (n + 1) / 2) / math.sqrt((n - 1) / 4)
    centred = x - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    if min(uneven, 2 * _upper_tail(abs(runs)), 2 * _upper_tail(abs(serial))) < NOT_RANDOM:
        return None
    chances = ordinary[np.append(0, raw[:-1]), raw]
    rated = ~np.isnan(chances)
    evidence = -math.log10(min(k, 62)) * rated.sum() - chances[rated].sum()
    return min(LAST_STEP, max(0, int(10 * evidence)))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) that the patterns find, leftmost and not overlapping per kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def tested_runs(text: str, known: list[tuple[int, int, str]], ordinary: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs outside known spans that passed the randomness tests: start, end, band, step.

    Runs and known spans are walked side by side, so a long text full of keys takes linear time.
    """
    out, spans, i, known_to = [], sorted(known), 0, 0
    for m in RUN.finditer(text):
        a, b = m.span()
        while i < len(spans) and spans[i][0] < b:
            known_to, i = max(known_to, spans[i][1]), i + 1
        if known_to <= a and (step := randomness_step(m[0], ordinary)) is not None:
            out.append((a, b, sum(b - a >= x for x in BANDS) - 1, step))
    return out


def discovery_cutoffs(docs: DataFrame, ordinary: np.ndarray, false_share: float = 0.01) -> list[int]:
    """For each band of lengths, the least step that counts as a secret.

    Benjamini-Hochberg over every run of the corpus, on counts by band and step (at most a
    few thousand numbers).
    """

    @F.pandas_udf("array<int>")
    def steps(texts: pd.Series) -> pd.Series:
        return pd.Series([[band * 1000 + step for _, _, band, step in tested_runs(x, known_spans(x), ordinary)] for x in texts])

    counts = np.zeros((len(BANDS), LAST_STEP + 1))
    cells = docs.select(F.explode(steps(F.coalesce("text", F.lit("")))).alias("cell")).groupBy("cell").count()
    for cell, n in cells.collect():
        counts[divmod(cell, 1000)] = n
    cutoffs = []
    for row in counts:
        found = np.cumsum(row[::-1])[::-1]  # runs with this step or a higher one
        good = 10 ** (-np.arange(LAST_STEP + 1) / 10) * row.sum() <= false_share * found
        cutoffs.append(int(np.argmax(good & (found > 0))) if (good & (found > 0)).any() else LAST_STEP + 1)
    return cutoffs


def secret_spans(text: str, cutoffs: list[int], ordinary: np.ndarray) -> list[tuple[int, int, str]]:
    known = known_spans(text)
    spans = known + [(a, b, "random") for a, b, band, step in tested_runs(text, known, ordinary) if step >= cutoffs[band]]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Adds ``secrets``: an array of (kind, start, end), in code points, the end exclusive.

    ``docs`` needs ``text``; other columns pass through and one named ``secrets`` is
    replaced.  Null and empty texts have no secrets.  Repeated rows all stay.  An empty
    table gives an empty result.
    """
    ordinary = ordinary_writing(docs)
    cutoffs = discovery_cutoffs(docs, ordinary, false_share)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(x, cutoffs, ordinary)] for x in texts])

    return docs.withColumn("secrets", spans(F.coalesce("text", F.lit(""))))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for a, b, _ in spans:
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, false_share: float = 0.01, mark: str = "[secret]") -> DataFrame:
    """The same documents with their secrets replaced by ``mark``; ``n_chars`` follows the text.

    Null texts stay null, and texts without secrets stay as they are.
    """
    ordinary = ordinary_writing(docs)
    cutoffs = discovery_cutoffs(docs, ordinary, false_share)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([x and redact(x, secret_spans(x, cutoffs, ordinary), mark) for x in texts], dtype=object)

    cleaned = docs.withColumn("_clean", clean("text"))
    if "n_chars" in docs.columns:
        changed = ~F.col("_clean").eqNullSafe(F.col("text"))
        cleaned = cleaned.withColumn("n_chars", F.when(changed, F.length("_clean")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.withColumn("text", F.col("_clean")).select(*docs.columns)
