"""Scores texts for abuse, misspelled terms included.

The terms are learned from labelled documents: beginnings of words that abusive documents
use far more often than others, whole families of words (one stem with many endings) included.
They form a trie, and the trie is intersected with the Levenshtein automaton for one edit.
The result is a single transition table that reads a word and tells whether it begins with
a term, whether it is a misspelled one, or neither.  Numpy runs it over all words of a batch
at once, and most words leave it after a few letters.

A word is a misspelled term if one letter is wrong, missing or added.  A long term can have
any ending then; a short one has to be the whole word.  A digit or sign between two letters
counts as a wrong letter.  Words that texts without abuse use as well, such as a common word
that differs from a term by one letter, are ordinary and no misspellings.  A term that
many ordinary words look like is looked for in its right spelling only.

Around every hit a context window tells abuse from quotation: a term inside quotation
marks, or after a word of reporting such as "called", is evidence of a quotation.  Logistic
regression over these counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import labelled_sample

#: Lengths of the beginnings of words that can become terms.
TERM_LETTERS = range(4, 9)
#: Misspelled terms of this length can have any ending; shorter ones are compared with whole words.
LONG_TERM = 6
#: Ordinary words that may look like a term whose misspellings are looked for.
MAX_LOOK_ALIKES = 5
MAX_TERMS = 200
#: Uses of a term in one document that count, so that no single document makes a term.
MAX_USES = 3
#: A term is this many times more frequent in abusive documents, with this much evidence
#: (uses times the logarithm of that ratio).
MIN_LIFT, MIN_EVIDENCE = 8.0, 18.0
#: Characters on either side of a term that are searched for signs of quotation.
CONTEXT = 60
#: Characters that a task turns into numbers at once.
CHUNK_CHARS = 1 << 20

#: What stands for a letter when it is between two letters.
SIGNS = "0123456789@$!*#+"

_WORD = re.compile(r"[^\W\d_]+")
_WORD_WITH_SIGNS = re.compile(rf"[^\W\d_]+(?:[{re.escape(SIGNS)}][^\W\d_]+)*")
_OPENED = re.compile(r"[\"“„«‘][^\"”“»’]*$")
_CLOSED = re.compile(r"^[^\"“„«‘]*[\"”“»’]")
_REPORTED = re.compile(r"\b(?:said|says|called|calls|wrote|quotes?|quoted|words?|terms?|slurs?)\b[\s:,]*$")

NONE, EXACT, FUZZY = 0, 1, 2
#: Column of a sign before its neighbours are known.
_SIGN = 0xFFFF


class TermAutomaton:
    """The terms' trie intersected with the Levenshtein automaton for one edit, made
    deterministic.  Words in ``ordinary`` are never taken for misspelled terms, and terms in
    ``exact_only`` have no misspellings."""

    def __init__(self, terms: list[str], ordinary: Set[str] = frozenset(), exact_only: Set[str] = frozenset()):
        self.ordinary, self.inexact = ordinary, set()
        self.next: list[dict[str, int]] = [{}]
        self.depth, ends = [0], set()
        for term in terms:
            node = 0
            for c in term:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.next[node][c]
                if term not in exact_only:
                    self.inexact.add(node)
            ends.add(node)
        letters = sorted({c for edges in self.next for c in edges})
        #: 0 ends a word, 1 is any letter that no term has.
        self.column = {c: i + 2 for i, c in enumerate(letters)}
        # States are sets of (node, edits); the first three are final answers.
        start = frozenset(self._with_missing({(0, 0)}))
        states, todo = {frozenset(): NONE, frozenset({"exact"}): EXACT, frozenset({"fuzzy"}): FUZZY, start: 3}, [start]
        table = [np.full(len(letters) + 2, s) for s in (NONE, EXACT, FUZZY)]
        while todo:
            state = todo.pop(0)
            seen = {c for x in state if x != "fuzzy" for c in self.next[x[0]]}
            row = np.empty(len(letters) + 2, np.int64)
            for c in [None, *sorted(seen)]:
                after = self._step(state, c, ends)
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                if c is None:
                    row[:] = states[after]
                else:
                    row[self.column[c]] = states[after]
            table.append(row)
        self.table = np.array(table, np.int32)
        misspelled = {"fuzzy"} | {(node, 1) for node in ends}
        self.answer = np.array([EXACT if "exact" in s else FUZZY if s & misspelled else NONE for s in states], np.int8)

    def _with_missing(self, state: set) -> set:
        """The state, and what it is if the next letter is missing."""
        return state | {(child, 1) for x in state if x != "fuzzy" and not x[1] for child in self._inexact_after(x[0])}

    def _inexact_after(self, node: int) -> set[int]:
        return self.inexact.intersection(self.next[node].values())

    def _step(self, state: frozenset, c: str | None, ends: set[int]) -> frozenset:
        after = {"fuzzy"} & state
        for node, edits in (x for x in state if x != "fuzzy"):
            child = self.next[node].get(c)
            if child and (not edits or child in self.inexact):
                after.add((child, edits))
            if not edits and self._inexact_after(node):  # an added letter, or a wrong one
                after |= {(node, 1), *((child, 1) for child in self._inexact_after(node))}
        after = self._with_missing(after)
        if any((node, 0) in after for node in ends):
            return frozenset({"exact"})
        if any((node, 1) in after and self.depth[node] >= LONG_TERM for node in ends):
            after.add("fuzzy")
        if "fuzzy" in after:  # only an exact term can still change the answer
            after = {x for x in after if x == "fuzzy" or not x[1]}
        return frozenset(after)

    def hits(self, codes: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the words that hold a term, and whether each is exact or misspelled.

        ``codes`` are the code points of lower-case text, ``columns`` maps them to columns.
        """
        column = np.append(columns[codes], 0)
        signs = np.flatnonzero(column == _SIGN)
        column[signs] = 0
        at = np.flatnonzero((column[:-1] > 0) & (np.append(0, column[:-2]) == 0))
        column[signs[(column[signs - 1] > 0) & (column[signs + 1] > 0)]] = 1
        start, state = at, np.full(len(at), 3, np.int32)
        found, kinds = [], []
        while len(at):
            state = self.table[state, column[at]]
            at = at + 1
            done = (state <= FUZZY) | (column[at] == 0)
            answer = self.answer[state]
            hit = done & (answer > 0)
            found.append(start[hit])
            kinds.append(answer[hit])
            start, state, at = start[~done], state[~done], at[~done]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int8)
        found, kinds = np.concatenate(found), np.concatenate(kinds)
        order = np.argsort(found)
        return found[order], kinds[order]


@cache
def _alphabetic() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint16, 0x110000)


def _letter_columns(letters: str) -> np.ndarray:
    columns = _alphabetic().copy()
    for i, c in enumerate(letters):
        columns[ord(c)] = i + 2
    columns[[ord(c) for c in SIGNS]] = _SIGN
    return columns


def is_quoted(text: str, at: int) -> bool:
    """Whether the term at ``at`` is quoted or reported rather than used."""
    before, after = text[max(0, at - CONTEXT) : at], text[at : at + CONTEXT]
    return bool(_OPENED.search(before) and _CLOSED.search(after) or _REPORTED.search(before))


def term_hits(texts: list[str], automaton: TermAutomaton) -> Iterator[tuple[int, str, int, int]]:
    """The terms in the texts: number of the text, the text in lower case, place, and kind."""
    columns = _letter_columns("".join(automaton.column))
    first = 0
    while first < len(texts):
        part, size = [], 0
        while first + len(part) < len(texts) and size < CHUNK_CHARS:
            part.append(texts[first + len(part)].lower())
            size += len(part[-1])
        joined = "\n".join(part)
        starts = np.cumsum([0, *(len(x) + 1 for x in part)])
        found, kinds = automaton.hits(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), columns)
        docs = np.searchsorted(starts, found, "right") - 1
        for doc, at, kind in zip(docs.tolist(), (found - starts[docs]).tolist(), kinds.tolist()):
            if kind == EXACT or word_at(part[doc], at) not in automaton.ordinary:
                yield first + doc, part[doc], at, kind
        first += len(part)


def word_at(text: str, at: int) -> str:
    return _WORD_WITH_SIGNS.match(text, at)[0]


def abuse_counts(texts: list[str], automaton: TermAutomaton) -> np.ndarray:
    """A row per text: terms used, how many of them are misspelled, terms quoted, and terms
    used per word, all on a logarithmic scale.

    A misspelled term counts as a use, so it tells of abuse even if no labelled text has one.
    """
    out = np.zeros((len(texts), 4))
    for i, text, at, kind in term_hits(texts, automaton):
        if is_quoted(text, at):
            out[i, 2] += 1
        else:
            out[i, :2] += 1, kind == FUZZY
    for i in np.flatnonzero(out[:, 0]):
        out[i, 3] = 100 * out[i, 0] / max(1, len(texts[i].split()))
    return np.log1p(out)


def _term_counts(batches):
    """How often abusive and other documents use each beginning of a word."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            uses = Counter()
            for w, n in Counter(_WORD.findall(text.lower())).items():
                for letters in TERM_LETTERS:
                    if len(w) >= letters:
                        uses[w[:letters]] += n
            counts[label].update({term: min(n, MAX_USES) for term, n in uses.items()})
    terms = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (counts[1], counts[0]))],
        names=["term", "abusive", "other"])


def _lift(sample: DataFrame) -> Column:
    """How many times more frequent something is in abusive texts (``abusive`` uses) than in others (``other``)."""
    texts = dict(sample.groupBy("label").count().collect())
    return F.col("abusive") / max(1, texts.get(1, 0)) / ((F.col("other") + 0.5) / max(1, texts.get(0, 0)))


def learned_terms(sample: DataFrame) -> list[str]:
    """Terms from labelled texts (``text``, ``label``), the strongest first, ``MAX_TERMS`` at most.

    Of terms that begin with each other, only the one with most evidence stays.
    """
    counts = sample.select("text", "label").mapInArrow(_term_counts, "term string, abusive long, other long").groupBy("term").agg(
        F.sum("abusive").alias("abusive"), F.sum("other").alias("other"))
    lift = _lift(sample)
    rows = counts.where("abusive > 0").select("term", lift.alias("lift"), (F.col("abusive") * F.log(lift)).alias("evidence")).where(
        (F.col("lift") >= MIN_LIFT) & (F.col("evidence") >= MIN_EVIDENCE)).orderBy(
        F.desc("evidence"), F.desc(F.length("term")), "term").limit(20 * MAX_TERMS).collect()
    terms: list[str] = []
    for row in rows:
        if len(terms) < MAX_TERMS and not any(t.startswith(row.term) or row.term.startswith(t) for t in terms):
            terms.append(row.term)
    return terms


def ordinary_words(sample: DataFrame, automaton: TermAutomaton) -> frozenset[str]:
    """Words of the labelled texts that look like misspelled terms, but that texts without abuse use too."""

    def look_alikes(batches):
        for batch in batches:
            labels = batch.column("label").to_pylist()
            hits = term_hits(batch.column("text").to_pylist(), automaton)
            found = {(i, word_at(text, at)) for i, text, at, kind in hits if kind == FUZZY}
            yield pa.RecordBatch.from_pylist(
                [{"word": word, "abusive": labels[i], "other": 1 - labels[i]} for i, word in found],
                pa.schema([("word", pa.string()), ("abusive", pa.int64()), ("other", pa.int64())]))

    found = sample.select("text", F.col("label").cast("long")).mapInArrow(look_alikes, "word string, abusive long, other long").groupBy("word").agg(
        F.sum("abusive").alias("abusive"), F.sum("other").alias("other"))
    return frozenset(r.word for r in found.where((F.col("other") > 0) & (_lift(sample) < MIN_LIFT)).collect())


def fitted_automaton(sample: DataFrame) -> TermAutomaton:
    """The automaton of the terms and ordinary words of labelled texts (``text``, ``label``)."""
    terms = learned_terms(sample)
    if not terms:
        return TermAutomaton([])
    ordinary = ordinary_words(sample, TermAutomaton(terms))
    look_alikes = lambda term: sum(1 for _ in term_hits(sorted(ordinary), TermAutomaton([term])))
    return TermAutomaton(terms, ordinary, {term for term in terms if look_alikes(term) > MAX_LOOK_ALIKES})


def fitted_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the constant first (Newton's method)."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Adds ``score``, from 0 to 1: how likely a document is abusive.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, one named ``score``
    is replaced.  ``labels`` has ``doc_id`` and ``label`` (1 abusive, 0 not); terms and
    weights are fitted on a sample of about ``max_labelled`` of them.  A score depends on
    the text alone.  Null and empty texts get the score of a text without terms.  Repeated
    rows all stay.  Without labels every score is 0.
    """
    sample = labelled_sample(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels, max_labelled)
    automaton = fitted_automaton(sample)

    @F.pandas_udf("array<double>")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series(list(abuse_counts(texts.tolist(), automaton)))

    fitted = sample.select("label", counts("text").alias("x")).collect()
    y = np.array([r.label for r in fitted], float)
    if not len(y):
        return docs.withColumn("score", F.lit(0.0))
    weights = fitted_weights(np.array([r.x for r in fitted]), y)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        logits = abuse_counts(texts.tolist(), automaton) @ weights[1:] + weights[0]
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -700, 700))))

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
