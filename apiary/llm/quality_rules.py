"""Quality rules whose cutoffs come with a proven limit on false rejections.

Two base rules always hold: a text needs ten words, and at most a fifth of its words may
lie in repeated five-word windows.  Further rules reject a document when a share measured
on its text exceeds a cutoff.  The cutoffs are chosen on labelled documents, separately in
each stratum (by default each language):

* for every cutoff of a fixed grid, loosest first, an exact binomial test asks whether the
  rule would reject less than its part of ``max_false_rejection`` of the good documents;
* the walk stops at the first cutoff that fails its test (fixed-sequence testing), and the
  error probability ``risk`` is shared by all strata and rules (Bonferroni);
* of the certified cutoffs, the one that rejects the most junk against good documents is
  used; a rule without a certified, useful cutoff rejects nothing in that stratum.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import in_small_batches, utf8_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

#: Rules by name: a share of the text, rejected above the cutoff.
RULES = {
    "symbols_per_char": "n_symbols / word_chars",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
}
#: Cutoffs tried for every rule, loosest first.
CUTOFFS = [round(0.5 * 0.8**i, 6) for i in range(28)]

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = bytearray(len(words))
    for i, w in enumerate(windows):
        if found[w] > 1:
            covered[i : i + window] = b"\1" * window
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measures(texts: pd.Series) -> pd.DataFrame:
    """Counts over whole texts, see the columns of ``MEASURES``."""
    rows = []
    for text in texts:
        words = utf8_words(text)
        chars = len(text) - sum(map(text.count, WHITE_SPACE))
        rows.append((len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words)))
    return pd.DataFrame(rows, columns=[x.split()[0] for x in MEASURES.split(", ")], dtype="int64")


def binomial_tail(x: int, n: int, rate: float) -> float:
    """P(at most ``x`` of ``n`` events) when each happens with probability ``rate``."""
    k = np.arange(x + 1)
    log_choose = np.concatenate([[0.0], np.cumsum(np.log((n - k[1:] + 1) / k[1:]))])
    logs = log_choose + k * math.log(rate) + (n - k) * math.log1p(-rate)
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def certified_cutoff(good: np.ndarray, junk: np.ndarray, max_rate: float, risk: float) -> float:
    """The cutoff to use for one rule in one stratum; infinite if none is certified and useful.

    ``good`` and ``junk`` count the labelled documents by the number of cutoffs of
    ``CUTOFFS`` that their value exceeds.
    """
    n_good, n_junk, best, gain = int(good.sum()), int(junk.sum()), math.inf, 0.0
    if not n_good or not n_junk:
        return best
    above_good, above_junk = np.cumsum(good[::-1]), np.cumsum(junk[::-1])
    for cutoff, g, j in zip(CUTOFFS, above_good, above_junk):
        if binomial_tail(int(g), n_good, max_rate) > risk:
            break
        now = j / n_junk - 10 * g / n_good
        if now > gain:
            best, gain = cutoff, now
    return best


def learned_cutoffs(measured: DataFrame, max_false_rejection: float, risk: float) -> DataFrame:
    """One row per stratum with a cutoff for each rule.

    ``measured`` has the measures, ``stratum`` and ``label`` (1 good, 0 junk).  Documents
    are first counted by stratum, rule and grid cell; only these counts meet in one task.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), _exceeded(F.expr(_share(rule))).alias("cell")) for name, rule in RULES.items()
    ]))
    counts = measured.where(~base_failed()).select("stratum", "label", cells.alias("c")).groupBy(
        "stratum", "label", "c.rule", "c.cell").count()
    tests = max(1, measured.select("stratum").distinct().count()) * len(RULES)

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = {"stratum": key[0]}
        for name in RULES:
            tally = {}
            for label in (0, 1):
                own = rows[(rows["rule"] == name) & (rows["label"] == label)]
                tally[label] = np.bincount(own["cell"], own["count"], len(CUTOFFS) + 1)
            out[name] = certified_cutoff(tally[1], tally[0], max_false_rejection / len(RULES), risk / tests)
        return pd.DataFrame([out])

    schema = ", ".join(["stratum string", *[f"{name} double" for name in RULES]])
    return counts.groupBy("stratum").applyInPandas(choose, schema)


def _share(rule: str) -> str:
    top, bottom = rule.split(" / ")
    return f"{top} / greatest({bottom}, 1)"


def _exceeded(value: Column) -> Column:
    """How many cutoffs a value exceeds."""
    return sum((value > c).cast("int") for c in CUTOFFS)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02,
                  risk: float = 0.05) -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept`` to every document.

    ``docs`` needs ``doc_id``, ``text`` and the stratum column; ``labels`` needs ``doc_id``
    and ``quality`` (1 good, 0 junk).  Other columns pass through; a column that has the
    name of an added one is replaced.

    A null text has no words and fails the base rules.  Null is a stratum of its own.
    Repeated documents are judged alike and all returned.  Without labels, only the base
    rules reject.  An empty table gives an empty result.
    """
    names = [x.split()[0] for x in MEASURES.split(", ")]
    added = {*names, "base_failed", "kept"}
    measured = in_small_batches(docs).select(
        *[c for c in docs.columns if c not in added], F.pandas_udf(measures, MEASURES)(F.coalesce("text", F.lit(""))).alias("_m"))
    measured = measured.select(*[c for c in measured.columns if c != "_m"], "_m.*")
    key = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("null"))
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    labelled = measured.select("doc_id", key.alias("stratum"), *names).join(known, "doc_id")
    # Only strata with hundreds of good labelled documents get a certified cutoff, so this table is small.
    cutoffs = F.broadcast(learned_cutoffs(labelled, max_false_rejection, risk).where(
        " or ".join(f"{name} < 1" for name in RULES)).select(
        F.col("stratum").alias("_stratum"), *[F.col(name).alias(f"_{name}") for name in RULES]))
    rejected = F.lit(False)
    for name, rule in RULES.items():
        rejected = rejected | F.coalesce(F.expr(_share(rule)) > F.col(f"_{name}"), F.lit(False))
    return (
        measured.withColumn("_stratum", key).join(cutoffs, "_stratum", "left")
        .withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected})
        .drop("_stratum", *[f"_{name}" for name in RULES])
    )
