"""Mixes sources of documents to target weights, in words.

Each source has a weight and gets that share of a budget, but no source is repeated more
than ``max_epochs`` times.  What a source cannot take is shared among the others by their
weights, until none is above its limit (water-filling).  A source then takes each of its
documents a whole number of times, and the words that are still missing from documents in
the order of a seeded hash; the last of these is cut where the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apiary.llm.common import WORD, saved

#: Each source is dealt into two to this power ranges of the hash, so that no task sorts a whole source.
RANGE_BITS = 12


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_filled(sources: DataFrame, budget: int, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source_size``, ``weight``).

    The targets are ``least(weight * level, max_epochs * source_size)``.  Each pass over the
    sources clamps those above their limit and raises the level for the others; only the
    level and two sums pass through the driver.
    """
    limit = max_epochs * F.col("source_size")
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * F.lit(level) >= limit
        clamped, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            return sources.withColumn("target", limit.cast("double"))
        before, level = level, max(level, (budget - (clamped or 0.0)) / free)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))


def _mixing_plan(sized: DataFrame, weights: DataFrame, max_epochs: float, budget: int | None) -> DataFrame:
    """One row per source: its target, whole repetitions, and where the last, partial one ends.

    Documents with ``place`` below ``cut`` are taken once more; those at ``cut`` give
    ``cut_words`` words each.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(sizes.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")), "mixing-sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    words = F.round("target").cast("long")
    sources = saved(water_filled(sources, budget, max_epochs).withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(words / F.greatest("source_size", F.lit(1)))).otherwise(0),
    }).withColumn("rest", words - F.col("whole") * F.col("source_size")), "mixing-targets")

    span = F.shiftright("place", 63 - RANGE_BITS)
    key = F.struct("source")  # a struct is never null, so the null source joins like others
    ranges = sized.groupBy("source", span.alias("range")).agg(F.sum("size").alias("words"))
    ranges = _where_reached(ranges.withColumn("_k", key), sources.select(key.alias("_k"), "rest"), "range")
    edge = sized.select(key.alias("_k"), span.alias("range"), "place", "size").join(ranges.select("_k", "range", "rest"), ["_k", "range"])
    edge = edge.groupBy("_k", "place", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    cuts = _where_reached(edge.drop("rest"), edge.select("_k", "rest").distinct(), "place")
    return sources.withColumn("_k", key).join(cuts.select("_k", F.col("place").alias("cut"), F.floor(F.col("rest") / F.col("rows")).alias("cut_words")), "_k", "left").drop("_k", "rest", "weight")


def _where_reached(rows: DataFrame, wanted: DataFrame, order: str) -> DataFrame:
    """The row of each key in which the running sum of ``words`` passes ``rest``; ``rest``
    becomes what is still missing before that row."""
    before = F.sum("words").over(Window.partitionBy("_k").orderBy(order)) - F.col("words")
    return rows.withColumn("_before", before).join(wanted, "_k").where(
        "_before <= rest and rest < _before + words").withColumn("rest", F.col("rest") - F.col("_before")).drop("_before")


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Adds to every document how often the mix takes it.

    ``size`` is its number of words, ``source_size`` and ``target`` those of its source,
    ``whole`` the full repetitions and ``extra`` the words of a further, partial one;
    ``taken`` is the sum in words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass through, those
    with names of added ones are replaced.  ``weights`` has one row per ``source`` with a
    ``weight``; a source without one gets nothing.  Null is a source of its own.  ``budget``
    is in words, by default all words of the documents.  Null and empty texts have no words
    and are taken zero times.  Repeated rows share the same place in the order.  The same
    seed gives the same mix.
    """
    added = ["size", "source_size", "target", "whole", "extra", "taken", "place"]
    docs = docs.drop(*added).withColumns({
        "size": n_words(F.col("text")),
        "place": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)})
    sized = saved(docs.select("source", "size", "place"), "mixing-sizes")
    plan = saved(_mixing_plan(sized, weights, max_epochs, budget), "mixing-plan").withColumnRenamed("source", "_s")
    once_more = F.when(F.col("place") < F.col("cut"), F.col("size")).when(
        F.col("place") == F.col("cut"), F.least("size", "cut_words")).otherwise(0).cast("long")
    # The plan has a row per source; Spark broadcasts it if the written table is small.
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_s")), "left").withColumns({
        "extra": once_more, "taken": F.when(F.col("size") > 0, F.col("whole") * F.col("size") + once_more).otherwise(0).cast("long"),
    }).drop("_s", "cut", "cut_words", "place")


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, a partial repetition cut after
    its last word (with single spaces between words)."""
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.greatest(F.col("extra"), F.lit(1)).cast("int")), " ")
    last = F.when(F.col("extra") == F.col("size"), F.col("text")).otherwise(part)
    copies = F.when(F.col("taken") > 0, F.concat(
        F.array_repeat("text", F.col("whole").cast("int")), F.when(F.col("extra") > 0, F.array(last)).otherwise(F.array().cast("array<string>"))))
    kept = [F.col(c) for c in docs.columns if c not in ("text", "n_chars")]
    out = mix(docs, weights, **options).select(*kept, F.explode(copies).alias("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def cycling_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources in the order of their names, null last, repeating ``cycle``."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), ((F.row_number().over(order) - 1) % len(cycle) + 1).cast("int")).alias("weight"))
