"""County questions over the star.

The location dimension has a row per point, so joined answers repeat each fact
once per point of its location key.  These plans reproduce that count exactly without
materializing the repeated rows: the fact is first aggregated per (organism, location
key) - a map-side partial aggregate that shrinks it to the number of distinct pairs -
and each pair is then weighted by the number of point rows of its key.  A sum becomes
``sum(x * w)`` and a mean divides that by the weighted count of non-NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary import domain
from apiary.plans.facts import repeated_facts, single_samples
from apiary.plans.star import Star


def pair_sums(fact: DataFrame, by: Sequence[str], dates: DataFrame | None = None) -> DataFrame:
    """Per ``by``: weighted sum, non-NULL count and row count of Occurrence.

    With ``dates`` (DateKey, _date_rows) rows are restricted to those dates and each
    counts once per date row.
    """
    weight: Column = F.lit(1).cast("long")
    if dates is not None:
        fact = fact.join(dates, "DateKey")
        weight = F.col("_date_rows")
    occ = F.col("Occurrence")
    return fact.groupBy(*by).agg(
        F.sum(occ * weight).alias("_s"),
        F.sum(F.when(occ.isNotNull(), weight).otherwise(F.lit(0))).alias("_n"),
        F.sum(weight).alias("_r"),
    )


def _fact_pairs(star: Star, dates: DataFrame | None) -> DataFrame:
    """Sums per (OrganismKey, LocationKey) of the fact's rows with both keys.

    Where the county join repeats rows but makes no two equal, they are summed per (organism,
    county), and only the sums are spread over the county's keys.  All other rows are joined,
    deduplicated and summed one by one.
    """
    pair = ["OrganismKey", "LocationKey"]
    samples, keys = single_samples(star.parts)
    per_county = pair_sums(samples, ["OrganismKey", "County"], dates)
    others = repeated_facts(star.parts, dates).dropna(subset=pair)
    return per_county.join(keys, "County").select(*pair, "_s", "_n", "_r").unionByName(pair_sums(others, pair, dates))


def weighted_pairs(star: Star, place_columns: Sequence[str] = ("County",), year: int | None = None) -> DataFrame:
    """Fact sums per (organism version, place) with the location fan-out as a weight.

    Returns one row per (OrganismKey, LocationKey) sum joined to every organism row of
    the key (all versions) and to its place, with ``s`` = weighted sum of Occurrence,
    ``n`` = weighted count of non-NULL Occurrence and ``r`` = weighted count of rows.
    With ``year`` the fact is restricted to dates whose date-dimension rows have that
    Year, once per such row.
    """
    dates = None
    if year is not None:
        dates = (
            star.dim_date.filter(F.col("Year") == year)
            .groupBy("DateKey")
            .agg(F.count(F.lit(1)).alias("_date_rows"))
        )
    return at_places(_fact_pairs(star, dates), star.dim_location, star.organisms, place_columns)


def at_places(per_pair: DataFrame, dim_location: DataFrame, organisms: DataFrame, place_columns: Sequence[str]) -> DataFrame:
    """Sums per (OrganismKey, LocationKey) with organism names and places, weighted by the
    points of each location key; see ``weighted_pairs``."""
    places = dim_location.groupBy("LocationKey", *place_columns).agg(F.count(F.lit(1)).alias("_w"))
    organisms = organisms.select("OrganismKey", "Type", "Name")
    w = F.col("_w")
    return (
        per_pair.join(organisms, "OrganismKey")
        .join(places, "LocationKey")
        .select(
            *place_columns,
            "Type",
            "Name",
            (F.col("_s") * w).alias("s"),
            (F.col("_n") * w).alias("n"),
            (F.col("_r") * w).alias("r"),
        )
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _sum_where(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def top_virus_counties_from_star(star: Star, year: int = 2024, k: int = 3) -> DataFrame:
    """For one year: mean virus value and bee count per county name; top ``k`` by mean.

    Counties without bee facts are dropped before ranking.  Ties and NULL means are
    ordered deterministically: NULL last, then by county name.
    """
    rows = weighted_pairs(star, ("County",), year)
    virus = F.col("Type") == "virus"
    bee = F.col("Type") == "bee"
    per_county = rows.groupBy("County").agg(
        _ratio(_sum_where(virus, "s"), _sum_where(virus, "n")).alias("virus_count"),
        _sum_where(bee, "s").cast("double").alias("bee_count"),
    )
    return (
        per_county.filter(F.col("bee_count").isNotNull())
        .orderBy(F.desc_nulls_last("virus_count"), F.asc("County"))
        .limit(k)
        .select("County", F.col("virus_count").cast("double"), "bee_count")
    )


def pest_ranking(star: Star, pest: str, k: int, descending: bool) -> DataFrame:
    """Counties by mean pest load, among counties with bee facts and facts of the pest.

    Returns ``county``, ``average_<pest>`` and ``bee_occurrences``: the ``k`` lowest
    (or highest) means, NULL last, ties by county name.
    """
    return pest_ranking_of(weighted_pairs(star, ("County",)), pest, k, descending)


def pest_ranking_of(rows: DataFrame, pest: str, k: int, descending: bool) -> DataFrame:
    """``pest_ranking`` over given weighted pairs."""
    this_pest = (F.col("Type") == "pest") & (F.col("Name") == pest)
    bee = F.col("Type") == "bee"
    measure = f"average_{pest.lower()}"
    per_county = rows.groupBy("County").agg(
        _ratio(_sum_where(this_pest, "s"), _sum_where(this_pest, "n")).alias(measure),
        _sum_where(this_pest, "r").alias("_pest_rows"),
        _sum_where(bee, "s").cast("double").alias("bee_occurrences"),
        _sum_where(bee, "r").alias("_bee_rows"),
    )
    order = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return (
        per_county.filter((F.col("_pest_rows") > 0) & (F.col("_bee_rows") > 0))
        .orderBy(order, F.asc("County"))
        .limit(k)
        .select(F.col("County").alias("county"), F.col(measure).cast("double"), "bee_occurrences")
    )


def scorecard(star: Star, place_columns: Sequence[str] = ("County",)) -> DataFrame:
    """Bees against pests per place, with an unweighted pest score; no limit.

    Over pest and virus facts: ``avg_varroa`` is the mean of the Varroa value with 0 on
    every other pest or virus fact (a NULL Varroa value is skipped), ``avg_nosema``
    likewise, ``virus_sum`` the sum of virus values (0 if none).  ``pest_score`` adds
    the three.  Only places with both bee facts and pest or virus facts appear; most
    bees first, then lowest score, then the place.
    """
    return scorecard_of(weighted_pairs(star, place_columns), place_columns)


def scorecard_of(rows: DataFrame, place_columns: Sequence[str]) -> DataFrame:
    """``scorecard`` over given weighted pairs."""
    bee = F.col("Type") == "bee"
    pest_or_virus = F.col("Type").isin("pest", "virus")
    virus = F.col("Type") == "virus"

    def name_is(n: str) -> Column:
        return pest_or_virus & (F.col("Name") == n)

    pv_rows = _sum_where(pest_or_virus, "r")

    def zero_filled_mean(n: str) -> Column:
        # Rows of the pest with a NULL value are the only ones the mean skips.
        skipped = F.sum(F.when(name_is(n), F.col("r") - F.col("n")))
        total = F.coalesce(_sum_where(name_is(n), "s"), F.lit(0.0))
        return _ratio(total, pv_rows - F.coalesce(skipped, F.lit(0)))

    per_place = rows.groupBy(*place_columns).agg(
        _sum_where(bee, "s").cast("double").alias("bee_count"),
        _sum_where(bee, "r").alias("_bee_rows"),
        pv_rows.alias("_pv_rows"),
        zero_filled_mean(domain.VARROA).cast("double").alias("avg_varroa"),
        zero_filled_mean(domain.NOSEMA).cast("double").alias("avg_nosema"),
        F.coalesce(_sum_where(virus, "s"), F.lit(0.0)).cast("double").alias("virus_sum"),
    )
    scored = per_place.filter((F.col("_bee_rows") > 0) & (F.col("_pv_rows") > 0)).withColumn(
        "pest_score", F.col("avg_varroa") + F.col("avg_nosema") + F.col("virus_sum")
    )
    return scored.orderBy(
        F.desc_nulls_last("bee_count"), F.asc_nulls_last("pest_score"), *[F.asc(c) for c in place_columns]
    ).select(*place_columns, "bee_count", "avg_varroa", "avg_nosema", "virus_sum", "pest_score")


def scorecard_between(card: DataFrame, low: float, high: float) -> DataFrame:
    """Scorecard rows with ``low <= pest_score <= high``; a NULL score never qualifies."""
    return card.filter(F.col("pest_score").between(low, high))
