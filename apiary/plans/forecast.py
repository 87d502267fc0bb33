"""Predicts where honey bees will be sighted next year, from past sightings and pest levels.

For a place and a year, the features are the sightings of each of the ``LOOK_BACK`` years
before and the mean pest and virus levels measured there in those years.  A linear
regression learns the sightings (on a logarithmic scale) of the last ``LEARNED_YEARS`` known
years from them and is then applied to the next year.  Nothing later than the last known year
reaches a feature or the fit.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary import domain
from apiary.functions import state_name

LOOK_BACK = 5
LEARNED_YEARS = 6
PLACE = ["stateProvince", "county"]


def _in_following_years(yearly: DataFrame, last_year: int) -> DataFrame:
    """Every (place, ``year``) row once for each later year (``target``) that looks back on it."""
    targets = F.sequence(F.col("year") + 1, F.least(F.col("year") + LOOK_BACK, F.lit(last_year + 1)))
    return yearly.filter(F.col("year").between(last_year - LEARNED_YEARS - LOOK_BACK, last_year)).withColumn("target", F.explode(targets))


def county_features(samples: DataFrame, yearly: DataFrame, last_year: int) -> tuple[DataFrame, list[str]]:
    """One row per place and year to learn from or predict, and the names of its features."""
    years = F.sequence(F.lit(last_year - LEARNED_YEARS + 1), F.lit(last_year + 1))
    grid = yearly.select(*PLACE).distinct().withColumn("target", F.explode(years))

    lag = F.col("target") - F.col("year")
    before = _in_following_years(yearly, last_year).groupBy(*PLACE, "target").agg(
        *[F.log1p(F.sum(F.when(lag == k, F.col("sightings")).otherwise(0))).alias(f"sightings_{k}") for k in range(1, LOOK_BACK + 1)]
    )
    levels = samples.groupBy(
        state_name("state_code").alias("stateProvince"), F.col("sampling_county").alias("county"), F.col("sample_year").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.avg(F.when(~F.isnan(column), F.col(column))).alias(f"level_{i}") for i, (_, column) in enumerate(domain.MEASURES)],
    )
    measured = [f"level_{i}" for i in range(len(domain.MEASURES))]
    pests = _in_following_years(levels, last_year).groupBy(*PLACE, "target").agg(
        F.log1p(F.sum("samples")).alias("surveyed"), *[F.log1p(F.greatest(F.avg(c), F.lit(0.0))).alias(c) for c in measured]
    )
    features = [*[f"sightings_{k}" for k in range(1, LOOK_BACK + 1)], "surveyed", *measured]
    seen = yearly.select(*PLACE, F.col("year").alias("target"), "sightings")
    rows = grid.join(before, [*PLACE, "target"], "left").join(pests, [*PLACE, "target"], "left").join(seen, [*PLACE, "target"], "left")
    return rows.fillna(0, [*features, "sightings"]), features


def predict_sightings(samples: DataFrame, staged: DataFrame, last_year: int) -> DataFrame:
    """For each place sighted up to ``last_year``: its sightings in the next year, known so far,
    and ``predicted``, which is higher where more are expected."""
    yearly = staged.groupBy(*PLACE, "year").agg(F.count(F.lit(1)).alias("sightings"))
    past = yearly.filter(F.col("year") <= last_year)
    rows, features = county_features(samples.filter(F.col("sample_year") <= last_year), past, last_year)
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(rows).withColumn("label", F.log1p("sightings"))
    learned = rows.filter(F.col("target") <= last_year)
    if learned.isEmpty():
        predicted = rows.withColumn("predicted", F.lit(0.0))
    else:
        predicted = LinearRegression(predictionCol="predicted", regParam=0.01).fit(learned).transform(rows)
    following = yearly.filter(F.col("year") == last_year + 1).select(*PLACE, F.col("sightings").alias("_following"))
    return (
        predicted.filter(F.col("target") == last_year + 1)
        .join(following, PLACE, "left")
        .select(*PLACE, F.coalesce("_following", F.lit(0).cast("long")).alias("sightings"), "predicted")
    )
