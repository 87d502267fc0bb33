"""Reports on the staged feeds and the star, outside the six county questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary import domain
from apiary.functions import censored_float, event_date, season, state_name
from apiary.plans.dimensions import location_places


def censored_percentiles(survey_rows: DataFrame) -> DataFrame:
    """Each distinct raw percentile text with the number it is read as."""
    texts = survey_rows.select(F.explode(F.array(*[F.col(c) for c in domain.PERCENTILE_COLUMNS])).alias("raw"))
    return texts.filter(F.col("raw").isNotNull()).distinct().select("raw", censored_float("raw").alias("percentile"))


def decoded_state_codes(survey_rows: DataFrame) -> DataFrame:
    """Each distinct state code (NULL included) with State, Country and Continent."""
    from apiary.plans.dimensions import decode_states

    return decode_states(survey_rows.select("state_code").distinct()).select("state_code", "State", "Country", "Continent")


def parsed_event_dates(sighting_rows: DataFrame) -> DataFrame:
    """Each distinct non-NULL event date text with the calendar date it is read as."""
    texts = sighting_rows.select("eventDate").filter(F.col("eventDate").isNotNull()).distinct()
    return texts.select("eventDate", event_date("eventDate").alias("event_date"))


def revised_records(staged: DataFrame) -> DataFrame:
    """Sighting ids delivered in several distinct versions, with the spread of counts."""
    return (
        staged.groupBy("gbifID")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("individualCount").alias("min_count"),
            F.max("individualCount").alias("max_count"),
        )
        .filter(F.col("versions") >= 2)
    )


def county_collisions(dim_location: DataFrame) -> DataFrame:
    """County names carried by several states, with their number of location keys."""
    places = location_places(dim_location)
    return (
        places.groupBy("County")
        .agg(F.countDistinct("State").alias("states"), F.count(F.lit(1)).alias("location_keys"))
        .filter(F.col("states") >= 2)
    )


def seasonal_levels(fact: DataFrame, organisms: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean pest and virus level by season of the fact's date, without location fan-out."""
    dates = dim_date.select("DateKey", "FullDate").distinct()
    kinds = organisms.select("OrganismKey", "Type", F.col("Name").alias("OrganismName"))
    rows = (
        fact.join(kinds, "OrganismKey")
        .filter(F.col("Type").isin("pest", "virus"))
        .join(dates, "DateKey")
        .withColumn("Season", season(F.month("FullDate")))
    )
    return rows.groupBy("Season", "OrganismName").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.avg("Occurrence").alias("mean_occurrence")
    )


def bee_sightings_by_decade(staged: DataFrame) -> DataFrame:
    """Sightings and individuals per state (as written) and decade of the event date."""
    year = F.year(event_date("eventDate"))
    return (
        staged.select("stateProvince", (year - year % 10).cast("int").alias("Decade"), "individualCount")
        .groupBy("stateProvince", "Decade")
        .agg(F.count(F.lit(1)).alias("sightings"), F.sum("individualCount").alias("individuals"))
    )


def bee_sightings_by_month(staged: DataFrame) -> DataFrame:
    """Sightings and individuals per state (as written) and event month."""
    month = F.trunc(event_date("eventDate"), "month")
    return (
        staged.select("stateProvince", month.alias("month_start"), "individualCount")
        .filter(F.col("month_start").isNotNull())
        .groupBy("stateProvince", "month_start")
        .agg(F.count(F.lit(1)).alias("sightings"), F.sum("individualCount").alias("individuals"))
    )


def state_trend(samples: DataFrame) -> DataFrame:
    """Samples and mean Varroa and Nosema per decoded state and year."""
    return samples.groupBy(state_name("state_code").alias("State"), "sample_year").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(domain.VARROA_COLUMN).alias("mean_varroa"),
        F.avg(domain.NOSEMA_COLUMN).alias("mean_nosema"),
    )


def virus_profile(samples_long_df: DataFrame) -> DataFrame:
    """Per decoded state, county and virus: measured samples and mean percentile."""
    viruses = samples_long_df.filter(F.col("pest_name").isin(*domain.VIRUS_LABELS))
    return viruses.groupBy(state_name("state_code").alias("State"), "sampling_county", "pest_name").agg(
        F.count("value").alias("measured"), F.avg("value").alias("mean_percentile")
    )


#: Relative standard deviation asked of the distinct-point sketch.  At 1% the estimate
#: is within 5% of the truth for practically every group; small groups are exact.
POINTS_RSD = 0.01


def approx_points(staged: DataFrame) -> DataFrame:
    """Estimated distinct coordinate pairs per state and county (HyperLogLog++).

    The sketch is merged map-side, so a county holding a third of all sightings costs
    one sketch per task, never one task holding its rows.
    """
    point = F.struct("decimalLatitude", "decimalLongitude")
    return staged.groupBy("stateProvince", "county").agg(
        F.greatest(F.approx_count_distinct(point, POINTS_RSD), F.lit(1)).cast("long").alias("points")
    )


#: Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_varroa_quantiles(samples: DataFrame) -> DataFrame:
    """Exact sample count and approximate median and 90th percentile of Varroa per state."""
    q = F.percentile_approx(domain.VARROA_COLUMN, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        samples.groupBy(state_name("state_code").alias("State"))
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select(
            "State",
            "samples",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


def county_trend(staged: DataFrame) -> DataFrame:
    """Sightings and individuals per state, county (both as written) and year of the feed."""
    return staged.groupBy("stateProvince", "county", "year").agg(
        F.count(F.lit(1)).alias("sightings"), F.sum("individualCount").alias("individuals")
    )


def pest_correlation(samples: DataFrame, staged: DataFrame) -> DataFrame:
    """Pearson correlation of each pest's and virus's mean level with the bees sighted.

    A pair is a state, county and year with a level and with sightings.  There is always
    one row per pest or virus; the correlation is NULL with fewer than two pairs or when
    one side never changes.  Both feeds are summed per place and year before they meet.
    """
    place = ["State", "County", "Year"]
    levels = samples.groupBy(
        state_name("state_code").alias("State"), F.col("sampling_county").alias("County"), F.col("sample_year").alias("Year")
    ).agg(*[F.avg(column).alias(label) for label, column in domain.MEASURES])
    bees = staged.groupBy(F.col("stateProvince").alias("State"), F.col("county").alias("County"), F.col("year").alias("Year")).agg(
        F.sum("individualCount").cast("double").alias("_bees")
    )
    labels = [label for label, _ in domain.MEASURES]
    pairs = (
        levels.filter(F.col("State") != domain.UNKNOWN)
        .join(bees, place)
        .select("_bees", *[F.col(f"`{x}`") for x in labels])
    )

    def row(label: str):
        level = F.col(f"`{label}`")
        seen = F.when(level.isNotNull(), F.col("_bees"))
        # corr() fails in ANSI mode when one side never changes.
        correlation = F.try_divide(F.covar_pop(level, seen), F.stddev_pop(level) * F.stddev_pop(seen))
        varies = (F.min(level) < F.max(level)) & (F.min(seen) < F.max(seen))
        return F.struct(
            F.lit(label).alias("pest_name"),
            F.count(level).alias("pairs"),
            F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
        )

    return pairs.agg(F.array(*[row(x) for x in labels]).alias("_rows")).select(F.inline("_rows"))
