"""Plan shape: no Python evaluation, no Cartesian products, pruned and pushed scans."""

import os
import re

from pyspark.sql import functions as F

from apiary.operators.reshape import distinct_rows
from apiary.plans.facts import repeated_facts, single_samples
from apiary.plans.questions import top_virus_counties_from_star
from apiary.plans.star import build_star
from apiary.plans import jobs
from apiary.sources.tables import FeedTables
from tests.rows import NOW, feeds, sample, sighting, sightings, survey

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_question_plan_stays_in_the_jvm(spark, data_root):
    star = build_star(FeedTables.load(spark, os.path.join(data_root, "sf0.001")), NOW)
    plan = _plan(top_virus_counties_from_star(star))
    for op in FORBIDDEN:
        assert op not in plan
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    star = build_star(FeedTables.load(spark, os.path.join(data_root, "sf0.001")), NOW)
    plan = _plan(star.fact)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "occurrenceRemarks" not in schema and "basisOfRecord" not in schema


def test_reload_queue_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.resume_interrupted_loads(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNull(load_finished_at)]" in plan


def test_facts_of_few_rows_are_spread_over_tasks(spark):
    # Made-up rows: 40 samples and 40 sightings of one county name that four states share.
    states = ["Ohio", "Texas", "Iowa", "Utah"]
    samples = [sample("2024", str(i % 12 + 1), "x", "OH", "Marion", str(i)) for i in range(40)]
    seen = [sighting(i, f"2024-05-{i % 28 + 1:02d}", str(i + 1), states[i % 4], "Marion", str(40 + i % 4), "-83") for i in range(40)]
    star = build_star(feeds(spark, survey(spark, samples), sightings(spark, seen)), NOW)
    single, keys = single_samples(star.parts)
    assert single.count() and keys.count() >= 4
    tasks = lambda df: df.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks(repeated_facts(star.parts)) > 1
    assert tasks(star.fact) > tasks(repeated_facts(star.parts)) + 1


def test_repeated_lines_are_not_compared_where_they_are_read(spark):
    lines = spark.range(1000).selectExpr("id % 500 AS a", "CAST(NULL AS double) AS b")
    plan = _plan(distinct_rows(lines))
    assert distinct_rows(lines).count() == 500
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_small_shares_of_lines_are_not_joined_to_remove_repeats(spark):
    """Lines that compress well would else fill the memory of a few tasks."""
    lines = spark.range(2000).select((F.col("id") % 1000).alias("id"), F.repeat(F.lit("x"), 1000).alias("text"))
    shares = distinct_rows(lines).groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(n for _, n in shares) == 1000
