"""The sketch-based reports against exact brute-force answers over the project tables."""

import os

from pyspark.sql import functions as F

from apiary.plans import jobs
from apiary.plans.star import build_star
from apiary.sources.tables import FeedTables
from tests.rows import NOW


def test_distinct_points_within_five_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_distinct_points_per_county(spark, path)
    staged = build_star(FeedTables.load(spark, path), NOW).staged_occurrences
    exact = staged.groupBy("stateProvince", "county").agg(
        F.countDistinct("decimalLatitude", "decimalLongitude").alias("exact")
    )
    joined = exact.join(approx, ["stateProvince", "county"], "full").collect()
    assert all(r.exact is not None and r.points is not None for r in joined)
    assert all(r.points >= 1 for r in joined)
    close = sum(abs(r.points - r.exact) <= 0.05 * r.exact for r in joined)
    assert close >= 0.95 * len(joined)


def test_varroa_quantiles_within_one_percent_of_rank(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    approx = {r.State: r for r in jobs.approx_varroa_quantiles_by_state(spark, path).collect()}
    samples = build_star(FeedTables.load(spark, path), NOW).samples
    from apiary.functions import state_name

    values = {}
    for r in samples.select(state_name("state_code").alias("State"), "varroa_per_100_bees").collect():
        values.setdefault(r.State, []).append(float(r.varroa_per_100_bees))
    assert set(values) == set(approx)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[state].samples == n
        for q, got in ((0.5, approx[state].p50), (0.9, approx[state].p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == float(got)]
            assert ranks, (state, q, got)
            target = q * n
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n) + 1
