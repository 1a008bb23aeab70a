"""Exact order statistics, running sums and the stratified split against
brute force on rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import ranking
from lapsewise.plans.training import stage_split


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kth_smallest_matches_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([0.25, 0.5, 0.75]) if rng.random() < 0.3 else rng.random() for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    ordered = sorted(values)
    for k in (0, 1, 999, 1500, 1999):
        assert ranking.kth_smallest(df, "v", k) == ordered[k]
    assert ranking.kth_largest(df, "v", 0) == ordered[-1]


def test_kth_smallest_all_ties(spark):
    df = spark.createDataFrame([(0.5,)] * 300, "v double")
    assert ranking.kth_smallest(df, "v", 150) == 0.5


def test_positions_of_all_groups_are_found_together(spark):
    rng = random.Random(9)
    rows = [(g, rng.choice([-1, 1]) * rng.random() * 10 ** rng.randrange(-9, 9), rng.randrange(-2 ** 63, 2 ** 63))
            for g in (0, 1, 1, 2) for _ in range(250)]
    rows += [(0, None, None), (0, -0.0, 0), (0, 0.0, 0), (1, float("inf"), 2 ** 63 - 1), (1, float("-inf"), -2 ** 63)]
    df = spark.createDataFrame(rows, "g int, v double, n long").repartition(5)
    for column, place in (("v", 1), ("n", 2)):
        ordered = {g: sorted(r[place] for r in rows if r[0] == g and r[place] is not None) for g in (0, 1, 2)}
        for at in (0, 0.4, 0.999):
            positions = {g: int(at * len(values)) for g, values in ordered.items()}
            assert ranking.nth_values(df, column, positions, "g") == {g: ordered[g][k] for g, k in positions.items()}
    with pytest.raises(ValueError):
        ranking.nth_values(df, "v", {0: 0, 2: 250}, "g")


def test_cumulative_sums_match_running_totals(spark):
    rng = random.Random(5)
    rows = [(g, float(i), rng.randint(0, 3), rng.randint(0, 3)) for g in (1, 2) for i in range(300)]
    df = spark.createDataFrame(rows, "stage int, score double, pos long, neg long").repartition(5)
    got = {(r["stage"], r["score"]): (r["cum_pos"], r["cum_neg"])
           for r in ranking.cumulative_sums(df, ["stage"], "score", ["pos", "neg"], n_ranges=4).collect()}
    for g in (1, 2):
        cp = cn = 0
        for stage, score, pos, neg in sorted(r for r in rows if r[0] == g):
            cp, cn = cp + pos, cn + neg
            assert got[(stage, score)] == (cp, cn)


def test_both_splits_read_the_labels_once(spark):
    """Finding the cuts takes many passes; only the first may compute the labels."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def churned(user_id):
        computed.add(1)
        return user_id % 2

    labels = spark.range(40).select(F.col("id").alias("user_id"), churned("id").alias("churned"), F.lit(0).alias("is_invol"))
    assert stage_split(labels).count() == 60
    assert computed.value == 40
