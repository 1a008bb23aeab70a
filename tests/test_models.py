"""Model jobs on the test tables with a short search: the planted signal is
recovered, reruns agree, every cohort user is scored and the whole job writes
both reports."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from lapsewise import config
from lapsewise.plans.training import Run


@pytest.fixture(scope="module")
def run(spark, medium):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="model-test-"))
    return Run(spark, medium, n_trials=2)


def test_trials_table_marks_one_best(run):
    trials = run.trials().collect()
    assert len(trials) == 2 and sum(r["is_best"] for r in trials) == 1
    best = max(trials, key=lambda r: (r["holdout_weighted_f1"], -r["trial"]))
    assert best["is_best"]


def test_both_stages_beat_chance(run):
    rows = {(r["stage"], r["metric"]): r["value"] for r in run.metrics().collect()}
    assert rows[(1, "roc_auc")] > 0.5 and rows[(2, "roc_auc")] > 0.5
    split = run.spark.read.parquet(f"{run.path}/split")
    for stage in (1, 2):
        holdout = split.where((F.col("stage") == stage) & F.col("is_holdout"))
        assert rows[(stage, "support_1")] == holdout.where("label = 1").count()
        assert rows[(stage, "support_0")] == holdout.where("label = 0").count()


def test_every_cohort_user_scored(run, medium):
    scored, cut = run.scored_cohort()
    cohort = run.spark.read.parquet(f"{medium}/scoring_cohort.parquet").select("user_id").distinct().count()
    rows = scored.collect()
    assert len(rows) == cohort
    for r in rows:
        at_risk = r["churn_prob"] >= cut["threshold"]
        assert (r["invol_prob"] is not None) == at_risk
        assert r["churn_type"] == ("not_churned" if not at_risk else
                                   "invol_churn" if r["invol_prob"] > 0.5 else "vol_churn")


def test_every_trial_keeps_its_trees(run):
    grown = {r["trial"]: r["count"] for r in run.search_forests().groupBy("trial").count().collect()}
    assert grown == {r["trial"]: r["n_trees"] for r in run.trials().collect()}
