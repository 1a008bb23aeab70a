"""Features as known before a label against filtered tables, the monthly
backtest, and calibrated scores against pooling by hand."""

import random

import pytest
from pyspark.sql import functions as F

from lapsewise import config
from lapsewise.operators.features import feature_table
from lapsewise.plans.backtest import backtest_churn_model, features_as_known, label_days
from lapsewise.plans.tables_jobs import tables


def pooled(points):
    """{score: value} by merging neighbours until the values never fall."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_features_use_only_what_was_known_before_the_label(spark, data_root):
    t = tables(spark, f"{data_root}/sf0.001")
    days = label_days(t.subscribers)
    known = {r["user_id"]: r for r in features_as_known(t, days).collect()}
    chosen = [days.orderBy(F.xxhash64("user_id", F.lit(seed))).first() for seed in (1, 2)]
    for user in chosen:
        until = F.lit(user["known_until"])
        filtered = feature_table(
            t.subscribers, t.scoring_cohort, t.generations.where(F.col("ingested_at") < until),
            t.subscriptions.where(F.col("updated_at") < until), t.purchases.where(F.col("purchased_at") < until),
            t.payment_attempts.where(F.col("attempted_at") < until), t.signup_quizzes.where(F.col("submitted_at") < until))
        expected = filtered.where(F.col("user_id") == user["user_id"]).first()
        assert {f: known[user["user_id"]][f] for f in config.FEATURES} == pytest.approx({f: expected[f] for f in config.FEATURES})


def test_backtest_has_a_row_per_month(spark, tmp_path):
    """Made-up users: the first month has one class only, so the second one can't be tested."""
    rows = spark.range(600).select(
        F.col("id").alias("user_id"), F.expr("date'2026-01-01' + make_interval(0, cast(id % 4 as int))").cast("date").alias("month"),
        *[(F.rand(i) if f == "gen_count" else F.lit(0.0)).alias(f) for i, f in enumerate(config.FEATURES)])
    known = rows.withColumn("churned", F.when(F.month("month") == 1, 0).otherwise((F.col("gen_count") > 0.7).cast("int"))).cache()
    found = backtest_churn_model(known, str(tmp_path)).orderBy("month").collect()
    assert [(r["n_train"], r["n_test"]) for r in found] == [(0, 150), (150, 150), (300, 150), (450, 150)]
    assert all(r["flagged"] is None and r["roc_auc"] is None for r in found[:2])
    for r in found[2:]:
        assert r["roc_auc"] > 0.95 and r["average_precision"] > 0.9 and 0 < r["caught"] <= min(r["flagged"], r["churners"])
