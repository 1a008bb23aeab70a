"""Contact priorities, campaign results and changes of risk, on small made-up tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lapsewise import config
from lapsewise.operators.campaigns import campaign_uplift, contact_priorities
from lapsewise.operators.features import feature_table
from lapsewise.plans.outreach import cohort_features_before, most_changed_feature
from lapsewise.sources.tables import Tables

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def test_contacts_are_ranked_by_expected_gain(spark):
    def user(user_id, churn_type, **features):
        return (user_id, churn_type, *[float(features.get(name, 0)) for name in config.FEATURES])

    rows = [user(1, "invol_churn", avg_purchase=50, plan_tier=4), user(2, "vol_churn", avg_purchase=50, gen_count=1),
            user(3, "vol_churn", avg_purchase=50, gen_count=1), user(4, "vol_churn", avg_purchase=math.inf),
            user(5, "vol_churn", avg_purchase=-3), user(6, "invol_churn", avg_purchase=10, plan_tier=4, has_prepaid=1,
                                                        has_secure_fail=1, card_country_mismatch=1)]
    schema = "user_id long, churn_type string, " + ", ".join(f"{name} double" for name in config.FEATURES)
    found = {r["user_id"]: r for r in contact_priorities(spark.createDataFrame(rows, schema), F.lit(1.0)).collect()}
    assert [u for u, _ in sorted(found.items(), key=lambda item: item[1]["rank"])] == [2, 3, 1, 6, 4, 5]
    assert (found[1]["uplift"], found[1]["discount_pct"]) == (0.75, 24)
    assert found[1]["expected_gain"] == pytest.approx(0.75 * 50 * 0.76)
    assert found[6]["uplift"] == 0.20 and found[4]["payment"] == found[5]["payment"] == 0
    assert found[6]["gain_share"] == found[5]["gain_share"] == 1.0
    nobody = contact_priorities(spark.createDataFrame([], schema), F.lit(1.0))
    assert nobody.count() == 0
    assert contact_priorities(spark.createDataFrame(rows[4:5], schema), F.lit(1.0)).first()["gain_share"] is None


def test_campaign_equals_counting_by_hand(spark):
    draw = random.Random(7)
    bands = [("invol_churn", "high", "0.75+"), ("vol_churn", "low", "0.15-0.35")]
    members = [(u, *bands[u % 2], draw.random() < 0.5, START + draw.randrange(5) * DAY) for u in range(300)]
    members.append((999, "vol_churn", "medium", "0.40-0.60", True, START))
    purchases = [(draw.randrange(300), draw.choice([5.0, 5.0, -5.0, math.nan, None]), START + draw.randrange(60) * DAY)
                 for _ in range(200)]
    wanted = {}
    for user, kind, band, _, contacted, at in members:
        back = any(u == user and a is not None and a > 0 and at < t <= at + 30 * DAY for u, a, t in purchases)
        counts = wanted.setdefault((kind, band), [0, 0, 0, 0])
        counts[0 if contacted else 1] += 1
        counts[2 if contacted else 3] += back
    result = campaign_uplift(
        spark.createDataFrame(members, "user_id long, churn_type string, band string, band_range string, contacted boolean, "
                                       "reached_at timestamp"),
        spark.createDataFrame(purchases * 2, "user_id long, purchase_amount_dollars double, purchased_at timestamp"))
    found = {(r["churn_type"], r["band"]): r for r in result.collect()}
    assert {key: list(r)[2:6] for key, r in found.items()} == wanted
    assert list(found["vol_churn", "medium"])[6:] == [None] * 4
    n, m, a, b = wanted["vol_churn", "low"]
    p, q = a / n, b / m
    margin = 1.96 * math.sqrt(p * (1 - p) / n + q * (1 - q) / m)
    low = found["vol_churn", "low"]
    assert (low["low"], low["high"]) == (pytest.approx(p - q - margin), pytest.approx(p - q + margin))
    assert found["invol_churn", "high"]["verdict"] == "below"


def test_most_changed_feature(spark):
    zero = [0.0] * len(config.FEATURES)
    second, tie = [0.0, -2.0, 1.0, *zero[3:]], [0.0, 1.0, -1.0, *zero[3:]]
    rows = spark.createDataFrame([(1, zero, second), (2, zero, tie), (3, tie, tie)], "id int, a array<double>, b array<double>")
    found = {r["id"]: r["top"] for r in rows.select("id", most_changed_feature("a", "b").alias("top")).collect()}
    assert found == {1: config.FEATURES[1], 2: config.FEATURES[1], 3: None}


def test_earlier_features_come_from_rows_known_by_then(spark, small, tmp_path):
    """The features before the cutoff equal those of an export that ends there."""
    t = Tables(spark, small)
    cutoff = t.scoring_cohort.agg({"exported_at": "min"}).first()[0] - 30 * DAY
    times = {"generations": "ingested_at", "subscriptions": "updated_at", "purchases": "purchased_at",
             "payment_attempts": "attempted_at", "signup_quizzes": "submitted_at"}
    cut = {name: getattr(t, name).where((getattr(t, name)[time] < cutoff) | getattr(t, name)[time].isNull())
           for name, time in times.items()}
    wanted = {r["user_id"]: r for r in feature_table(t.subscribers, t.scoring_cohort, *cut.values()).where("in_scoring").collect()}
    found = cohort_features_before(spark, small).collect()
    assert len(found) == len(wanted) > 0
    for r in found:
        assert [r[f] for f in config.FEATURES] == pytest.approx([wanted[r["user_id"]][f] for f in config.FEATURES])
