"""Hand-worked cases for nulls, ties and boundaries, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lapsewise import config
from lapsewise.operators import generations as gen
from lapsewise.operators import labels as lab
from lapsewise.operators import metrics, payments as pay, quizzes as quiz, thresholds

GEN_SCHEMA = ("user_id long, generation_id string, created_at timestamp, status string, credit_cost double, "
              "generation_type string, resolution string, duration double")
T0 = dt.datetime(2026, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


def gens(spark, rows):
    return spark.createDataFrame(rows, GEN_SCHEMA)


def test_missing_costs_count_as_zero_and_resolution_ranks(spark):
    rows = [(1, "a", T0, "completed", 10.0, "m1", "1080p", None),
            (1, "b", T0, "completed", float("nan"), "m1", "720", 4.0),
            (1, "c", T0, "completed", None, None, "4k", float("nan"))]
    r = gen.generation_usage(gens(spark, rows)).first()
    assert r["total_credits"] == 10 and math.isclose(r["avg_credit_cost"], 10 / 3)
    assert math.isclose(r["avg_resolution"], 5 / 3) and r["max_resolution"] == 3
    assert math.isclose(r["avg_duration"], 4 / 3) and r["unique_models"] == 1


def test_rates_and_frustration(spark):
    statuses = ["completed"] * 4 + ["failed"] + ["nsfw"] * 2
    rows = [(1, f"g{i}", T0, s, 1.0, "m", "720", 0.0) for i, s in enumerate(statuses)]
    r = gen.generation_rates(gens(spark, rows)).first()
    assert math.isclose(r["completion_rate"], 4 / 7) and math.isclose(r["fail_rate_gen"], 1 / 7)
    assert math.isclose(r["nsfw_rate"], 2 / 7) and math.isclose(r["frustration_score"], 4 / 7)


@pytest.mark.parametrize("n,trend", [(5, 1.0), (6, 1.0), (7, 4 / 3), (9, 5 / 4)])
def test_generation_trend(spark, n, trend):
    rows = [(1, f"g{i}", None, "completed", 1.0, "m", None, None) for i in range(n)]
    assert math.isclose(gen.generation_trend(gens(spark, rows)).first()["gen_trend"], trend)


def test_activation_delay_cases(spark):
    subs = spark.createDataFrame([
        (1, T0, "Pro", "US", T0), (2, T0, "Pro", "US", T0), (3, T0, "Pro", "US", T0), (4, None, "Pro", "US", T0)],
        "user_id long, subscription_start_date timestamp, subscription_plan string, country_code string, "
        "updated_at timestamp")
    rows = [(1, "a", T0 + dt.timedelta(hours=2), "completed", 1.0, "m", None, None),
            (2, "b", T0 - dt.timedelta(days=1), "completed", 1.0, "m", None, None),
            (3, "c", T0 + dt.timedelta(days=20), "completed", 1.0, "m", None, None),
            (4, "d", T0, "completed", 1.0, "m", None, None),
            (5, "e", T0, "completed", 1.0, "m", None, None)]
    got = {r["user_id"]: r["days_to_first_gen"] for r in gen.activation_delay(gens(spark, rows), subs).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 14.0, 4: 14.0, 5: 0.0}


TXN_SCHEMA = ("transaction_id string, user_id long, amount_in_usd double, failure_code string, card_funding string, "
              "card_country string, bank_country string, billing_address_country string, cvc_check string, "
              "card_3d_secure_support string, is_3d_secure_authenticated string, digital_wallet string, "
              "is_business string, is_virtual string, is_prepaid string")


def test_transaction_flags_nulls_and_secure_fail(spark):
    rows = [("t1", 1, 1.0, None, None, None, None, None, None, None, None, None, None, None, None),
            ("t2", 1, 1.0, None, "debit", "US", "US", "US", "pass", "recommended", "False", "none", "TRUE", "1", "yes"),
            ("t3", 1, 1.0, None, None, "US", "US", "US", None, "recommended", None, "none", None, None, None),
            ("t4", 1, 1.0, None, None, "US", "US", "US", None, "recommended", "0", "none", None, None, None)]
    flags = {r["transaction_id"]: r for r in pay.transaction_flags(spark.createDataFrame(rows, TXN_SCHEMA)).collect()}
    assert (flags["t1"]["uses_wallet"], flags["t1"]["mismatch"], flags["t1"]["cvc_pass"],
            flags["t1"]["cvc_missing"]) == (1, 1, 0, 0)
    assert [flags[t]["secure_fail"] for t in ("t2", "t3", "t4")] == [1, 0, 0]
    assert (flags["t2"]["business"], flags["t2"]["virtual"], flags["t2"]["prepaid"], flags["t2"]["debit"]) == (1, 0, 0, 1)


def test_country_risk_uses_unweighted_mean(spark):
    def attempt(country, failed):
        return ("t", None, 1.0, "card_declined" if failed else None, None, None, None, country,
                None, None, None, None, None, None, None)
    rows = ([attempt("US", False)] * 4 + [attempt("BR", True), attempt("BR", False), attempt("NG", True),
                                         attempt(None, True)])
    risk = {r["billing_address_country"]: r["high_risk"]
            for r in pay.country_risk(spark.createDataFrame(rows, TXN_SCHEMA)).collect()}
    assert risk == {"US": False, "BR": False, "NG": True}


def test_unmatched_attempt_has_no_user_but_counts_for_its_country(spark):
    attempts = spark.createDataFrame(
        [("t9", None, 5.0, "card_declined", None, None, None, "NG", None, None, None, None, None, None, None),
         ("t1", None, 5.0, None, None, None, None, "US", None, None, None, None, None, None, None)], TXN_SCHEMA
    ).withColumn("attempted_at", F.lit(None).cast("timestamp"))
    purchases = spark.createDataFrame([("t1", 7, "Credits package", 5.0), ("t1", 7, "Credits package", 5.0)],
                                      "transaction_id string, user_id long, purchase_type string, "
                                      "purchase_amount_dollars double")
    linked = pay.link_transactions(attempts, purchases).collect()
    assert sorted((r["transaction_id"], r["resolved_user_id"]) for r in linked) == [("t1", 7), ("t9", None)]
    users = pay.payment_features(attempts, purchases).collect()
    assert [(r["user_id"], r["txn_count"]) for r in users] == [(7, 1)]
    assert {r["billing_address_country"] for r in pay.country_risk(attempts).collect()} == {"NG", "US"}


def test_quiz_rules_and_first_row(spark):
    schema = ("response_id string, user_id long, submitted_at timestamp, frustration string, first_feature string, "
              "flow_type string, experience string, usage_plan string, role string, source string, team_size string")
    rows = [("r1", 1, T0, None, "draw-to-video", None, None, None, None, None, None),
            ("r2", 1, T0 + dt.timedelta(days=1), "limited", "VIDEO", None, None, None, None, None, "small"),
            ("r3", 2, T0, None, "VIDEO", None, None, None, None, None, "2-5"),
            ("r4", 3, None, None, "x", None, None, None, None, None, None),
            ("r5", 3, T0, None, None, None, None, None, None, None, "enterprise")]
    q = {r["user_id"]: r for r in quiz.quiz_features(spark.createDataFrame(rows, schema)).collect()}
    assert (q[1]["wants_video"], q[1]["quiz_limited"], q[1]["team_size_num"]) == (1, 0, 1)
    assert (q[2]["wants_video"], q[2]["team_size_num"]) == (0, 1)
    assert (q[3]["wants_video"], q[3]["team_size_num"]) == (0, 100)


def test_labels_take_latest_and_greatest_status(spark):
    rows = [(1, "not_churned", T0), (1, "vol_churn", T0 + dt.timedelta(days=1)),
            (2, None, T0), (2, "invol_churn", T0), (3, "invol_churn ", T0), (4, None, T0)]
    labels = {r["user_id"]: r for r in lab.churn_labels(
        spark.createDataFrame(rows, "user_id long, churn_status string, labelled_at timestamp")).collect()}
    assert labels[1]["churn_status"] == "vol_churn" and labels[2]["churn_status"] == "invol_churn"
    assert (labels[3]["churned"], labels[3]["is_invol"]) == (1, 0)
    assert (labels[4]["churned"], labels[4]["is_invol"]) == (1, 0)


def scores(spark, values, labels=None):
    if labels is None:
        return spark.createDataFrame([(float(v),) for v in values], "score double")
    return spark.createDataFrame([(1, int(l), float(v)) for v, l in zip(values, labels)],
                                 "stage int, label int, score double")


def test_holdout_threshold_example(spark):
    cut, n = thresholds.holdout_threshold_value(scores(spark, [i / 10 for i in range(1, 9)]), 0.25)
    assert (cut, n) == (0.7, 8)


def test_decision_threshold_example(spark):
    v = thresholds.decision_threshold_values(scores(spark, [0.9, 0.8, 0.75, 0.3]), 0.25, 0.7)
    assert (v["prior_threshold"], v["threshold"], v["at_risk"]) == (0.8, 0.8, 2)


def test_exactly_half_is_voluntary(spark):
    df = spark.createDataFrame([(1, 0.9, 0.5), (2, 0.9, 0.51), (3, 0.1, 0.9)],
                               "user_id long, churn_prob double, invol_prob double")
    got = {r["user_id"]: (r["churn_type"], r["invol_prob"])
           for r in thresholds.assign_churn_type(df, 0.5).collect()}
    assert got == {1: ("vol_churn", 0.5), 2: ("invol_churn", 0.51), 3: ("not_churned", None)}


def test_auc_and_average_precision_example(spark):
    df = scores(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    assert math.isclose(metrics.roc_auc(df).first()["auc"], 0.75)
    assert math.isclose(metrics.average_precision(df).first()["average_precision"], 5 / 6)


FEATURE_ROW = {f: 0.0 for f in config.FEATURES}


def feature_frame(spark, rows):
    cols = ["user_id", "churn_type", *config.FEATURES]
    return spark.createDataFrame([tuple([u, t] + [float({**FEATURE_ROW, **f}[c]) for c in config.FEATURES])
                                  for u, t, f in rows], ", ".join(
        [f"{c} {'long' if c == 'user_id' else 'string' if c == 'churn_type' else 'double'}" for c in cols]))


def intent_table(spark):
    # made up for the test: two answers with three suggested models each
    return spark.createDataFrame([
        ("first_feature", "edit-image", "Image Editing", 1, "image_model_2"),
        ("first_feature", "edit-image", "Image Editing", 2, "image_model_3"),
        ("first_feature", "edit-image", "Image Editing", 3, "image_model_6"),
        ("role", "filmmaker", None, 1, "video_model_13"),
        ("role", "filmmaker", None, 2, "video_model_12"),
        ("role", "filmmaker", None, 3, "video_model_6")],
        "answer_field string, answer_value string, answer_label string, priority int, model_id string")


def test_feature_drift_cases(spark):
    from lapsewise.operators.drift import feature_drift
    # a: shifts by a known amount; c: equal in both; user 4 is in both groups;
    # the cohort has one row of d, so its deviation is undefined
    rows = [(1, True, False, 0.0, 5.0, 1.0), (2, True, False, 2.0, 5.0, 3.0),
            (3, False, True, 2.0, 5.0, None), (4, True, True, 4.0, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "user_id long, in_training boolean, in_scoring boolean, "
                                     "a double, c double, d double")
    got = {r["feature"]: r for r in feature_drift(df, names=["a", "c", "d"]).collect()}
    a = got["a"]
    assert (a["labelled_mean"], a["cohort_mean"]) == (2.0, 3.0)
    assert math.isclose(a["std_mean_difference"], 1.0 / math.sqrt((4.0 + 2.0) / 2)) and a["drifted"]
    assert got["c"]["std_mean_difference"] is None and got["c"]["drifted"] is False
    d = got["d"]
    assert d["cohort_mean"] == 2.0 and d["cohort_std"] is None and d["std_mean_difference"] is None
    assert d["drifted"] is False
    assert [got[n]["position"] for n in "acd"] == [1, 2, 3]
    # each group constant, at different values
    apart = spark.createDataFrame([(1, True, False, 1.0), (2, True, False, 1.0), (3, False, True, 2.0),
                                   (4, False, True, 2.0)], "user_id long, in_training boolean, in_scoring boolean, b double")
    b = feature_drift(apart, names=["b"]).first()
    assert b["std_mean_difference"] is None and b["drifted"] is True


def test_gains_table_ties_share_a_bucket(spark):
    # stage 1: ten users, the top two tied; stage 2: no positives at all
    rows = [(1, 1, 0.9), (1, 1, 0.9), (1, 0, 0.8), (1, 1, 0.7), (1, 0, 0.6), (1, 0, 0.5), (1, 0, 0.4),
            (1, 0, 0.3), (1, 0, 0.2), (1, 0, 0.1), (2, 0, 0.5), (2, 0, 0.4)]
    df = spark.createDataFrame(rows, "stage int, label int, score double")
    got = {(r["stage"], r["bucket"]): r for r in metrics.gains_table(df, buckets=5).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1), (2, 3)]
    top = got[(1, 1)]
    assert (top["users"], top["positives"], top["positive_rate"]) == (2, 2, 1.0)
    assert math.isclose(top["captured"], 2 / 3) and math.isclose(top["lift"], 1.0 / 0.3)
    second = got[(1, 2)]
    assert (second["users"], second["positives"]) == (2, 1) and math.isclose(second["captured"], 1.0)
    assert got[(2, 1)]["captured"] is None and got[(2, 1)]["lift"] is None
