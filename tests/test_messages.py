"""Messages are true for the user they are shown to, and the rule jobs agree with them."""

import pytest

from lapsewise import config
from lapsewise.plans import rules_jobs
from lapsewise.plans.tables_jobs import feature_table_job

# Words of each message that claims something, by feature: (claims presence, claims absence).
CLAIMS = {
    "card_country_mismatch": ("aren't known to be", "No card"), "has_prepaid": ("A prepaid", "No prepaid"),
    "has_debit": ("A debit", "No debit"), "high_risk_country": ("are declined more", "No charge"),
    "has_secure_fail": ("was left", "No advised"), "uses_wallet": ("in use", "No digital"),
    "is_business": ("A company", "No company"), "total_purchases": ("Has made", "No purchases"),
    "sub_updates": ("Has changed", "No plan changes"), "quiz_high_cost": ("expensive", "doesn't name"),
    "quiz_hard_prompt": ("takes effort", "doesn't name"), "quiz_inconsistent": ("varies", "doesn't name"),
    "quiz_limited": ("run out", "doesn't name"), "is_beginner": ("first steps", "Not known"),
    "usage_limited": ("plans occasional", "Not known"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_messages_fit_the_values_of_every_cohort_user(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    features = {r["user_id"]: r for r in feature_table_job(spark, folder).where("in_scoring").collect()}
    found = rules_jobs.applicable_messages_job(spark, folder).collect()
    assert len({(r["user_id"], r["kind"], r["code"]) for r in found}) == len(found)
    reasons = [r for r in found if r["kind"] == "reason"]
    assert len(reasons) == len(features) * len(config.REASON_FEATURES)
    for r in found:
        user = features[r["user_id"]]
        assert r["message"] and "\n" not in r["message"]
        assert r["value_text"] is None or r["value_text"] in r["message"]
        if r["code"] in CLAIMS:
            present, absent = CLAIMS[r["code"]]
            assert (present if user[r["code"]] > 0 else absent) in r["message"]
    steps = {(r["user_id"], r["code"]) for r in found if r["kind"] == "recovery"}
    for user_id, user in features.items():
        assert {(user_id, "smart_retry"), (user_id, "loyalty_discount")} <= steps
        assert ((user_id, "switch_from_prepaid") in steps) == (user["has_prepaid"] == 1)
        assert ((user_id, "alternative_methods") in steps) == (user["bank_country_tier"] < 1)
    offers = {}
    for r in found:
        if r["kind"] == "reengagement":
            offers.setdefault(r["user_id"], set()).add(r["code"])
    assert set(offers) == set(features) and all(codes == {"generic"} or "generic" not in codes for codes in offers.values())
    for user_id, codes in offers.items():
        assert ("content_guidelines" in codes) == (features[user_id]["nsfw_rate"] > 0.3)


def test_rule_jobs_on_whole_tables_follow_the_features(spark, medium):
    features = {r["user_id"]: r for r in feature_table_job(spark, medium).collect()}
    most = max(1.0, max(r["total_purchases"] for r in features.values() if r["in_training"]))
    for r in rules_jobs.loyalty_discount_job(spark, medium).collect():
        f = features[r["user_id"]]
        loyalty = (0.45 * (min(f["plan_tier"], 4) - 1) / 3 + 0.35 * min(f["total_purchases"] / most, 1)
                   + 0.2 * min(f["total_credits"] / 50000, 1))
        assert abs(r["discount_pct"] - (10 + 30 * loyalty)) <= 0.5 + 1e-9
    for r in rules_jobs.uplift_band_job(spark, medium).collect():
        f = features[r["user_id"]]
        if r["churn_type"] == "invol_churn":
            barriers = (f["card_country_mismatch"] + f["has_prepaid"] + f["high_risk_country"] + f["has_secure_fail"]
                        + (f["payment_fail_rate"] > 0.8))
            assert r["band"] == ("high" if barriers <= 1 else "medium" if barriers == 2 else "low")
        elif r["churn_type"] == "vol_churn":
            expected = ("low" if f["nsfw_rate"] > 0.5 else "medium" if f["gen_count"] == 0
                        else "high" if f["unique_models"] <= 1 else "medium")
            assert r["band"] == expected
        else:
            assert r["band"] == "n/a"
