"""Business lookups, feature order and rule constants for the churn jobs.

Everything here is plain data.  The values define results (a tier, a
flag, a feature position), so they are kept together and in the order a
reader would expect rather than spread across the operators.
"""

from __future__ import annotations

# Subscription plan name -> plan tier.  Any other plan, or none, is tier 1.
PLAN_TIER = {
    "Basic": 1,
    "Pro": 2,
    "Creator": 3,
    "Teams": 3,
    "Ultimate": 4,
}
PLAN_TIER_DEFAULT = 1

# Signup answer for team size -> number of seats.  Anything else counts as 1.
TEAM_SIZE = {
    "1": 1,
    "small": 3,
    "growing": 10,
    "midsize": 30,
    "enterprise": 100,
}
TEAM_SIZE_DEFAULT = 1

# Output resolution -> ordinal rank.  Anything else, null included, ranks 0.
RESOLUTION_RANK = {
    "480": 1,
    "480p": 1,
    "720": 2,
    "720p": 2,
    "768": 2,
    "1080": 3,
    "1080p": 3,
}

# Payment-region tiers by ISO country code: tier 2 (developed), tier 1
# (average); every other code, null included, is tier 0.
COUNTRY_TIER_2 = [
    "AT", "AU", "BE", "CA", "CH", "DE", "DK", "FI", "FR", "GB", "HK", "IE",
    "IS", "JP", "KR", "LU", "NL", "NO", "NZ", "SE", "SG", "US",
]
COUNTRY_TIER_1 = [
    "AE", "AR", "BR", "CL", "CN", "CO", "CZ", "GR", "HU", "ID", "IL", "IN",
    "MX", "MY", "PH", "PL", "PT", "RO", "SA", "TH", "TR", "ZA",
]

# Signup "frustration" answers grouped by meaning.
FRUSTRATION_HIGH_COST = ["high-cost", "High cost of top models"]
FRUSTRATION_HARD_PROMPT = ["hard-prompt", "Hard to prompt", "confusing", "AI is confusing to me"]
FRUSTRATION_INCONSISTENT = ["inconsistent", "Inconsistent results"]
FRUSTRATION_LIMITED = ["limited", "Limited generations"]

# Substring patterns (case as written) for video goals and film roles.
VIDEO_GOAL_PATTERN = "video|Video|cinema|Cinema|commercial|Commercial|viral|Viral"
FILM_ROLE_PATTERN = "film|Film|cinema|Cinema|creator|Creator|director|Director"

# Popular models offered when goal and role suggestions are used up, in order.
FALLBACK_MODELS = [
    "image_model_1",
    "image_model_2",
    "video_model_8",
    "image_model_9",
    "video_model_13",
    "video_model_3",
]

# The 54 model features, in the fixed order used by the feature table, the
# models and the attribution arrays (position 1 is payment_fail_rate).
FEATURES = [
    "payment_fail_rate", "fail_count", "txn_count",
    "card_country_mismatch", "has_prepaid", "has_debit",
    "high_risk_country", "bank_country_tier", "billing_country_tier",
    "total_spend_txn", "avg_spend_txn",
    "cvc_pass_rate", "cvc_missing_rate", "has_secure_fail",
    "is_business", "is_virtual", "uses_wallet",
    "total_purchases", "lifetime_spend", "avg_purchase",
    "sub_creates", "sub_updates", "credit_packs",
    "plan_tier", "user_country_tier",
    "gen_count", "completion_rate", "nsfw_rate", "fail_rate_gen",
    "avg_credit_cost", "total_credits", "unique_models",
    "gen_trend", "frustration_score",
    "avg_resolution", "max_resolution",
    "avg_duration", "max_duration",
    "days_to_first_gen",
    "quiz_high_cost", "quiz_hard_prompt", "quiz_inconsistent", "quiz_limited",
    "is_beginner", "is_expert", "is_invited", "is_personal",
    "usage_limited", "wants_video", "is_filmmaker_role",
    "from_youtube", "from_twitter", "from_instagram",
    "team_size_num",
]

# Features that have a reason message, and so may be given as a reason.
REASON_FEATURES = [
    "payment_fail_rate", "fail_count", "card_country_mismatch", "has_prepaid",
    "has_debit", "high_risk_country", "bank_country_tier", "cvc_missing_rate",
    "has_secure_fail", "is_business", "uses_wallet", "total_purchases",
    "sub_updates", "plan_tier", "completion_rate", "nsfw_rate",
    "avg_credit_cost", "unique_models", "gen_trend", "frustration_score",
    "avg_resolution", "avg_duration", "days_to_first_gen", "quiz_high_cost",
    "quiz_hard_prompt", "quiz_inconsistent", "quiz_limited", "is_beginner",
    "usage_limited",
]

# How a reason message shows its feature value.
PERCENT_FEATURES = ["payment_fail_rate", "cvc_missing_rate", "nsfw_rate", "completion_rate"]
INTEGER_FEATURES = ["fail_count", "days_to_first_gen", "plan_tier", "unique_models"]
DECIMAL_FEATURES = {"avg_credit_cost": 0, "avg_duration": 0, "avg_resolution": 1, "frustration_score": 2}

CHURN_TYPES = ["not_churned", "vol_churn", "invol_churn"]

# Loyalty discount: 10 + 30 * loyalty, loyalty mixing plan, purchases and credits.
DISCOUNT_BASE = 10
DISCOUNT_SPAN = 30
DISCOUNT_PLAN_WEIGHT = 0.45
DISCOUNT_PURCHASE_WEIGHT = 0.35
DISCOUNT_CREDIT_WEIGHT = 0.20
DISCOUNT_CREDIT_SCALE = 50000.0

# Stage-2 model settings and the stage-1 search space.
TYPE_MODEL_PARAMS = {
    "n_trees": 300,
    "max_depth": 4,
    "learning_rate": 0.05,
    "row_fraction": 0.8,
    "feature_fraction": 0.8,
}
SEARCH_SPACE = {
    "n_trees": (100, 500),
    "max_depth": (2, 5),
    "learning_rate": (0.01, 0.1),
    "row_fraction": (0.5, 0.8),
    "feature_fraction": (0.5, 0.8),
    "min_per_node": (5, 30),
}
SEED = 42
HOLDOUT_FRACTION = 0.2
