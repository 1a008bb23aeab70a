"""The 54-feature model matrix.

Each source table is reduced to one row per user *before* any join, so the
joins never fan out between fact tables.  All reduced tables come out of a
``groupBy(user_id)`` and are therefore already hash-partitioned by user; the
chain of left joins on ``user_id`` reuses that partitioning instead of
shuffling again (adaptive execution broadcasts a side only after measuring
that it is small).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import country_tier, plan_tier
from .generations import activation_days, generation_stats
from .payments import payment_features
from .purchases import purchase_features
from .quizzes import first_quiz_per_user, profile_answer_columns, quiz_feature_columns
from .subscriptions import original_subscriptions

FEATURE_COLUMNS = config.FEATURES


@dataclass
class UserFeatureParts:
    """Per-user tables that together make the feature table."""

    payments: DataFrame
    purchases: DataFrame
    activity: DataFrame
    quizzes: DataFrame
    generations: DataFrame
    first_quiz: DataFrame


GENERATION_FEATURES = ["gen_count", "completion_rate", "nsfw_rate", "fail_rate_gen", "avg_credit_cost",
                       "total_credits", "unique_models", "gen_trend", "frustration_score", "avg_resolution",
                       "max_resolution", "avg_duration", "max_duration"]


def activity_features(stats: DataFrame, first_subscription: DataFrame) -> DataFrame:
    """Generation features, activation delay and subscription features in one
    table, from one aggregate of each source (a full outer join of two
    tables that are both partitioned by user)."""
    gens = stats.select("user_id", *GENERATION_FEATURES, "used_models", "first_gen_at", F.lit(True).alias("_g"))
    subs = first_subscription.select("user_id", "subscription_start_date", "subscription_plan", "country_code",
                                     F.lit(True).alias("_s"))
    both = gens.join(subs, "user_id", "full")
    delay = (F.when(F.col("_g").isNull(), F.lit(None).cast("double"))
             .when(F.col("_s").isNull(), F.lit(0.0))
             .otherwise(activation_days(F.col("first_gen_at"), F.col("subscription_start_date"))))
    subscribed = F.col("_s").isNotNull()
    return both.select(
        "user_id", *GENERATION_FEATURES, "used_models", delay.alias("days_to_first_gen"),
        F.when(subscribed, plan_tier("subscription_plan")).alias("plan_tier"),
        F.when(subscribed, country_tier("country_code")).alias("user_country_tier"),
    )


def feature_parts(generations: DataFrame, subscriptions: DataFrame, purchases: DataFrame,
                  payment_attempts: DataFrame, signup_quizzes: DataFrame,
                  payments: DataFrame | None = None) -> UserFeatureParts:
    """The per-user tables; ``payments`` replaces the payment features where they are known already."""
    stats = generation_stats(generations)
    first_quiz = first_quiz_per_user(signup_quizzes)
    return UserFeatureParts(
        payments=payments or payment_features(payment_attempts, purchases, with_high_risk=True),
        purchases=purchase_features(purchases),
        activity=activity_features(stats, original_subscriptions(subscriptions)),
        quizzes=first_quiz.select("user_id", *quiz_feature_columns(), *profile_answer_columns()),
        generations=stats,
        first_quiz=first_quiz,
    )


def population(subscribers: DataFrame, scoring_cohort: DataFrame) -> DataFrame:
    """Distinct labelled or cohort users with ``in_training`` / ``in_scoring``."""
    ids = (subscribers.where(F.col("user_id").isNotNull())
           .select("user_id", F.lit(True).alias("t"), F.lit(False).alias("s"))
           .unionByName(scoring_cohort.where(F.col("user_id").isNotNull())
                        .select("user_id", F.lit(False).alias("t"), F.lit(True).alias("s"))))
    return ids.groupBy("user_id").agg(F.bool_or("t").alias("in_training"), F.bool_or("s").alias("in_scoring"))


PROFILE_COLUMNS = ["role", "experience", "first_feature", "used_models"]


def assemble_features(users: DataFrame, parts: UserFeatureParts, with_profile: bool = False) -> DataFrame:
    """Left-joins the per-user parts onto ``users`` and zero-fills all 54
    features as doubles, in the fixed order.

    With ``with_profile`` the rows also carry the recommendation profile
    (role, experience, goal, models used) from the same aggregates, so no
    source table is read twice."""
    df = (users
          .join(parts.payments, "user_id", "left")
          .join(parts.purchases, "user_id", "left")
          .join(parts.activity, "user_id", "left")
          .join(parts.quizzes, "user_id", "left"))
    filled = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]
    profile = []
    if with_profile:
        profile = [F.coalesce(F.col("role"), F.lit("")).alias("role"),
                   F.coalesce(F.col("experience"), F.lit("")).alias("experience"),
                   F.coalesce(F.col("first_feature"), F.lit("")).alias("first_feature"),
                   F.coalesce(F.col("used_models"), F.array().cast("array<string>")).alias("used_models")]
    return df.select(*users.columns, *filled, *profile)


def feature_table(subscribers: DataFrame, scoring_cohort: DataFrame, generations: DataFrame,
                  subscriptions: DataFrame, purchases: DataFrame, payment_attempts: DataFrame,
                  signup_quizzes: DataFrame) -> DataFrame:
    """One zero-filled row of 54 features per labelled or cohort user."""
    parts = feature_parts(generations, subscriptions, purchases, payment_attempts, signup_quizzes)
    return assemble_features(population(subscribers, scoring_cohort), parts)


def _feature_table_sql() -> str:
    from .generations import (ACTIVATION_DELAY_SQL, GENERATION_RATES_SQL, GENERATION_TREND_SQL,
                              GENERATION_USAGE_SQL)
    from .payments import HIGH_RISK_USERS_SQL, PAYMENT_FEATURES_SQL
    from .purchases import PURCHASE_FEATURES_SQL
    from .quizzes import QUIZ_FEATURES_SQL
    from .subscriptions import SUBSCRIPTION_FEATURES_SQL

    filled = ",\n  ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in FEATURE_COLUMNS)
    return f"""
WITH pop AS (
  SELECT user_id, bool_or(t) AS in_training, bool_or(s) AS in_scoring FROM (
    SELECT user_id, true AS t, false AS s FROM subscribers WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, false, true FROM scoring_cohort WHERE user_id IS NOT NULL)
  GROUP BY user_id),
pay AS ({PAYMENT_FEATURES_SQL}),
risk AS ({HIGH_RISK_USERS_SQL}),
pur AS ({PURCHASE_FEATURES_SQL}),
sub AS ({SUBSCRIPTION_FEATURES_SQL}),
usage AS ({GENERATION_USAGE_SQL}),
rates AS ({GENERATION_RATES_SQL}),
trend AS ({GENERATION_TREND_SQL}),
act AS ({ACTIVATION_DELAY_SQL}),
quiz AS ({QUIZ_FEATURES_SQL})
SELECT pop.user_id, in_training, in_scoring,
  {filled}
FROM pop
LEFT JOIN pay USING (user_id) LEFT JOIN risk USING (user_id) LEFT JOIN pur USING (user_id)
LEFT JOIN sub USING (user_id) LEFT JOIN usage USING (user_id) LEFT JOIN rates USING (user_id)
LEFT JOIN trend USING (user_id) LEFT JOIN act USING (user_id) LEFT JOIN quiz USING (user_id)
"""


FEATURE_TABLE_SQL = _feature_table_sql()
