"""Retention-rule jobs over labelled users: discount, uplift band, model
recommendations and the recovery or re-engagement action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import generations as gen
from ..operators import labels as lab
from ..operators import quizzes as quiz
from ..operators import rules
from ..operators.features import assemble_features, feature_parts
from ..operators.report import applicable_messages
from .tables_jobs import tables


def labelled_features(spark: SparkSession, folder: str, with_profile: bool = False):
    """(labels, features of labelled users, max_purchases column, tables, parts)."""
    t = tables(spark, folder)
    labels = lab.churn_labels(t.subscribers)
    parts = feature_parts(t.generations, t.subscriptions, t.purchases, t.payment_attempts, t.signup_quizzes)
    features = assemble_features(labels.select("user_id"), parts, with_profile)
    stats = lab.training_stats(labels, parts.purchases)
    return labels, features, stats.select("max_purchases").scalar(), t, parts


def loyalty_discount_job(spark: SparkSession, folder: str) -> DataFrame:
    labels, features, max_purchases, _, _ = labelled_features(spark, folder)
    invol = labels.where(F.col("churn_status") == "invol_churn").select("user_id")
    rows = invol.join(features, "user_id")
    return rows.select("user_id", "plan_tier", "total_purchases", "total_credits",
                       rules.loyalty_discount(max_purchases=max_purchases).alias("discount_pct"))


def uplift_band_job(spark: SparkSession, folder: str) -> DataFrame:
    labels, features, _, _, _ = labelled_features(spark, folder)
    rows = labels.select("user_id", F.col("churn_status").alias("churn_type")).join(features, "user_id")
    band = rules.uplift_band(F.col("churn_type"))
    return rows.select("user_id", "churn_type", band["band"].alias("band"),
                       band["band_range"].alias("band_range"), band["rule"].alias("rule"))


def payment_recovery_action_job(spark: SparkSession, folder: str) -> DataFrame:
    labels, features, max_purchases, _, _ = labelled_features(spark, folder)
    invol = labels.where(F.col("churn_status") == "invol_churn").select("user_id")
    rows = invol.join(features, "user_id").withColumn(
        "discount_pct", rules.loyalty_discount(max_purchases=max_purchases))
    return rows.select("user_id", rules.recovery_actions().alias("actions"), "discount_pct",
                       rules.recovery_text(F.col("discount_pct")).alias("action_text"))


def payment_trouble_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users lost through failed payments: discount, uplift band and ordered
    recovery steps, with no model involved."""
    labels, features, max_purchases, _, _ = labelled_features(spark, folder)
    invol = labels.where(F.col("churn_status") == "invol_churn").select("user_id")
    rows = invol.join(features, "user_id")
    band = rules.uplift_band(F.lit("invol_churn"))
    return rows.select("user_id", rules.loyalty_discount(max_purchases=max_purchases).alias("discount_pct"),
                       band["band"].alias("uplift_band"), rules.recovery_actions().alias("actions"))


def recommend_models_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    users = lab.scoring_population(t.scoring_cohort).select("user_id")
    profiles = quiz.profiles_for(users, quiz.first_quiz_per_user(t.signup_quizzes), gen.used_models(t.generations))
    return rules.with_recommendations(profiles, t.intent_models).select("user_id", "recommended_models")


def reengagement_rows(profiles_and_features: DataFrame, intent_models: DataFrame,
                      model_catalog: DataFrame) -> DataFrame:
    """Models, goal label, friction and offer text for users who left by choice."""
    rec = rules.with_recommendations(profiles_and_features, intent_models)
    rec = rules.with_model_descriptions(rec, model_catalog)
    rec = rec.withColumn("goal_label", rules.goal_label()).withColumn("friction", rules.friction())
    return rec.withColumn("generic", (F.size("recommended_models") == 0) & F.col("friction").isNull()).withColumn(
        "action_text", rules.reengagement_text(F.col("goal_label"), F.col("friction")))


def reengagement_action_job(spark: SparkSession, folder: str) -> DataFrame:
    labels, features, _, t, _ = labelled_features(spark, folder, with_profile=True)
    vol = labels.where(F.col("churn_status") == "vol_churn").select("user_id")
    rows = reengagement_rows(vol.join(features, "user_id"), t.intent_models, t.model_catalog)
    return rows.select("user_id", F.col("recommended_models").alias("models"), "goal_label", "friction",
                       "generic", "action_text")


def applicable_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every reason, recovery and re-engagement message that is true for a cohort user."""
    t = tables(spark, folder)
    parts = feature_parts(t.generations, t.subscriptions, t.purchases, t.payment_attempts, t.signup_quizzes)
    users = assemble_features(lab.scoring_population(t.scoring_cohort).select("user_id"), parts, with_profile=True)
    stats = lab.training_stats(lab.churn_labels(t.subscribers), parts.purchases)
    return applicable_messages(rules.with_recommendations(users, t.intent_models), stats.select("max_purchases").scalar())
