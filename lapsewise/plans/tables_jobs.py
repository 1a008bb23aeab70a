"""Jobs over one export folder: each takes ``(spark, folder)`` and returns a
DataFrame.  They read the Parquet tables by name and call the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import generations as gen
from ..operators import labels as lab
from ..operators import payments as pay
from ..operators import purchases as pur
from ..operators import quizzes as quiz
from ..operators import subscriptions as sub
from ..operators.audit import audit_exports
from ..operators.drift import feature_drift
from ..operators.features import feature_table, population
from ..operators.prompts import prompt_phrases_by_goal
from ..operators.recovery import payment_retry_recovery
from ..operators.repair import repair_exports
from ..operators.retention_curves import cohort_retention
from ..operators.take_up import recommendation_take_up
from ..session import use_utc, work_dir
from ..sources.tables import Tables, table_path


def tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


def clean_generations_job(spark: SparkSession, folder: str) -> DataFrame:
    return gen.clean_generations(tables(spark, folder).generations)


def resolution_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    return gen.resolution_ranks(tables(spark, folder).generations)


def generation_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return gen.generation_usage(tables(spark, folder).generations)


def generation_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return gen.generation_rates(tables(spark, folder).generations)


def generation_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return gen.generation_trend(tables(spark, folder).generations)


def used_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return gen.used_models(tables(spark, folder).generations)


def activation_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return gen.activation_delay(t.generations, t.subscriptions)


def transaction_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return pay.transaction_flags(tables(spark, folder).payment_attempts)


def link_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return pay.link_transactions(t.payment_attempts, t.purchases)


def country_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return pay.country_risk(tables(spark, folder).payment_attempts)


def high_risk_users_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return pay.high_risk_users(t.payment_attempts, t.purchases)


def payment_features_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return pay.payment_features(t.payment_attempts, t.purchases)


def country_tiers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return pay.country_tiers(t.payment_attempts, t.subscriptions)


def purchase_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return pur.purchase_features(tables(spark, folder).purchases)


def subscription_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return sub.subscription_features(tables(spark, folder).subscriptions)


def first_quiz_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return quiz.first_quiz_per_user(tables(spark, folder).signup_quizzes)


def quiz_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return quiz.quiz_features(tables(spark, folder).signup_quizzes)


def user_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    users = lab.scoring_population(t.scoring_cohort).select("user_id")
    return quiz.profiles_for(users, quiz.first_quiz_per_user(t.signup_quizzes), gen.used_models(t.generations))


def churn_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return lab.churn_labels(tables(spark, folder).subscribers)


def stage_two_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return lab.stage_two_cohort(lab.churn_labels(tables(spark, folder).subscribers))


def scoring_population_job(spark: SparkSession, folder: str) -> DataFrame:
    return lab.scoring_population(tables(spark, folder).scoring_cohort)


def active_population_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return lab.active_population(t.subscribers, t.generations, t.subscriptions)


def payment_retry_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return payment_retry_recovery(t.payment_attempts, t.purchases)


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cohort_retention(t.subscriptions, t.generations)


def audit_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of an export folder; its findings go below the checkpoint folder."""
    tables(spark, folder)
    return audit_exports(spark, folder, f"{work_dir(spark, 'findings')}/{uuid.uuid4().hex}")


def repair_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired copies of an export folder, below the checkpoint folder, and what changed."""
    tables(spark, folder)
    return repair_exports(spark, folder, f"{work_dir(spark, 'repaired')}/{uuid.uuid4().hex}")


def prompt_phrases_by_goal_job(spark: SparkSession, folder: str) -> DataFrame:
    generations = spark.read.parquet(table_path(folder, "generations")).select("user_id", "status", "prompt")
    return prompt_phrases_by_goal(generations, tables(spark, folder).signup_quizzes)


def recommendation_take_up_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return recommendation_take_up(t.generations, t.signup_quizzes, t.intent_models, t.model_catalog)


def class_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return lab.class_distribution(lab.churn_labels(tables(spark, folder).subscribers))


def training_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return lab.training_stats(lab.churn_labels(t.subscribers), pur.purchase_features(t.purchases))


def feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return feature_table(t.subscribers, t.scoring_cohort, t.generations, t.subscriptions, t.purchases,
                         t.payment_attempts, t.signup_quizzes)


def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the scoring cohort has moved from the labelled users."""
    return feature_drift(feature_table_job(spark, folder))


def churn_rate_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    labels = lab.churn_labels(t.subscribers)
    return lab.churn_rate_by_segment(labels, sub.subscription_features(t.subscriptions))


def population_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return population(t.subscribers, t.scoring_cohort)
