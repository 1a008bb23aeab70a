"""Jobs for the retention team that build on the trained models: whom to contact first, and whose risk changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import labels as lab
from ..operators.campaigns import contact_priorities
from ..operators.features import assemble_features, feature_parts
from ..operators.purchases import purchase_features
from . import models
from .explain import explain
from .tables_jobs import tables
from .training import FEATURES, Run, written

LOOKBACK_DAYS = 30


def contact_priorities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort users at risk under the trained models, ranked by what contacting them should keep."""
    run, t = Run(spark, folder), tables(spark, folder)
    at_risk = run.scored_cohort()[0].where("churn_type <> 'not_churned'").select("user_id", "churn_type")
    stats = lab.training_stats(lab.churn_labels(t.subscribers), purchase_features(t.purchases))
    return contact_priorities(at_risk.join(run.cohort_features(), "user_id"), stats.select("max_purchases").scalar())


def cohort_features_before(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort's features 30 days before its first export, from the rows known by then.

    Rows without a time count as known."""
    t = tables(spark, folder)
    first_export = t.scoring_cohort.agg(F.unix_micros(F.min("exported_at"))).scalar()
    cutoff = F.timestamp_micros(first_export - LOOKBACK_DAYS * 86_400_000_000)

    def known(rows: DataFrame, time: str) -> DataFrame:
        return rows.where(F.col(time).isNull() | (F.col(time) < cutoff))

    parts = feature_parts(known(t.generations, "ingested_at"), known(t.subscriptions, "updated_at"),
                          known(t.purchases, "purchased_at"), known(t.payment_attempts, "attempted_at"),
                          known(t.signup_quizzes, "submitted_at"))
    return assemble_features(lab.scoring_population(t.scoring_cohort).select("user_id"), parts)


def most_changed_feature(before: str, now: str) -> F.Column:
    """The feature whose attribution differs most; ties go to the first, and no difference gives null."""
    changes = F.zip_with(before, now, lambda a, b: F.abs(a - b))
    largest = F.array_max(changes)
    names = F.array(*[F.lit(name) for name in config.FEATURES])
    return F.when(largest > 0, F.element_at(names, F.array_position(changes, largest).cast("int")))


def monthly_risk_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort users whose churn type differs from 30 days ago, under the same models and threshold.

    Only users whose type changed are explained."""
    run = Run(spark, folder)
    now, cut = run.scored_cohort()
    model = run.churn_model()[0]
    features = written(spark, f"{run.path}/features_before", lambda: cohort_features_before(spark, folder))
    before = run.with_churn_types(models.with_probability(features, model, FEATURES, "churn_prob"), cut["threshold"])
    both = now.select("user_id", F.col("churn_type").alias("type_now"), F.col("churn_prob").alias("prob_now")).join(
        before.select("user_id", F.col("churn_type").alias("type_before"), F.col("churn_prob").alias("prob_before")), "user_id")
    changed = written(spark, f"{run.path}/risk_changes", lambda: both.where("type_before <> type_now"))

    def attributions(rows: DataFrame, name: str) -> DataFrame:
        explained = explain(rows.join(changed.select("user_id"), "user_id", "left_semi"), FEATURES, model)
        return explained.select("user_id", F.col("attributions").alias(name))

    explained = attributions(features, "_before").join(attributions(run.cohort_features(), "_now"), "user_id")
    return changed.join(explained, "user_id").select("user_id", "type_before", "type_now", "prob_before", "prob_now",
                                                     most_changed_feature("_before", "_now").alias("top_feature"))
