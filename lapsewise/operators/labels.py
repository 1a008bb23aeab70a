"""Training labels, the scoring population and label summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag
from ..functions.grouping import first_per_key
from .subscriptions import SUBSCRIPTION_FEATURES_SQL


def churn_labels(subscribers: DataFrame) -> DataFrame:
    """One label per user from the latest labelling (ties: greatest status).

    ``churned`` is 1 unless the status is exactly ``not_churned``;
    ``is_invol`` is 1 only for exactly ``invol_churn``.
    """
    latest = first_per_key(subscribers.where(F.col("user_id").isNotNull()), "user_id",
                           [("labelled_at", False), ("churn_status", False)], ["churn_status"], largest=True)
    status = F.col("churn_status")
    return latest.select(
        "user_id", "churn_status",
        (1 - flag(status == "not_churned")).alias("churned"),
        flag(status == "invol_churn").alias("is_invol"),
    )


def stage_two_cohort(labels: DataFrame) -> DataFrame:
    """Churned users with their involuntary label."""
    return labels.where(F.col("churned") == 1).select("user_id", "is_invol")


def scoring_population(scoring_cohort: DataFrame) -> DataFrame:
    """Distinct users to score with their first export time."""
    return (scoring_cohort.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("exported_at").alias("first_exported_at")))


def active_population(subscribers: DataFrame, generations: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The users to score when no cohort list is given: everyone with generations or a subscription who
    is not labelled."""
    active = generations.select("user_id").union(subscriptions.select("user_id"))
    return active.where("user_id is not null").distinct().join(subscribers, "user_id", "left_anti")


def class_distribution(labels: DataFrame, column: str = "churn_status") -> DataFrame:
    """Users per value of a label column, largest first."""
    return (labels.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(column).asc_nulls_first()))


def training_stats(labels: DataFrame, purchase_counts: DataFrame) -> DataFrame:
    """Labelled users, churned users, churn rate and the discount scale.

    ``purchase_counts`` holds ``user_id, total_purchases``; users without a
    row count 0, and the scale is at least 1.
    """
    joined = labels.join(purchase_counts.select("user_id", "total_purchases"), "user_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("churned") == 1).alias("n_churned"),
        (F.count_if(F.col("churned") == 1) / F.count(F.lit(1))).alias("churn_rate"),
        F.greatest(F.max(F.coalesce(F.col("total_purchases").cast("double"), F.lit(0.0))), F.lit(1.0))
        .alias("max_purchases"),
    )


def churn_rate_by_segment(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Churn and involuntary churn rates by plan tier and home-country tier."""
    seg = labels.join(features.select("user_id", "plan_tier", "user_country_tier"), "user_id", "left")
    plan = F.coalesce(F.col("plan_tier"), F.lit(0)).cast("int").alias("plan_tier")
    country = F.coalesce(F.col("user_country_tier"), F.lit(0)).cast("int").alias("user_country_tier")
    agg = seg.groupBy(plan, country).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        F.count_if(F.col("is_invol") == 1).alias("invol"),
    )
    return agg.withColumn("churn_rate", F.col("churned") / F.col("users"))


CHURN_LABELS_SQL = """
SELECT user_id, churn_status,
  CASE WHEN churn_status = 'not_churned' THEN 0 ELSE 1 END AS churned,
  CASE WHEN churn_status = 'invol_churn' THEN 1 ELSE 0 END AS is_invol
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY labelled_at DESC, churn_status DESC NULLS LAST) AS rn
      FROM subscribers WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

STAGE_TWO_COHORT_SQL = f"SELECT user_id, is_invol FROM ({CHURN_LABELS_SQL}) WHERE churned = 1"

SCORING_POPULATION_SQL = """
SELECT user_id, min(exported_at) AS first_exported_at FROM scoring_cohort
WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTIVE_POPULATION_SQL = """
SELECT user_id FROM (SELECT user_id FROM generations UNION SELECT user_id FROM subscriptions)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM subscribers WHERE user_id IS NOT NULL)
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT churn_status, count(*) AS n FROM ({CHURN_LABELS_SQL})
GROUP BY churn_status ORDER BY n DESC, churn_status NULLS FIRST
"""

TRAINING_STATS_SQL = f"""
WITH labels AS ({CHURN_LABELS_SQL}),
purch AS (SELECT user_id, count(transaction_id) AS total_purchases FROM purchases GROUP BY user_id)
SELECT count(*) AS n_users, count(*) FILTER (WHERE churned = 1) AS n_churned,
  (count(*) FILTER (WHERE churned = 1)) / count(*) AS churn_rate,
  greatest(max(coalesce(CAST(p.total_purchases AS DOUBLE), 0.0)), 1.0) AS max_purchases
FROM labels l LEFT JOIN purch p ON l.user_id = p.user_id
"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH labels AS ({CHURN_LABELS_SQL}),
subs AS (SELECT user_id, plan_tier, user_country_tier FROM ({SUBSCRIPTION_FEATURES_SQL}))
SELECT CAST(coalesce(plan_tier, 0) AS INTEGER) AS plan_tier,
  CAST(coalesce(user_country_tier, 0) AS INTEGER) AS user_country_tier,
  count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned,
  count(*) FILTER (WHERE is_invol = 1) AS invol,
  (count(*) FILTER (WHERE churned = 1)) / count(*) AS churn_rate
FROM labels LEFT JOIN subs USING (user_id)
GROUP BY 1, 2
"""
