"""Generation features: cleaning, per-user usage, rates, trend, models used
and activation delay.

Generations is the largest table and one automated account may own a large
share of it, so every per-user figure comes out of a single ``groupBy``
whose partial aggregates are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import resolution_rank, safe_ratio, zero_if_missing
from .subscriptions import ORIGINAL_SUBSCRIPTION_SQL, original_subscriptions

ACTIVATION_CAP_DAYS = 14
MICROS_PER_DAY = 86_400_000_000


def clean_generations(generations: DataFrame) -> DataFrame:
    """Numbers with missing values as 0 and an ordinal resolution rank."""
    return generations.select(
        "user_id", "generation_id", "created_at", "status", "generation_type", "resolution",
        zero_if_missing("credit_cost").alias("credit_cost"),
        zero_if_missing("duration").alias("duration"),
        resolution_rank("resolution").alias("resolution_rank"),
    )


def resolution_ranks(generations: DataFrame) -> DataFrame:
    """Every raw resolution value (null as one row) with its rank and count."""
    counts = generations.groupBy("resolution").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("resolution", resolution_rank("resolution").alias("rank"), "n")


def generation_stats(generations: DataFrame) -> DataFrame:
    """All per-user generation figures from one aggregation.

    The set of models is a set of distinct model ids, bounded by the model
    catalogue rather than by the number of rows.
    """
    g = clean_generations(generations).where(F.col("user_id").isNotNull())
    status = F.col("status")
    agg = g.groupBy("user_id").agg(
        F.count("generation_id").alias("gen_count"),
        F.count_if(status == "completed").alias("completed_count"),
        F.count_if(status == "failed").alias("failed_count"),
        F.count_if(status == "nsfw").alias("nsfw_count"),
        F.avg("credit_cost").alias("avg_credit_cost"),
        F.sum("credit_cost").alias("total_credits"),
        F.collect_set("generation_type").alias("model_set"),
        F.avg("resolution_rank").alias("avg_resolution"),
        F.max("resolution_rank").alias("max_resolution"),
        F.avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("created_at").alias("first_gen_at"),
    )
    d = F.col("gen_count")
    n = F.col("n_rows")
    return agg.select(
        "user_id", "gen_count", "completed_count", "failed_count", "nsfw_count",
        "avg_credit_cost", "total_credits",
        F.size("model_set").cast("long").alias("unique_models"),
        "avg_resolution", "max_resolution", "avg_duration", "max_duration",
        safe_ratio("completed_count", d).alias("completion_rate"),
        safe_ratio("nsfw_count", d).alias("nsfw_rate"),
        safe_ratio("failed_count", d).alias("fail_rate_gen"),
        ((F.lit(1.5) * F.col("nsfw_count") + F.col("failed_count")) / F.greatest(d.cast("double"), F.lit(1.0)))
        .alias("frustration_score"),
        "n_rows",
        F.when(n < 6, F.lit(1.0)).otherwise(F.ceil(n / 2) / F.floor(n / 2)).cast("double").alias("gen_trend"),
        F.array_sort("model_set").alias("used_models"),
        "first_gen_at",
    )


USAGE_COLUMNS = [
    "user_id", "gen_count", "completed_count", "failed_count", "nsfw_count", "avg_credit_cost",
    "total_credits", "unique_models", "avg_resolution", "max_resolution", "avg_duration", "max_duration",
]
RATE_COLUMNS = ["user_id", "completion_rate", "nsfw_rate", "fail_rate_gen", "frustration_score"]


def generation_usage(generations: DataFrame) -> DataFrame:
    """Per-user counts by outcome, credit spend, model variety, resolution and duration."""
    return generation_stats(generations).select(*USAGE_COLUMNS)


def generation_rates(generations: DataFrame) -> DataFrame:
    """Per-user outcome rates and a frustration score (blocked count 1.5x)."""
    return generation_stats(generations).select(*RATE_COLUMNS)


def generation_trend(generations: DataFrame) -> DataFrame:
    """Later half over earlier half of a user's generations; 1.0 below six."""
    return generation_stats(generations).select("user_id", "n_rows", "gen_trend")


def used_models(generations: DataFrame) -> DataFrame:
    """Distinct models each user has generated with, sorted."""
    return generation_stats(generations).select("user_id", "used_models")


def activation_days(first_gen_at, start) -> "F.Column":
    """Whole days from start to first generation, clipped to 0..14; 14 if either is null."""
    days = F.floor((F.unix_micros(first_gen_at) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY))
    clipped = F.least(F.greatest(days, F.lit(0)), F.lit(ACTIVATION_CAP_DAYS))
    return F.when(days.isNull(), F.lit(ACTIVATION_CAP_DAYS)).otherwise(clipped).cast("double")


def activation_delay_from(stats: DataFrame, first_subscription: DataFrame) -> DataFrame:
    joined = stats.select("user_id", "first_gen_at").join(
        first_subscription.select("user_id", F.col("subscription_start_date").alias("_start"),
                                  F.lit(True).alias("_subscribed")),
        "user_id", "left")
    delay = F.when(F.col("_subscribed").isNull(), F.lit(0.0)).otherwise(
        activation_days(F.col("first_gen_at"), F.col("_start")))
    return joined.select("user_id", "first_gen_at", delay.alias("days_to_first_gen"))


def activation_delay(generations: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Days from subscription start to first generation, per generating user."""
    return activation_delay_from(generation_stats(generations), original_subscriptions(subscriptions))


CLEAN_GENERATIONS_SQL = """
SELECT user_id, generation_id, created_at, status, generation_type, resolution,
  CASE WHEN credit_cost IS NULL OR isnan(credit_cost) THEN 0.0 ELSE credit_cost END AS credit_cost,
  CASE WHEN duration IS NULL OR isnan(duration) THEN 0.0 ELSE duration END AS duration,
  CAST(CASE WHEN resolution IN ('480', '480p') THEN 1 WHEN resolution IN ('720', '720p', '768') THEN 2
       WHEN resolution IN ('1080', '1080p') THEN 3 ELSE 0 END AS INTEGER) AS resolution_rank
FROM generations
"""

RESOLUTION_RANKS_SQL = """
SELECT resolution,
  CAST(CASE WHEN resolution IN ('480', '480p') THEN 1 WHEN resolution IN ('720', '720p', '768') THEN 2
       WHEN resolution IN ('1080', '1080p') THEN 3 ELSE 0 END AS INTEGER) AS rank,
  count(*) AS n
FROM generations GROUP BY resolution
"""

GENERATION_USAGE_SQL = f"""
SELECT user_id,
  count(generation_id) AS gen_count,
  count(*) FILTER (WHERE status = 'completed') AS completed_count,
  count(*) FILTER (WHERE status = 'failed') AS failed_count,
  count(*) FILTER (WHERE status = 'nsfw') AS nsfw_count,
  avg(credit_cost) AS avg_credit_cost,
  sum(credit_cost) AS total_credits,
  count(DISTINCT generation_type) AS unique_models,
  avg(resolution_rank) AS avg_resolution,
  max(resolution_rank) AS max_resolution,
  avg(duration) AS avg_duration,
  max(duration) AS max_duration
FROM ({CLEAN_GENERATIONS_SQL}) WHERE user_id IS NOT NULL
GROUP BY user_id
"""

GENERATION_RATES_SQL = f"""
SELECT user_id,
  completed_count / greatest(gen_count, 1) AS completion_rate,
  nsfw_count / greatest(gen_count, 1) AS nsfw_rate,
  failed_count / greatest(gen_count, 1) AS fail_rate_gen,
  (1.5 * nsfw_count + failed_count) / greatest(gen_count, 1) AS frustration_score
FROM ({GENERATION_USAGE_SQL})
"""

GENERATION_TREND_SQL = """
SELECT user_id, count(*) AS n_rows,
  CASE WHEN count(*) < 6 THEN 1.0 ELSE ceil(count(*) / 2) / floor(count(*) / 2) END AS gen_trend
FROM generations WHERE user_id IS NOT NULL GROUP BY user_id
"""

USED_MODELS_SQL = """
SELECT user_id,
  coalesce(list_sort(list_distinct(list(generation_type) FILTER (WHERE generation_type IS NOT NULL))), []) AS used_models
FROM generations WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTIVATION_DELAY_SQL = f"""
WITH firsts AS (
  SELECT user_id, min(created_at) AS first_gen_at FROM generations WHERE user_id IS NOT NULL GROUP BY user_id),
subs AS ({ORIGINAL_SUBSCRIPTION_SQL})
SELECT f.user_id, f.first_gen_at,
  CAST(CASE WHEN s.user_id IS NULL THEN 0
       WHEN f.first_gen_at IS NULL OR s.subscription_start_date IS NULL THEN 14
       ELSE least(greatest(floor((epoch_us(f.first_gen_at) - epoch_us(s.subscription_start_date)) / 86400000000.0), 0), 14)
  END AS DOUBLE) AS days_to_first_gen
FROM firsts f LEFT JOIN subs s ON f.user_id = s.user_id
"""
