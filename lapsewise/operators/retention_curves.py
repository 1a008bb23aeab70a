"""Retention curves: how many subscribers of a month still generate later on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .subscriptions import ORIGINAL_SUBSCRIPTION_SQL, original_subscriptions

PERIOD_MICROS = 30 * 86_400_000_000


def cohort_retention(subscriptions: DataFrame, generations: DataFrame) -> DataFrame:
    """Per start month and 30-day period since each user's own start: users whose period has ended, and
    those of them who generated anything in it.

    The generations are first reduced to the earliest and latest one of each user and day.  A day meets at
    most two of the user's periods, so these two stand for all of them."""
    starts = original_subscriptions(subscriptions).where("subscription_start_date is not null").select(
        "user_id", F.unix_micros("subscription_start_date").alias("start"),
        F.trunc(F.col("subscription_start_date").cast("date"), "month").alias("start_month"))
    latest = generations.agg(F.unix_micros(F.max("ingested_at"))).scalar()
    users = starts.withColumn("ended", F.floor((latest - F.col("start")) / PERIOD_MICROS).cast("int"))

    created = F.unix_micros("created_at")
    days = generations.where("user_id is not null and created_at is not null").groupBy(
        "user_id", F.col("created_at").cast("date").alias("day")).agg(F.min(created).alias("low"), F.max(created).alias("high"))
    period = F.floor((F.col("at") - F.col("start")) / PERIOD_MICROS).cast("int")
    active = (days.select("user_id", F.explode(F.array("low", "high")).alias("at")).join(users, "user_id")
              .select("start_month", "user_id", "ended", period.alias("period")).where("period >= 0 and period < ended")
              .distinct().groupBy("start_month", "period").agg(F.count(F.lit(1)).alias("active_users")))

    # Few rows from here on: one per month and number of ended periods.
    sizes = users.where("ended > 0").groupBy("start_month", "ended").agg(F.count(F.lit(1)).alias("n"))
    sizes = (sizes.select("start_month", "n", F.explode(F.sequence(F.lit(0), F.col("ended") - 1)).alias("period"))
             .groupBy("start_month", "period").agg(F.sum("n").alias("users")))
    return active.join(sizes, ["start_month", "period"]).select(
        "start_month", "period", "users", "active_users", (F.col("active_users") / F.col("users")).alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH starts AS (
  SELECT user_id, epoch_us(subscription_start_date) AS start,
    CAST(date_trunc('month', subscription_start_date) AS DATE) AS start_month
  FROM ({ORIGINAL_SUBSCRIPTION_SQL}) WHERE subscription_start_date IS NOT NULL),
users AS (
  SELECT *, CAST(floor(((SELECT epoch_us(max(ingested_at)) FROM generations) - start) / 2592000000000.0) AS INTEGER) AS ended
  FROM starts),
active AS (
  SELECT DISTINCT u.user_id, u.start_month, u.ended,
    CAST(floor((epoch_us(g.created_at) - u.start) / 2592000000000.0) AS INTEGER) AS period
  FROM generations g JOIN users u ON g.user_id = u.user_id WHERE g.created_at IS NOT NULL),
counted AS (
  SELECT start_month, period, count(*) AS active_users FROM active
  WHERE period >= 0 AND period < ended GROUP BY start_month, period)
SELECT c.start_month, c.period, count(*) AS users, c.active_users, c.active_users / count(*) AS retention
FROM counted c JOIN users u ON u.start_month = c.start_month AND u.ended > c.period
GROUP BY c.start_month, c.period, c.active_users
"""
