"""Which failed charges come good: successful payments after a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .payments import link_transactions

RETRY_DAYS = [3, 7, 14]
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def next_successes(attempts: DataFrame) -> DataFrame:
    """Each attempt with ``next_success``: the user's first successful attempt strictly later.

    ``attempts``: ``user_id``, ``at`` (microseconds) and ``failure_code``.  A user's attempts are sorted
    hour by hour, and each user has one row per hour that looks ahead to later hours.  An account with very
    many attempts is thus spread over many tasks."""
    rows = attempts.withColumn("_hour", F.floor(F.col("at") / MICROS_PER_HOUR)).withColumn(
        "_success", F.when(F.col("failure_code").isNull(), F.col("at")))
    later_hours = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    hours = rows.groupBy("user_id", "_hour").agg(F.min("_success").alias("_first")).select(
        "user_id", "_hour", F.min("_first").over(later_hours).alias("_later"))
    same_hour = Window.partitionBy("user_id", "_hour").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    found = rows.withColumn("_soon", F.min("_success").over(same_hour)).join(hours, ["user_id", "_hour"])
    return found.select(*attempts.columns, F.coalesce("_soon", "_later").alias("next_success"))


def payment_retry_recovery(payment_attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per failure code: failed charges and how many were followed by a success of the same user within
    3, 7 and 14 days.

    Repeated rows count once.  Failures of the last 14 days are left out, as their outcome is open."""
    linked = link_transactions(payment_attempts, purchases).where("resolved_user_id is not null")
    attempts = linked.select(F.col("resolved_user_id").alias("user_id"), "transaction_id",
                             F.unix_micros("attempted_at").alias("at"), "failure_code").distinct()
    last = payment_attempts.agg(F.unix_micros(F.max("attempted_at"))).scalar()
    failures = next_successes(attempts).where(
        F.col("failure_code").isNotNull() & (F.col("at") <= last - RETRY_DAYS[-1] * MICROS_PER_DAY))
    waited = F.col("next_success") - F.col("at")
    counts = failures.groupBy("failure_code").agg(
        F.count(F.lit(1)).alias("failures"),
        *[F.count_if(waited <= days * MICROS_PER_DAY).alias(f"recovered_{days}d") for days in RETRY_DAYS])
    return counts.withColumn("recovery_rate", F.col("recovered_14d") / F.col("failures"))


PAYMENT_RETRY_RECOVERY_SQL = """
WITH pairs AS (
  SELECT DISTINCT transaction_id, user_id FROM purchases WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL),
linked AS (
  SELECT coalesce(a.user_id, p.user_id) AS user_id, a.transaction_id, a.attempted_at, a.failure_code
  FROM payment_attempts a LEFT JOIN pairs p ON a.user_id IS NULL AND a.transaction_id = p.transaction_id),
successes AS (SELECT DISTINCT user_id, attempted_at FROM linked WHERE failure_code IS NULL),
failures AS (
  SELECT DISTINCT user_id, transaction_id, attempted_at, failure_code FROM linked
  WHERE user_id IS NOT NULL AND failure_code IS NOT NULL
    AND attempted_at <= (SELECT max(attempted_at) FROM payment_attempts) - INTERVAL 14 DAY),
outcomes AS (
  SELECT f.user_id, f.transaction_id, f.attempted_at, f.failure_code, min(s.attempted_at) AS next_success
  FROM failures f LEFT JOIN successes s ON f.user_id = s.user_id AND s.attempted_at > f.attempted_at
  GROUP BY f.user_id, f.transaction_id, f.attempted_at, f.failure_code)
SELECT failure_code, count(*) AS failures,
  count(*) FILTER (WHERE next_success <= attempted_at + INTERVAL 3 DAY) AS recovered_3d,
  count(*) FILTER (WHERE next_success <= attempted_at + INTERVAL 7 DAY) AS recovered_7d,
  count(*) FILTER (WHERE next_success <= attempted_at + INTERVAL 14 DAY) AS recovered_14d,
  count(*) FILTER (WHERE next_success <= attempted_at + INTERVAL 14 DAY) / count(*) AS recovery_rate
FROM outcomes GROUP BY failure_code
"""
