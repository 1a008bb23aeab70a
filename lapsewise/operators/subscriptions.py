"""Per-user subscription features from the original subscription row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import country_tier, plan_tier
from ..functions.grouping import first_per_key

SUBSCRIPTION_COLUMNS = ["subscription_start_date", "subscription_plan", "country_code"]


def original_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Each user's original subscription: earliest ``updated_at``, then
    earliest start (nulls last), then plan, then country."""
    rows = subscriptions.where(F.col("user_id").isNotNull())
    order = [("updated_at", True), ("subscription_start_date", True),
             ("subscription_plan", True), ("country_code", True)]
    return first_per_key(rows, "user_id", order, SUBSCRIPTION_COLUMNS)


def subscription_features(subscriptions: DataFrame) -> DataFrame:
    """``plan_tier`` and home ``user_country_tier`` per subscribed user."""
    first = original_subscriptions(subscriptions)
    return first.select(
        "user_id",
        plan_tier("subscription_plan").alias("plan_tier"),
        country_tier("country_code").cast("int").alias("user_country_tier"),
    )


ORIGINAL_SUBSCRIPTION_SQL = """
SELECT user_id, subscription_start_date, subscription_plan, country_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at NULLS LAST,
         subscription_start_date NULLS LAST, subscription_plan NULLS LAST, country_code NULLS LAST) AS rn
  FROM subscriptions WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

COUNTRY_TIER_SQL_CASE = """CASE
  WHEN {c} IN ('AT','AU','BE','CA','CH','DE','DK','FI','FR','GB','HK','IE','IS','JP','KR','LU','NL','NO','NZ','SE','SG','US') THEN 2
  WHEN {c} IN ('AE','AR','BR','CL','CN','CO','CZ','GR','HU','ID','IL','IN','MX','MY','PH','PL','PT','RO','SA','TH','TR','ZA') THEN 1
  ELSE 0 END"""

SUBSCRIPTION_FEATURES_SQL = f"""
SELECT user_id,
  CAST(CASE subscription_plan WHEN 'Basic' THEN 1 WHEN 'Pro' THEN 2 WHEN 'Creator' THEN 3
       WHEN 'Teams' THEN 3 WHEN 'Ultimate' THEN 4 ELSE 1 END AS INTEGER) AS plan_tier,
  CAST({COUNTRY_TIER_SQL_CASE.format(c='country_code')} AS INTEGER) AS user_country_tier
FROM ({ORIGINAL_SUBSCRIPTION_SQL})
"""
