"""Per-user purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_if_nan


def purchase_features(purchases: DataFrame) -> DataFrame:
    """Count, spend and purchase types per user; repeated rows count each time."""
    amount = null_if_nan(F.col("purchase_amount_dollars"))
    kind = F.col("purchase_type")
    return (purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("transaction_id").alias("total_purchases"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("lifetime_spend"),
        F.avg(amount).alias("avg_purchase"),
        F.count_if(kind == "Subscription Create").alias("sub_creates"),
        F.count_if(kind == "Subscription Update").alias("sub_updates"),
        F.count_if(kind == "Credits package").alias("credit_packs"),
    ))


PURCHASE_FEATURES_SQL = """
SELECT user_id,
  count(transaction_id) AS total_purchases,
  coalesce(sum(purchase_amount_dollars), 0.0) AS lifetime_spend,
  avg(purchase_amount_dollars) AS avg_purchase,
  count(*) FILTER (WHERE purchase_type = 'Subscription Create') AS sub_creates,
  count(*) FILTER (WHERE purchase_type = 'Subscription Update') AS sub_updates,
  count(*) FILTER (WHERE purchase_type = 'Credits package') AS credit_packs
FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
"""
