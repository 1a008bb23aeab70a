"""Payment features: per-attempt risk flags, linking attempts to users,
country failure risk and per-user payment behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import country_tier, flag, null_if_nan, safe_ratio, text_true
from .subscriptions import COUNTRY_TIER_SQL_CASE

FLAG_COLUMNS = [
    "failed", "cvc_pass", "cvc_missing", "secure_fail", "uses_wallet", "mismatch",
    "business", "virtual", "prepaid", "debit", "bank_country_tier", "billing_country_tier",
]


def flag_columns() -> list:
    """Per-attempt 0/1 flags and country tiers, as column expressions."""
    c = F.col
    return [
        flag(c("failure_code").isNotNull()).alias("failed"),
        flag(c("cvc_check") == "pass").alias("cvc_pass"),
        flag(c("cvc_check").isin("not_provided", "unavailable")).alias("cvc_missing"),
        flag((c("card_3d_secure_support") == "recommended")
             & (F.lower(c("is_3d_secure_authenticated")) == "false")).alias("secure_fail"),
        (1 - flag(c("digital_wallet") == "none")).alias("uses_wallet"),
        (1 - flag(c("billing_address_country") == c("card_country"))).alias("mismatch"),
        text_true("is_business").alias("business"),
        text_true("is_virtual").alias("virtual"),
        text_true("is_prepaid").alias("prepaid"),
        flag(c("card_funding") == "debit").alias("debit"),
        country_tier("bank_country").cast("int").alias("bank_country_tier"),
        country_tier("billing_address_country").cast("int").alias("billing_country_tier"),
    ]


def transaction_flags(payment_attempts: DataFrame) -> DataFrame:
    """Risk flags and country tiers of every payment attempt."""
    return payment_attempts.select("transaction_id", "user_id", *flag_columns())


def purchase_links(purchases: DataFrame) -> DataFrame:
    """Distinct (transaction_id, user_id) pairs of purchases, both non-null.

    Deduplicating first means repeated purchase rows never multiply attempts.
    """
    return (purchases.where(F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull())
            .select("transaction_id", F.col("user_id").alias("resolved_user_id"))
            .dropDuplicates())


def link_attempts(payment_attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every attempt with ``resolved_user_id``.

    Attempts that carry a user keep it and are not shuffled for the join;
    only attempts without one are matched to purchases by transaction id
    (one row per matching user, one null row when nothing matches).
    """
    known = payment_attempts.where(F.col("user_id").isNotNull()).withColumn("resolved_user_id", F.col("user_id"))
    unknown = payment_attempts.where(F.col("user_id").isNull())
    matched = unknown.join(purchase_links(purchases), "transaction_id", "left")
    return known.unionByName(matched)


LINK_COLUMNS = ["transaction_id", "user_id", "resolved_user_id", "attempted_at", "amount_in_usd",
                "failure_code", "billing_address_country"]


def link_transactions(payment_attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Attempts attributed to users, directly or through their purchase."""
    return link_attempts(payment_attempts, purchases).select(*LINK_COLUMNS)


def country_risk(payment_attempts: DataFrame) -> DataFrame:
    """Failure share per billing country; high risk above the mean country.

    The attempts are reduced to one row per country first; the unweighted
    mean over that small table (its size is the number of distinct country
    codes, not of attempts) is a window over all of it, so the attempts are
    scanned once.
    """
    rates = (payment_attempts.where(F.col("billing_address_country").isNotNull())
             .groupBy("billing_address_country")
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.avg(flag(F.col("failure_code").isNotNull())).alias("fail_rate")))
    mean_rate = F.avg("fail_rate").over(Window.partitionBy())
    return rates.withColumn("high_risk", F.col("fail_rate") > mean_rate)


def billed_in_high_risk(countries: str, payment_attempts: DataFrame) -> Column:
    """1 if the array column ``countries`` names a high-risk country, else 0.

    The high-risk codes are one row, so no attempt is joined (or shuffled) by
    its country."""
    codes = country_risk(payment_attempts).where("high_risk").agg(F.collect_set("billing_address_country")).scalar()
    return F.arrays_overlap(countries, codes).cast("int")


def high_risk_users(payment_attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """1 for users with any attempt billed in a high-risk country."""
    linked = link_attempts(payment_attempts, purchases).where(F.col("resolved_user_id").isNotNull())
    billed = linked.groupBy(F.col("resolved_user_id").alias("user_id")).agg(
        F.collect_set("billing_address_country").alias("_countries"))
    return billed.select("user_id", billed_in_high_risk("_countries", payment_attempts).alias("high_risk_country"))


PAYMENT_FEATURE_COLUMNS = [
    "user_id", "txn_count", "fail_count", "payment_fail_rate", "total_spend_txn", "avg_spend_txn",
    "bank_country_tier", "billing_country_tier", "is_business", "is_virtual", "has_prepaid", "has_debit",
    "cvc_pass_rate", "cvc_missing_rate", "has_secure_fail", "uses_wallet", "card_country_mismatch",
]


def payment_aggregates(with_high_risk: bool = False) -> list:
    """Aggregate expressions over flagged, linked attempts of one user."""
    amount = null_if_nan(F.col("amount_in_usd"))
    aggs = [
        F.count("transaction_id").alias("txn_count"),
        F.count("failure_code").alias("fail_count"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_spend_txn"),
        F.avg(amount).alias("avg_spend_txn"),
        F.max("bank_country_tier").alias("bank_country_tier"),
        F.max("billing_country_tier").alias("billing_country_tier"),
        F.max("business").alias("is_business"),
        F.max("virtual").alias("is_virtual"),
        F.max("prepaid").alias("has_prepaid"),
        F.max("debit").alias("has_debit"),
        F.avg("cvc_pass").alias("cvc_pass_rate"),
        F.avg("cvc_missing").alias("cvc_missing_rate"),
        F.max("secure_fail").alias("has_secure_fail"),
        F.max("uses_wallet").alias("uses_wallet"),
        F.max("mismatch").alias("card_country_mismatch"),
    ]
    if with_high_risk:
        aggs.append(F.collect_set("billing_address_country").alias("_countries"))
    return aggs


def finish_payment_features(agg: DataFrame, extra: list = ()) -> DataFrame:
    rate = safe_ratio("fail_count", "txn_count").alias("payment_fail_rate")
    cols = [rate if c == "payment_fail_rate" else F.col(c) for c in PAYMENT_FEATURE_COLUMNS]
    return agg.select(*cols, *extra)


def flagged_links(payment_attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    linked = link_attempts(payment_attempts, purchases).where(F.col("resolved_user_id").isNotNull())
    return linked.select("resolved_user_id", "transaction_id", "attempted_at", "failure_code",
                         "amount_in_usd", "billing_address_country", *flag_columns())


def payment_features(payment_attempts: DataFrame, purchases: DataFrame,
                     with_high_risk: bool = False) -> DataFrame:
    """Per-user attempts, failures, spend, card traits and checks.

    With ``with_high_risk`` the high-risk country flag is computed in the
    same aggregation, saving a second shuffle of the attempts.
    """
    rows = flagged_links(payment_attempts, purchases)
    agg = rows.groupBy(F.col("resolved_user_id").alias("user_id")).agg(*payment_aggregates(with_high_risk))
    extra = [billed_in_high_risk("_countries", payment_attempts).alias("high_risk_country")] if with_high_risk else []
    return finish_payment_features(agg, extra)


def country_tiers(payment_attempts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Tier of every country code seen in payments and subscriptions."""
    codes = (payment_attempts.select(F.col("bank_country").alias("code"))
             .unionByName(payment_attempts.select(F.col("billing_address_country").alias("code")))
             .unionByName(subscriptions.select(F.col("country_code").alias("code")))
             .distinct())
    return codes.select("code", country_tier("code").cast("int").alias("tier"))


_FLAG_EXPRESSIONS_SQL = f"""
  CAST(failure_code IS NOT NULL AS INTEGER) AS failed,
  CAST(coalesce(cvc_check = 'pass', false) AS INTEGER) AS cvc_pass,
  CAST(coalesce(cvc_check IN ('not_provided', 'unavailable'), false) AS INTEGER) AS cvc_missing,
  CAST(coalesce(card_3d_secure_support = 'recommended' AND lower(is_3d_secure_authenticated) = 'false', false) AS INTEGER) AS secure_fail,
  CAST(NOT coalesce(digital_wallet = 'none', false) AS INTEGER) AS uses_wallet,
  CAST(NOT coalesce(billing_address_country = card_country, false) AS INTEGER) AS mismatch,
  CAST(coalesce(lower(is_business) = 'true', false) AS INTEGER) AS business,
  CAST(coalesce(lower(is_virtual) = 'true', false) AS INTEGER) AS virtual,
  CAST(coalesce(lower(is_prepaid) = 'true', false) AS INTEGER) AS prepaid,
  CAST(coalesce(card_funding = 'debit', false) AS INTEGER) AS debit,
  CAST({COUNTRY_TIER_SQL_CASE.format(c='bank_country')} AS INTEGER) AS bank_country_tier,
  CAST({COUNTRY_TIER_SQL_CASE.format(c='billing_address_country')} AS INTEGER) AS billing_country_tier
"""

TRANSACTION_FLAGS_SQL = f"SELECT transaction_id, user_id, {_FLAG_EXPRESSIONS_SQL} FROM payment_attempts"

LINK_TRANSACTIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT transaction_id, user_id FROM purchases
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL)
SELECT a.transaction_id, a.user_id, a.user_id AS resolved_user_id, a.attempted_at, a.amount_in_usd,
  a.failure_code, a.billing_address_country
FROM payment_attempts a WHERE a.user_id IS NOT NULL
UNION ALL
SELECT a.transaction_id, a.user_id, p.user_id AS resolved_user_id, a.attempted_at, a.amount_in_usd,
  a.failure_code, a.billing_address_country
FROM payment_attempts a LEFT JOIN pairs p ON a.transaction_id = p.transaction_id
WHERE a.user_id IS NULL
"""

COUNTRY_RISK_SQL = """
WITH rates AS (
  SELECT billing_address_country, count(*) AS attempts,
    avg(CASE WHEN failure_code IS NOT NULL THEN 1.0 ELSE 0.0 END) AS fail_rate
  FROM payment_attempts WHERE billing_address_country IS NOT NULL GROUP BY billing_address_country)
SELECT billing_address_country, attempts, fail_rate,
  fail_rate > (SELECT avg(fail_rate) FROM rates) AS high_risk
FROM rates
"""

_LINKED_FLAGS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT transaction_id, user_id FROM purchases
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL),
flags AS (SELECT *, {_FLAG_EXPRESSIONS_SQL} FROM payment_attempts)
SELECT coalesce(f.user_id, p.user_id) AS resolved_user_id, f.*
FROM flags f LEFT JOIN pairs p ON f.user_id IS NULL AND f.transaction_id = p.transaction_id
"""

HIGH_RISK_USERS_SQL = f"""
WITH linked AS ({_LINKED_FLAGS_SQL}), risk AS ({COUNTRY_RISK_SQL})
SELECT l.resolved_user_id AS user_id,
  max(CASE WHEN r.high_risk THEN 1 ELSE 0 END) AS high_risk_country
FROM linked l LEFT JOIN risk r ON l.billing_address_country = r.billing_address_country
WHERE l.resolved_user_id IS NOT NULL
GROUP BY l.resolved_user_id
"""

PAYMENT_FEATURES_SQL = f"""
WITH linked AS ({_LINKED_FLAGS_SQL})
SELECT resolved_user_id AS user_id,
  count(transaction_id) AS txn_count,
  count(failure_code) AS fail_count,
  count(failure_code) / greatest(count(transaction_id), 1) AS payment_fail_rate,
  coalesce(sum(amount_in_usd), 0.0) AS total_spend_txn,
  avg(amount_in_usd) AS avg_spend_txn,
  max(bank_country_tier) AS bank_country_tier,
  max(billing_country_tier) AS billing_country_tier,
  max(business) AS is_business,
  max(virtual) AS is_virtual,
  max(prepaid) AS has_prepaid,
  max(debit) AS has_debit,
  avg(cvc_pass) AS cvc_pass_rate,
  avg(cvc_missing) AS cvc_missing_rate,
  max(secure_fail) AS has_secure_fail,
  max(uses_wallet) AS uses_wallet,
  max(mismatch) AS card_country_mismatch
FROM linked WHERE resolved_user_id IS NOT NULL
GROUP BY resolved_user_id
"""

COUNTRY_TIERS_SQL = f"""
WITH codes AS (
  SELECT bank_country AS code FROM payment_attempts
  UNION SELECT billing_address_country FROM payment_attempts
  UNION SELECT country_code FROM subscriptions)
SELECT code, CAST({COUNTRY_TIER_SQL_CASE.format(c='code')} AS INTEGER) AS tier FROM codes
"""
