"""Retention campaigns: whom to contact first, and what contacting them achieved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import cumulative_sums
from .rules import band_limits, loyalty_discount, uplift_band

RETURN_DAYS = 30
MICROS_PER_DAY = 86_400_000_000
Z_95 = 1.96


def contact_priorities(at_risk: DataFrame, max_purchases) -> DataFrame:
    """Users at risk, ranked by the revenue that contacting them should keep.

    ``at_risk``: ``user_id, churn_type`` and the features.  The gain is the low end of the user's uplift band,
    times their mean purchase, less the loyalty discount they would be offered.  ``gain_share`` is the part of
    the whole gain reached with this rank; it is summed in decimals, so it never falls and ends at exactly 1."""
    low, _ = band_limits(uplift_band(F.col("churn_type"))["band_range"])
    discount = F.when(F.col("churn_type") == "invol_churn", loyalty_discount(max_purchases=max_purchases)).otherwise(0)
    usable = (F.col("avg_purchase") > 0) & (F.col("avg_purchase") < float("inf"))
    payment = F.when(usable, F.col("avg_purchase")).otherwise(0.0)
    gains = at_risk.select("user_id", "churn_type", low.alias("uplift"), discount.cast("int").alias("discount_pct"),
                           payment.alias("payment"))
    gains = gains.withColumn("expected_gain", F.col("uplift") * F.col("payment") * (1 - F.col("discount_pct") / 100))
    ordered = gains.withColumns({"_order": F.struct(-F.col("expected_gain"), "user_id"), "_one": F.lit(1),
                                 "_gain": F.col("expected_gain").cast("decimal(28,8)")})
    summed = cumulative_sums(ordered, [], "_order", ["_one", "_gain"])
    total = gains.agg(F.sum(F.col("expected_gain").cast("decimal(28,8)"))).scalar()
    return summed.select(*gains.columns, F.col("cum__one").cast("long").alias("rank"),
                         F.try_divide(F.col("cum__gain").cast("double"), total.cast("double")).alias("gain_share"))


def campaign_uplift(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per churn type and uplift band: how many contacted users and controls paid again within 30 days, the
    difference with its 95% interval, and whether the interval fits the band's range.

    ``members``: ``user_id, churn_type, band, band_range``, ``contacted`` (false for controls) and
    ``reached_at``, when the campaign reached the user or would have."""
    amount = F.col("purchase_amount_dollars")
    paid = purchases.where((amount > 0) & ~F.isnan(amount)).select("user_id", F.unix_micros("purchased_at").alias("_paid"))
    reached = F.unix_micros("reached_at")
    in_time = (F.col("_paid") > reached) & (F.col("_paid") <= reached + RETURN_DAYS * MICROS_PER_DAY)
    back = members.join(paid, "user_id").where(in_time).select("user_id").distinct().withColumn("_back", F.lit(True))
    c = F.col
    counts = members.join(back, "user_id", "left").groupBy("churn_type", "band", "band_range").agg(
        F.count_if("contacted").alias("contacted"), F.count_if(~c("contacted")).alias("control"),
        F.count_if(c("contacted") & c("_back")).alias("contacted_returned"),
        F.count_if(~c("contacted") & c("_back")).alias("control_returned"))
    p, q = F.try_divide("contacted_returned", "contacted"), F.try_divide("control_returned", "control")
    margin = Z_95 * F.sqrt(F.try_divide(p * (1 - p), c("contacted")) + F.try_divide(q * (1 - q), c("control")))
    least, most = band_limits(c("band_range"))
    verdict = F.when(c("high") < least, "below").when(c("low") > most, "above").when(c("uplift").isNotNull(), "agrees")
    return (counts.withColumn("uplift", p - q).withColumns({"low": c("uplift") - margin, "high": c("uplift") + margin})
            .withColumn("verdict", verdict).drop("band_range"))
