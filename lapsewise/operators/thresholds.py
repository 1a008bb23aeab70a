"""Decision thresholds matched to the training churn rate, and the cut
that turns two model scores into a churn type.

The thresholds are single numbers found with exact distributed order
statistics; only the scalar reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import approx_kth_largest, kth_largest, kth_smallest

THRESHOLD_DIGITS = 4


def holdout_position(n: int, churn_rate: float) -> int:
    """Ascending position of the stage-1 cut in the holdout: the non-churn share."""
    return max(0, min(int(n * (1 - churn_rate)), n - 1))


def expected_churn_position(n: int, churn_rate: float) -> int:
    """Descending position of the cohort cut: the expected number of churners."""
    return max(0, min(int(n * churn_rate), n - 1))


def holdout_threshold_value(holdout_scores: DataFrame, churn_rate: float, column: str = "score") -> tuple:
    """(threshold, n): the holdout score at the non-churn share, rounded half
    to even to four decimals (Python rounding of the exact double)."""
    n = holdout_scores.where(F.col(column).isNotNull()).count()
    if n == 0:
        raise ValueError("the holdout has no scores")
    value = kth_smallest(holdout_scores, column, holdout_position(n, churn_rate))
    return round(float(value), THRESHOLD_DIGITS), n


def holdout_threshold(spark: SparkSession, holdout_scores: DataFrame, churn_rate: float,
                      column: str = "score") -> DataFrame:
    threshold, n = holdout_threshold_value(holdout_scores, churn_rate, column)
    schema = "threshold double, n_holdout long, churn_rate double"
    return spark.createDataFrame([(threshold, n, float(churn_rate))], schema)


def decision_threshold_values(cohort_scores: DataFrame, churn_rate: float, holdout_cut: float,
                              column: str = "score") -> dict:
    """Cohort cut: the score at the expected churn count (descending), never
    below the holdout cut; with the number of users at or above it."""
    n = cohort_scores.where(F.col(column).isNotNull()).count()
    if n == 0:
        return {"prior_threshold": None, "holdout_threshold": holdout_cut, "threshold": holdout_cut,
                "at_risk": 0, "n_users": 0}
    prior = float(kth_largest(cohort_scores, column, expected_churn_position(n, churn_rate), n))
    threshold = max(prior, holdout_cut)
    at_risk = cohort_scores.where(F.col(column) >= F.lit(threshold)).count()
    return {"prior_threshold": prior, "holdout_threshold": holdout_cut, "threshold": threshold,
            "at_risk": at_risk, "n_users": n}


def decision_threshold(spark: SparkSession, cohort_scores: DataFrame, churn_rate: float, holdout_cut: float,
                       column: str = "score") -> DataFrame:
    v = decision_threshold_values(cohort_scores, churn_rate, holdout_cut, column)
    schema = "prior_threshold double, holdout_threshold double, threshold double, at_risk long"
    return spark.createDataFrame([(v["prior_threshold"], v["holdout_threshold"], v["threshold"], v["at_risk"])],
                                 schema)


def approx_decision_threshold(spark: SparkSession, cohort_scores: DataFrame, churn_rate: float,
                              rank_error: float = 0.001, column: str = "score") -> DataFrame:
    """The cohort cut from a quantile sketch, within ``rank_error`` of rank."""
    n = cohort_scores.where(F.col(column).isNotNull()).count()
    k = expected_churn_position(n, churn_rate)
    value = approx_kth_largest(cohort_scores, column, k, n, rank_error) if n else None
    schema = T.StructType([T.StructField("approx_threshold", T.DoubleType()),
                           T.StructField("n_users", T.LongType()), T.StructField("k", T.LongType())])
    return spark.createDataFrame([(None if value is None else float(value), n, k)], schema)


def assign_churn_type(scores: DataFrame, threshold: float, churn_col: str = "churn_prob",
                      invol_col: str = "invol_prob") -> DataFrame:
    """``not_churned`` below the cut; at or above it ``invol_churn`` when the
    stage-2 probability is above 0.5, else ``vol_churn``.  The stage-2
    probability is kept only for users at or above the cut."""
    at_risk = F.col(churn_col) >= F.lit(threshold)
    invol = F.when(at_risk, F.col(invol_col))
    kind = (F.when(~at_risk, F.lit("not_churned"))
            .when(F.col(invol_col) > 0.5, F.lit("invol_churn"))
            .otherwise(F.lit("vol_churn")))
    others = [c for c in scores.columns if c not in ("user_id", churn_col, invol_col)]
    return scores.select("user_id", F.col(churn_col).alias("churn_prob"), invol.alias("invol_prob"),
                         kind.alias("churn_type"), *others)
