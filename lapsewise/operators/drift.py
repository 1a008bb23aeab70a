"""Input drift between the labelled users a model learns from and the cohort
it scores.

Each user row is tagged with its groups (labelled, cohort, or both, so a
user in both groups counts in both), and one aggregation grouped by that tag
computes every feature's mean and deviation.  It combines on the map side, so
the shuffle carries at most two partial rows per task; only the two result
rows are reshaped into one row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config

# Standardised mean differences above this are commonly read as a material
# shift between two groups.
DRIFT_THRESHOLD = 0.1

DRIFT_COLUMNS = ["feature", "position", "labelled_mean", "cohort_mean", "labelled_std", "cohort_std",
                 "std_mean_difference", "drifted"]


def feature_drift(features: DataFrame, names=config.FEATURES, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Per feature: means and sample standard deviations of labelled
    (``in_training``) and cohort (``in_scoring``) users, and the standardised
    mean difference (cohort minus labelled, over the pooled deviation).

    ``drifted`` is true when the difference exceeds ``threshold`` in absolute
    value, or when both groups are constant at different values.
    """
    group = F.inline(F.array(F.struct(F.lit("labelled").alias("g"), F.col("in_training").alias("member")),
                             F.struct(F.lit("cohort").alias("g"), F.col("in_scoring").alias("member"))))
    per_group = (features.select(group, *names).where("member")
                 .groupBy("g")
                 .agg(*[F.struct(F.avg(n).alias("mean"), F.stddev_samp(n).alias("std")).alias(f"f{j}")
                        for j, n in enumerate(names)]))
    long = per_group.select("g", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(j + 1).alias("position"),
                 F.col(f"f{j}")["mean"].alias("mean"), F.col(f"f{j}")["std"].alias("std"))
        for j, n in enumerate(names)])))

    def of(g: str, c: str):
        return F.max(F.when(F.col("g") == g, F.col(c))).alias(f"{g}_{c}")

    rows = long.groupBy("feature", "position").agg(of("labelled", "mean"), of("cohort", "mean"),
                                                    of("labelled", "std"), of("cohort", "std"))
    pooled = F.sqrt((F.col("labelled_std") ** 2 + F.col("cohort_std") ** 2) / 2)
    diff = F.col("cohort_mean") - F.col("labelled_mean")
    smd = F.when(pooled > 0, diff / pooled)
    drifted = F.when(pooled > 0, F.abs(smd) > F.lit(threshold)).otherwise(diff != 0)
    return rows.select("feature", "position", "labelled_mean", "cohort_mean", "labelled_std", "cohort_std",
                       smd.alias("std_mean_difference"), drifted.alias("drifted"))


def feature_drift_sql(feature_table_sql: str, names=config.FEATURES, threshold: float = DRIFT_THRESHOLD) -> str:
    """DuckDB reference SQL for :func:`feature_drift` over a feature-table query."""
    cols = ", ".join(names)
    positions = " ".join(f"WHEN '{n}' THEN {j + 1}" for j, n in enumerate(names))
    return f"""
WITH ft AS ({feature_table_sql}),
long AS (UNPIVOT ft ON {cols} INTO NAME feature VALUE v),
s AS (SELECT feature,
        avg(v) FILTER (WHERE in_training) AS labelled_mean, avg(v) FILTER (WHERE in_scoring) AS cohort_mean,
        stddev_samp(v) FILTER (WHERE in_training) AS labelled_std,
        stddev_samp(v) FILTER (WHERE in_scoring) AS cohort_std
      FROM long GROUP BY feature),
p AS (SELECT *, sqrt((labelled_std ^ 2 + cohort_std ^ 2) / 2) AS pooled, cohort_mean - labelled_mean AS diff FROM s)
SELECT feature, CAST(CASE feature {positions} END AS INTEGER) AS position,
  labelled_mean, cohort_mean, labelled_std, cohort_std,
  CASE WHEN pooled > 0 THEN diff / pooled END AS std_mean_difference,
  CASE WHEN pooled > 0 THEN abs(diff / pooled) > {threshold} ELSE diff <> 0 END AS drifted
FROM p"""
