"""Global summaries of per-user attributions: the data behind a summary plot.

Attributions are arrays in feature order.  Rather than exploding them into
54 rows per user, one global aggregation computes an expression per array
position (mean, mean absolute value, quantile sketches), which Spark
combines on the map side; only the 54-row result is reshaped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config


def feature_importance(attributions: DataFrame, features=config.FEATURES) -> DataFrame:
    """Per feature: mean absolute attribution, mean attribution and rank
    (1 = largest mean absolute value; ties to the lower position)."""
    a = F.col("attributions")
    wide = attributions.agg(*[F.struct(F.avg(F.abs(a[j])).alias("mean_abs"), F.avg(a[j]).alias("mean"))
                              .alias(f"f{j}") for j in range(len(features))])
    rows = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(j + 1).alias("position"),
                 F.col(f"f{j}")["mean_abs"].alias("mean_abs"), F.col(f"f{j}")["mean"].alias("mean"))
        for j, name in enumerate(features)])))
    order = Window.orderBy(F.col("mean_abs").desc(), F.col("position"))
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def attribution_quantiles(attributions: DataFrame, rank_error: float = 0.01,
                          features=config.FEATURES) -> DataFrame:
    """Per feature: 10th, 50th and 90th percentile of attributions from
    quantile sketches whose rank error is within ``rank_error``."""
    accuracy = int(max(1_000, math.ceil(10 / rank_error)))
    a = F.col("attributions")
    probs = [0.1, 0.5, 0.9]
    wide = attributions.agg(F.count(F.lit(1)).alias("n"),
                            *[F.percentile_approx(a[j], probs, accuracy).alias(f"q{j}")
                              for j in range(len(features))])
    rows = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(j + 1).alias("position"), F.col("n").alias("n"),
                 F.col(f"q{j}")[0].cast("double").alias("p10"), F.col(f"q{j}")[1].cast("double").alias("p50"),
                 F.col(f"q{j}")[2].cast("double").alias("p90"))
        for j, name in enumerate(features)])))
    return rows
