"""Month by month: a churn model trained on earlier labels, tested on that month's.

Each labelled user's features are computed from the rows that had arrived
before the day of the label, so no later event leaks into training or test.
The failure risk of countries is taken as of that day too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import flag
from ..operators import labels as lab
from ..operators import metrics
from ..operators.features import assemble_features, feature_parts
from ..operators.payments import finish_payment_features, flagged_links, payment_aggregates
from ..operators.ranking import kth_largest
from ..operators.thresholds import expected_churn_position
from ..sources.tables import Tables
from . import models
from .boosting import Forest, TreeParams, fit_forests
from .tables_jobs import tables
from .training import FEATURES, run_dir, written

SETTING = TreeParams(n_trees=150, max_depth=3, learning_rate=0.05, row_fraction=0.7, feature_fraction=0.7, min_per_node=10)
RESULT_SCHEMA = ("month date, n_train long, n_test long, churners long, flagged long, caught long, roc_auc double, "
                 "average_precision double")


def label_days(subscribers: DataFrame) -> DataFrame:
    """``user_id, churned, month`` and ``known_until``, the start of the day of the user's latest label."""
    latest = subscribers.where("user_id is not null").groupBy("user_id").agg(F.max("labelled_at").alias("at"))
    return lab.churn_labels(subscribers).join(latest, "user_id").select(
        "user_id", "churned", F.trunc(F.col("at").cast("date"), "month").alias("month"),
        F.date_trunc("day", "at").alias("known_until"))


def risky_countries_by_day(payment_attempts: DataFrame, days: DataFrame) -> DataFrame:
    """Per ``known_until`` day, the ``codes`` of countries whose failure share before that day was above the mean.

    Attempts are first counted per country and day; all later steps see only those counts."""
    counts = payment_attempts.where("billing_address_country is not null").groupBy(
        F.col("billing_address_country").alias("code"), F.date_trunc("day", "attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag(F.col("failure_code").isNotNull())).alias("failed"))
    asked = days.agg(F.collect_set("known_until")).scalar()
    none = F.lit(0).cast("long")
    questions = counts.select("code").distinct().select("code", F.explode(asked).alias("day"), none.alias("n"),
                                                        none.alias("failed"), F.lit(True).alias("asked"))
    earlier = Window.partitionBy("code").orderBy(F.unix_micros("day")).rangeBetween(Window.unboundedPreceding, -1)
    so_far = counts.withColumn("asked", F.lit(False)).union(questions).select(
        "code", "day", "asked", F.try_divide(F.sum("failed").over(earlier), F.sum("n").over(earlier)).alias("share"))
    so_far = so_far.where("asked and share is not null")
    above = F.col("share") > F.avg("share").over(Window.partitionBy("day"))
    return so_far.select("day", F.when(above, F.col("code")).alias("code")).groupBy(
        F.col("day").alias("known_until")).agg(F.collect_set("code").alias("codes"))


def features_as_known(t: Tables, days: DataFrame) -> DataFrame:
    """The 54 features of each user in ``days``, from rows that had arrived before ``known_until``."""
    cut = days.select("user_id", "known_until")

    def before(rows: DataFrame, time: str) -> DataFrame:
        return rows.join(cut, "user_id").where(F.col(time) < F.col("known_until")).select(*rows.columns)

    purchases = before(t.purchases, "purchased_at")
    attempts = before(flagged_links(t.payment_attempts, purchases).withColumnRenamed("resolved_user_id", "user_id"),
                      "attempted_at")
    paid = (attempts.groupBy("user_id").agg(*payment_aggregates(with_high_risk=True)).join(cut, "user_id")
            .join(risky_countries_by_day(t.payment_attempts, days), "known_until", "left"))
    payments = finish_payment_features(paid, [F.arrays_overlap("_countries", "codes").cast("int").alias("high_risk_country")])
    parts = feature_parts(before(t.generations, "ingested_at"), before(t.subscriptions, "updated_at"), purchases,
                          t.payment_attempts, before(t.signup_quizzes, "submitted_at"), payments)
    return assemble_features(days, parts)


def month_scores(known: DataFrame, month, seed: int, work_folder: str) -> tuple[DataFrame, float] | None:
    """The month's users scored by a model of earlier users, and the churn rate of those; None if they lack a class."""
    rows = known.withColumnRenamed("churned", "label")
    train = rows.where(F.col("month") < F.lit(month))
    n, churned = train.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or churned in (0, n):
        return None
    trees = fit_forests(models.weighted_rows(train, (n - churned) / churned), FEATURES, [SETTING], seed, work_folder)
    scored = models.with_probability(rows.where(F.col("month") == F.lit(month)), Forest.of(trees.orderBy("tree").toArrow()),
                                     FEATURES, "score")
    return scored.select("user_id", "label", "score"), churned / n


def backtest_churn_model(known: DataFrame, folder: str, seed: int = config.SEED) -> DataFrame:
    """One row per month with labels: how a model of the earlier months does on that month's users.

    ``known``: ``user_id, churned, month`` and the features.  Users at or above the score at the expected
    number of churners are ``flagged``; ``caught`` are the churners among them.  Both, and the two areas, are
    null while the earlier labels lack a class.  The monthly scores are written below ``folder``."""
    spark = known.sparkSession
    months = known.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("churned").alias("churners")).orderBy("month")
    results, seen = [], 0
    for i, (month, n, churners) in enumerate(months.collect()):
        result = [month, seen, n, churners, None, None, None, None]
        seen += n
        found = month_scores(known, month, seed, f"{folder}/passes-{i}")
        if found:
            scored, rate = found
            scores = written(spark, f"{folder}/scores/month={month}", lambda: scored).withColumn("stage", F.lit(i))
            cut = kth_largest(scores, "score", expected_churn_position(n, rate), n)
            flagged = scores.where(F.col("score") >= cut)
            result[4:6] = flagged.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
            result[6] = metrics.roc_auc(scores).first()["auc"]
            result[7] = metrics.average_precision(scores).first()["average_precision"]
        results.append(tuple(result))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def backtest_churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest over an export folder; the features as known before each label are kept in its run folder."""
    t, run = tables(spark, folder), run_dir(spark, folder)
    known = written(spark, f"{run}/features_as_known", lambda: features_as_known(t, label_days(t.subscribers)))
    return backtest_churn_model(known, f"{run}/backtest-{uuid.uuid4().hex}")
