"""Holdout quality: classification report, ROC AUC and average precision.

All three reduce scored rows to small tables first (a confusion count per
stage, or one row per distinct score), so they scale with the number of
distinct scores rather than with a global sort of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import cumulative_sums


def _ratio(num, den):
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages.

    ``scored`` holds ``stage, label, prediction`` with 0/1 label and prediction.
    """
    lab, pred = F.col("label"), F.col("prediction")
    counts = scored.groupBy("stage").agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    w0, w1 = _ratio(s0, n), _ratio(s1, n)

    def row(cls, p, r, f, s):
        return F.struct(F.lit(cls).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n),
    )
    return counts.select(F.col("stage").cast("int").alias("stage"), F.inline(rows))


def score_counts(scored: DataFrame) -> DataFrame:
    """Positives and negatives per (stage, distinct score), with running sums."""
    per_score = scored.groupBy("stage", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    return cumulative_sums(per_score, ["stage"], "score", ["pos", "neg"])


def roc_auc(scored: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting
    one half; null when a class is absent.  ``scored``: stage, label, score."""
    c = score_counts(scored)
    neg_below = F.col("cum_neg") - F.col("neg")
    agg = c.groupBy("stage").agg(
        F.sum(F.col("pos") * (neg_below + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_wins") / (F.col("_p").cast("double") * F.col("_n")))
    return agg.select(F.col("stage").cast("int").alias("stage"), auc.alias("auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Sum over distinct scores (high to low) of recall gain times precision;
    null when there are no positives.  ``scored``: stage, label, score."""
    c = score_counts(scored)
    totals = c.groupBy("stage").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    j = c.join(F.broadcast(totals), "stage")
    tp_at = F.col("_p") - F.col("cum_pos") + F.col("pos")
    all_at = (F.col("_p") + F.col("_n")) - (F.col("cum_pos") + F.col("cum_neg")) + F.col("pos") + F.col("neg")
    agg = j.groupBy("stage").agg(
        F.sum(F.col("pos") * tp_at / all_at).alias("_s"), F.max("_p").alias("_p"))
    ap = F.when(F.col("_p") == 0, F.lit(None).cast("double")).otherwise(F.col("_s") / F.col("_p"))
    return agg.select(F.col("stage").cast("int").alias("stage"), ap.alias("average_precision"))


GAINS_COLUMNS = ["stage", "bucket", "users", "positives", "positive_rate", "captured", "lift"]


def gains_table(scored: DataFrame, buckets: int = 10) -> DataFrame:
    """Cumulative gains by score bucket, highest scores first.

    A user's bucket is ``floor(buckets * above / total) + 1``, ``above``
    being the number of users with a strictly higher score, so tied scores
    share a bucket and a large tie can leave later buckets empty.  Per bucket:
    users, positives, their rate, ``captured`` (share of all positives in
    this and higher buckets) and ``lift`` (rate over the overall rate); the
    last two are null when a stage has no positives.

    The per-score running sums are distributed; only the per-stage totals
    (one row per stage) are broadcast, and the cumulative share is a window
    over the bucket table (at most ``buckets`` rows per stage).
    ``scored``: stage, label, score.
    """
    c = score_counts(scored)
    totals = c.groupBy("stage").agg(F.sum("pos").alias("_p"), (F.sum("pos") + F.sum("neg")).alias("_all"))
    j = c.join(F.broadcast(totals), "stage")
    above = F.col("_all") - F.col("cum_pos") - F.col("cum_neg")
    bucket = (F.floor(F.lit(buckets) * above / F.col("_all")) + 1).cast("int")
    per = j.groupBy("stage", bucket.alias("bucket")).agg(
        (F.sum("pos") + F.sum("neg")).alias("users"), F.sum("pos").alias("positives"),
        F.max("_p").alias("_p"), F.max("_all").alias("_all"))
    higher = Window.partitionBy("stage").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.col("positives") / F.col("users")
    has_pos = F.col("_p") > 0
    return per.select(
        F.col("stage").cast("int").alias("stage"), "bucket", "users", "positives", rate.alias("positive_rate"),
        F.when(has_pos, F.sum("positives").over(higher) / F.col("_p")).alias("captured"),
        F.when(has_pos, rate / (F.col("_p") / F.col("_all"))).alias("lift"))


def weighted_f1(scored: DataFrame) -> float:
    """Support-weighted F1 of one scored table (``label, prediction``)."""
    report = classification_report(scored.withColumn("stage", F.lit(1)))
    return report.where(F.col("class") == "weighted avg").first()["f1"]
