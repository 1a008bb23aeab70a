"""Model jobs: split, tune, train and evaluate both stages, score the cohort
and explain the scores.

Each export folder gets a run folder below the session's checkpoint folder.
The feature table, the trial table, both models (with their feature order
and the stage-1 holdout threshold) and the holdout scores are written
there once; later jobs on the same folder read them back instead of
retraining, and a written table also cuts the lineage of what follows.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import asdict

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import labels as lab
from ..operators import metrics, sampling, thresholds
from ..operators.calibration import calibrated, fit_calibration
from ..operators.explain_summary import feature_importance
from ..operators.reasons import reason_coverage, top_reasons
from ..operators.features import assemble_features, feature_parts, population
from ..session import checkpoint_dir, folder_key, work_dir
from ..sources.tables import TABLE_COLUMNS, table_path
from . import models
from .boosting import Forest, TreeParams, fit_forests
from .explain import explain
from .tables_jobs import tables

FEATURES = config.FEATURES


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# Part of every run folder's name; raised whenever the persisted tables change
# shape, so a run written by an older layout is never read back.
RUN_LAYOUT = 4


def folder_state(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of a file, or of every file in a folder; empty if there is none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found, path = [], jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(conf)
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(found)


def input_state(spark: SparkSession, folder: str) -> list[str]:
    """The state of every file of the input tables."""
    return [f"{table}/{state}" for table in sorted(TABLE_COLUMNS) for state in folder_state(spark, table_path(folder, table))]


def run_dir(spark: SparkSession, folder: str, n_trials: int = 100, seed: int = config.SEED) -> str:
    """The run folder of these inputs: changed files start a new run."""
    parts = [folder_key(folder), str(n_trials), str(seed), str(RUN_LAYOUT), *input_state(spark, folder)]
    return work_dir(spark, "runs", hashlib.sha1("|".join(parts).encode()).hexdigest()[:16])


def publish(spark: SparkSession, path: str, build) -> None:
    """Let ``build(aside)`` write a new folder, then rename it to ``path``.

    Sessions that share a run never see half a folder.  The first to finish
    wins; the others drop what they wrote."""
    aside = f"{path}-{uuid.uuid4().hex}"
    build(aside)
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (aside, path))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        fs.delete(source, True)


def written(spark: SparkSession, path: str, build) -> DataFrame:
    """Reads the table at ``path``, writing it from ``build()`` first if absent."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        publish(spark, path, lambda aside: build().write.parquet(aside))
    return spark.read.parquet(path)


def feature_table_of(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The persisted feature table of labelled and cohort users."""
    def build():
        t = tables(spark, folder)
        parts = feature_parts(t.generations, t.subscriptions, t.purchases, t.payment_attempts, t.signup_quizzes)
        return assemble_features(population(t.subscribers, t.scoring_cohort), parts, with_profile=True)
    return written(spark, f"{run}/features", build)


def stage_split(labels: DataFrame, seed: int = config.SEED) -> DataFrame:
    """Both stages' train/holdout split: stage 1 on all labels (churned),
    stage 2 on churned users (is_invol).  The labels are kept first, as finding the cuts reads them many times."""
    checkpoint_dir(labels.sparkSession)
    labels = labels.select("user_id", "churned", "is_invol").checkpoint()
    one = sampling.stratified_split(labels.select("user_id", F.col("churned").alias("label")), "label", seed)
    two = sampling.stratified_split(labels.where(F.col("churned") == 1)
                                    .select("user_id", F.col("is_invol").alias("label")), "label", seed)
    return (one.select(F.lit(1).alias("stage"), "user_id", "label", "is_holdout")
            .unionByName(two.select(F.lit(2).alias("stage"), "user_id", "label", "is_holdout")))


def split_of(spark: SparkSession, folder: str, run: str, seed: int = config.SEED) -> DataFrame:
    return written(spark, f"{run}/split", lambda: stage_split(lab.churn_labels(tables(spark, folder).subscribers),
                                                               seed))


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    labels = lab.churn_labels(tables(spark, folder).subscribers)
    return stage_split(labels).select(F.col("stage").cast("int").alias("stage"), "user_id",
                                      F.col("label").cast("int").alias("label"), "is_holdout")


class StageData:
    """Training and holdout rows of one stage, with its positive weight."""

    def __init__(self, spark: SparkSession, folder: str, run: str, stage: int):
        split = split_of(spark, folder, run).where(F.col("stage") == stage)
        features = feature_table_of(spark, folder, run)
        rows = split.join(features.select("user_id", *FEATURES), "user_id")
        weights = sampling.class_weights(split).first()
        if not weights or not weights["negatives"] or not weights["positives"]:
            raise ValueError(f"stage {stage} training part has a single class; the model cannot be trained")
        self.positive_weight = float(weights["positive_weight"])
        self.train = models.weighted_rows(rows.where(~F.col("is_holdout")), self.positive_weight)
        self.holdout = rows.where(F.col("is_holdout"))

    def holdout_scores(self, forest: Forest, column: str) -> DataFrame:
        scored = models.with_probability(self.holdout, forest, FEATURES, column)
        return scored.select("user_id", F.col("label").cast("int").alias("label"), column)


class Run:
    """One training run over an export folder: search size, seed and the
    folder that holds its persisted tables and models."""

    def __init__(self, spark: SparkSession, folder: str, n_trials: int = 100, seed: int = config.SEED):
        self.spark, self.folder, self.n_trials, self.seed = spark, folder, n_trials, seed
        self.path = run_dir(spark, folder, n_trials, seed)

    def features(self) -> DataFrame:
        return feature_table_of(self.spark, self.folder, self.path)

    def fitted(self, data: StageData, settings: list[TreeParams]) -> DataFrame:
        return fit_forests(data.train, FEATURES, settings, self.seed, f"{self.path}/passes-{uuid.uuid4().hex}")

    def search_forests(self) -> DataFrame:
        """The trees of every trial; an interrupted search that has grown them goes on from here."""
        draws = models.search_space_draws(self.n_trials, self.seed)
        return written(self.spark, f"{self.path}/forests", lambda: self.fitted(
            StageData(self.spark, self.folder, self.path, 1), draws))

    def trials(self) -> DataFrame:
        """The search's trials table."""
        def build():
            draws = models.search_space_draws(self.n_trials, self.seed)
            holdout = StageData(self.spark, self.folder, self.path, 1).holdout
            return models.trials_frame(self.spark, models.search_results(holdout, self.search_forests(), draws,
                                                                         FEATURES))
        return written(self.spark, f"{self.path}/trials", build)

    def churn_model(self):
        """(model, info, holdout scores, path) of stage 1: the best trial's trees."""
        spark, path = self.spark, f"{self.path}/stage1"
        if not path_exists(spark, f"{path}/holdout/_SUCCESS"):
            best = self.trials().where("is_best").first()["trial"]
            trees = self.search_forests().where(F.col("trial") == best)
            params = models.search_space_draws(self.n_trials, self.seed)[best - 1]
            data = StageData(spark, self.folder, self.path, 1)
            scores = data.holdout_scores(Forest.of(trees.orderBy("tree").toArrow()), "churn_prob")
            labels = lab.churn_labels(tables(spark, self.folder).subscribers)
            rate = labels.agg(F.avg("churned")).first()[0]

            def build(aside: str) -> None:
                scores.write.parquet(f"{aside}/holdout")
                cut, _ = thresholds.holdout_threshold_value(spark.read.parquet(f"{aside}/holdout"), rate, "churn_prob")
                models.save_model(trees, aside, FEATURES, {
                    "holdout_threshold": cut, "train_churn_rate": rate, "positive_weight": data.positive_weight,
                    "params": asdict(params)})
            publish(spark, path, build)
        model, info = models.load_model(spark, path, FEATURES)
        return model, info, spark.read.parquet(f"{path}/holdout"), path

    def type_model(self):
        """(model, info, holdout scores, path) of stage 2, trained once."""
        spark, path = self.spark, f"{self.path}/stage2"
        if not path_exists(spark, f"{path}/holdout/_SUCCESS"):
            data = StageData(spark, self.folder, self.path, 2)

            def build(aside: str) -> None:
                models.save_model(self.fitted(data, [models.TYPE_MODEL]), aside, FEATURES,
                                  {"positive_weight": data.positive_weight})
                model, _ = models.load_model(spark, aside)
                data.holdout_scores(model, "invol_prob").write.parquet(f"{aside}/holdout")
            publish(spark, path, build)
        model, info = models.load_model(spark, path, FEATURES)
        return model, info, spark.read.parquet(f"{path}/holdout"), path

    def evaluation(self) -> DataFrame:
        """stage, label, score, prediction over both holdouts."""
        _, info1, h1, _ = self.churn_model()
        _, _, h2, _ = self.type_model()
        one = h1.select(F.lit(1).alias("stage"), "label", F.col("churn_prob").alias("score"),
                        (F.col("churn_prob") >= F.lit(info1["holdout_threshold"])).cast("int").alias("prediction"))
        two = h2.select(F.lit(2).alias("stage"), "label", F.col("invol_prob").alias("score"),
                        (F.col("invol_prob") > 0.5).cast("int").alias("prediction"))
        return one.unionByName(two)

    def metrics(self) -> DataFrame:
        """Holdout metrics of both stages as (stage, metric, value) rows."""
        _, info1, _, _ = self.churn_model()
        scored = self.evaluation()
        report = metrics.classification_report(scored).collect()
        auc = {r["stage"]: r["auc"] for r in metrics.roc_auc(scored).collect()}
        ap = {r["stage"]: r["average_precision"] for r in metrics.average_precision(scored).collect()}
        rows = []
        for r in report:
            s, c = r["stage"], r["class"]
            if c in ("0", "1"):
                for m in ("precision", "recall", "f1"):
                    rows.append((s, f"{m}_{c}", r[m]))
                rows.append((s, f"support_{c}", float(r["support"])))
            elif c == "accuracy":
                rows.append((s, "accuracy", r["f1"]))
            elif c == "macro avg":
                rows.append((s, "macro_f1", r["f1"]))
            else:
                rows.append((s, "weighted_f1", r["f1"]))
        for s in (1, 2):
            rows.append((s, "roc_auc", auc.get(s)))
            rows.append((s, "average_precision", ap.get(s)))
        rows.append((1, "threshold", float(info1["holdout_threshold"])))
        best = self.trials().where("is_best").first()["holdout_weighted_f1"]
        rows.append((1, "best_trial_weighted_f1", float(best)))
        return self.spark.createDataFrame(rows, "stage int, metric string, value double")

    def cohort_features(self) -> DataFrame:
        t = tables(self.spark, self.folder)
        cohort = lab.scoring_population(t.scoring_cohort).select("user_id")
        return cohort.join(self.features(), "user_id", "left").select(
            "user_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES],
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "experience", "first_feature")],
            F.coalesce(F.col("used_models"), F.array().cast("array<string>")).alias("used_models"))

    def with_churn_types(self, scored: DataFrame, threshold: float) -> DataFrame:
        """``user_id, churn_prob, invol_prob, churn_type`` of rows with features and churn_prob.  Only
        users at or above the cut are scored by the stage-2 model."""
        m2, _, _, _ = self.type_model()
        at_risk = scored.where(F.col("churn_prob") >= F.lit(threshold))
        rest = scored.where(F.col("churn_prob") < F.lit(threshold)).withColumn("invol_prob", F.lit(None).cast("double"))
        typed = models.with_probability(at_risk, m2, FEATURES, "invol_prob")
        both = typed.unionByName(rest).select("user_id", "churn_prob", "invol_prob")
        return thresholds.assign_churn_type(both, threshold)

    def scored_cohort(self) -> tuple[DataFrame, dict]:
        """Cohort users with churn_prob, invol_prob (at or above the cut only)
        and churn_type, and the threshold figures."""
        spark = self.spark
        m1, info1, _, _ = self.churn_model()

        def stage_one():
            return models.with_probability(self.cohort_features(), m1, FEATURES, "churn_prob")
        scored = written(spark, f"{self.path}/cohort_scores", stage_one)
        cut = thresholds.decision_threshold_values(scored.select(F.col("churn_prob").alias("score")),
                                                   info1["train_churn_rate"], info1["holdout_threshold"])
        assigned = self.with_churn_types(scored, cut["threshold"])
        return written(spark, f"{self.path}/scored_cohort", lambda: assigned), cut

    def calibrated_cohort(self) -> DataFrame:
        """Cohort users with ``churn_prob`` and ``calibrated_prob``, the share of churners among holdout
        users with such scores.  The calibration is kept with the model."""
        spark, path = self.spark, f"{self.path}/calibration"
        if not path_exists(spark, path):
            fitted = fit_calibration(self.churn_model()[2], "churn_prob")
            publish(spark, path, fitted.write().save)
        scores = self.scored_cohort()[0].select("user_id", "churn_prob")
        return calibrated(scores, IsotonicRegressionModel.load(path))

    def explain_cohort(self) -> DataFrame:
        return explain(self.cohort_features(), FEATURES, self.churn_model()[0])

    def explain_holdout(self) -> DataFrame:
        model, _, holdout, _ = self.churn_model()
        return explain(holdout.select("user_id").join(self.features(), "user_id"), FEATURES, model)


def tune_churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).trials().orderBy("trial")


def train_churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).churn_model()[2]


def train_type_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).type_model()[2]


def train_and_evaluate_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).metrics()


def score_cohort_with_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).scored_cohort()[0]


def calibrated_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).calibrated_cohort()


def explain_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).explain_cohort()


def gains_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative gains of the stage-1 model by holdout score decile: how
    many churners a campaign reaches by contacting the highest-scored users first."""
    _, _, holdout, _ = Run(spark, folder).churn_model()
    return metrics.gains_table(holdout.select(F.lit(1).alias("stage"), "label", F.col("churn_prob").alias("score")))


def reason_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per churn type, how often each feature is an at-risk cohort user's
    first, second or third reason under the trained model."""
    run = Run(spark, folder)
    scored, _ = run.scored_cohort()
    return reason_coverage(scored, top_reasons(run.explain_cohort()))


def model_feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mean absolute attribution of the stage-1 model
    over its holdout users: the data behind a summary plot."""
    return feature_importance(Run(spark, folder).explain_holdout())
