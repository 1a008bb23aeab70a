"""Each table-level feature job against an independent DuckDB query."""

import pytest

from lapsewise.operators import generations as gen
from lapsewise.operators import labels as lab
from lapsewise.operators import payments as pay
from lapsewise.operators import purchases as pur
from lapsewise.operators import quizzes as quiz
from lapsewise.operators import subscriptions as sub
from lapsewise.operators.audit import AUDIT_EXPORTS_SQL
from lapsewise.operators.recovery import PAYMENT_RETRY_RECOVERY_SQL
from lapsewise.operators.retention_curves import COHORT_RETENTION_SQL
from lapsewise.plans import tables_jobs as jobs

from .compare import assert_same, duck

CASES = [
    (jobs.clean_generations_job, gen.CLEAN_GENERATIONS_SQL),
    (jobs.resolution_ranks_job, gen.RESOLUTION_RANKS_SQL),
    (jobs.generation_usage_job, gen.GENERATION_USAGE_SQL),
    (jobs.generation_rates_job, gen.GENERATION_RATES_SQL),
    (jobs.generation_trend_job, gen.GENERATION_TREND_SQL),
    (jobs.used_models_job, gen.USED_MODELS_SQL),
    (jobs.activation_delay_job, gen.ACTIVATION_DELAY_SQL),
    (jobs.transaction_flags_job, pay.TRANSACTION_FLAGS_SQL),
    (jobs.link_transactions_job, pay.LINK_TRANSACTIONS_SQL),
    (jobs.country_risk_job, pay.COUNTRY_RISK_SQL),
    (jobs.high_risk_users_job, pay.HIGH_RISK_USERS_SQL),
    (jobs.payment_features_job, pay.PAYMENT_FEATURES_SQL),
    (jobs.country_tiers_job, pay.COUNTRY_TIERS_SQL),
    (jobs.purchase_features_job, pur.PURCHASE_FEATURES_SQL),
    (jobs.subscription_features_job, sub.SUBSCRIPTION_FEATURES_SQL),
    (jobs.first_quiz_per_user_job, quiz.FIRST_QUIZ_SQL),
    (jobs.quiz_features_job, quiz.QUIZ_FEATURES_SQL),
    (jobs.churn_labels_job, lab.CHURN_LABELS_SQL),
    (jobs.stage_two_cohort_job, lab.STAGE_TWO_COHORT_SQL),
    (jobs.scoring_population_job, lab.SCORING_POPULATION_SQL),
    (jobs.class_distribution_job, lab.CLASS_DISTRIBUTION_SQL),
    (jobs.training_stats_job, lab.TRAINING_STATS_SQL),
    (jobs.active_population_job, lab.ACTIVE_POPULATION_SQL),
    (jobs.payment_retry_recovery_job, PAYMENT_RETRY_RECOVERY_SQL),
    (jobs.cohort_retention_job, COHORT_RETENTION_SQL),
    (jobs.audit_exports_job, AUDIT_EXPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder, sql))


from lapsewise.operators import features as feat
from lapsewise.operators.drift import feature_drift_sql

MORE = [
    (jobs.feature_table_job, feat.FEATURE_TABLE_SQL),
    (jobs.churn_rate_by_segment_job, lab.CHURN_RATE_BY_SEGMENT_SQL),
    (jobs.user_profiles_job, quiz.USER_PROFILES_SQL),
    (jobs.feature_drift_job, feature_drift_sql(feat.FEATURE_TABLE_SQL)),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assembled_tables_match_oracle(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder, sql))
