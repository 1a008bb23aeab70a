"""Signup quiz features and the per-user profile used for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import flag, strip_lower, team_size
from ..functions.grouping import first_per_key

ANSWER_COLUMNS = ["frustration", "first_feature", "flow_type", "experience", "usage_plan", "role",
                  "source", "team_size"]
QUIZ_FEATURES = [
    "quiz_high_cost", "quiz_hard_prompt", "quiz_inconsistent", "quiz_limited", "is_beginner",
    "is_expert", "is_invited", "is_personal", "usage_limited", "wants_video", "is_filmmaker_role",
    "from_youtube", "from_twitter", "from_instagram", "team_size_num",
]


def first_quiz_per_user(signup_quizzes: DataFrame) -> DataFrame:
    """Each user's first submission (earliest, null times last, then smallest
    response id), answers kept as they are, nulls included."""
    rows = signup_quizzes.where(F.col("user_id").isNotNull())
    order = [("submitted_at", True), ("response_id", True)]
    return first_per_key(rows, "user_id", order, ["response_id", "submitted_at", *ANSWER_COLUMNS])


def quiz_feature_columns() -> list:
    c = F.col
    return [
        flag(c("frustration").isin(config.FRUSTRATION_HIGH_COST)).alias("quiz_high_cost"),
        flag(c("frustration").isin(config.FRUSTRATION_HARD_PROMPT)).alias("quiz_hard_prompt"),
        flag(c("frustration").isin(config.FRUSTRATION_INCONSISTENT)).alias("quiz_inconsistent"),
        flag(c("frustration").isin(config.FRUSTRATION_LIMITED)).alias("quiz_limited"),
        flag(c("experience") == "beginner").alias("is_beginner"),
        flag(c("experience").isin("advanced", "expert")).alias("is_expert"),
        flag(c("flow_type") == "invited").alias("is_invited"),
        flag(c("flow_type") == "personal").alias("is_personal"),
        flag(c("usage_plan") == "limited").alias("usage_limited"),
        flag(c("first_feature").rlike(config.VIDEO_GOAL_PATTERN)).alias("wants_video"),
        flag(c("role").rlike(config.FILM_ROLE_PATTERN)).alias("is_filmmaker_role"),
        flag(c("source") == "youtube").alias("from_youtube"),
        flag(c("source") == "twitter").alias("from_twitter"),
        flag(c("source") == "instagram").alias("from_instagram"),
        team_size("team_size").alias("team_size_num"),
    ]


def profile_answer_columns() -> list:
    """Role and experience trimmed and lower-cased, and the raw goal."""
    return [strip_lower("role").alias("role"), strip_lower("experience").alias("experience"),
            F.coalesce(F.col("first_feature"), F.lit("")).alias("first_feature")]


def quiz_features_from(first_quiz: DataFrame) -> DataFrame:
    return first_quiz.select("user_id", *quiz_feature_columns())


def quiz_features(signup_quizzes: DataFrame) -> DataFrame:
    """Fifteen 0/1 or count features from each user's first quiz."""
    return quiz_features_from(first_quiz_per_user(signup_quizzes))


def profiles_for(users: DataFrame, first_quiz: DataFrame, models_used: DataFrame) -> DataFrame:
    """Role, experience, goal and models used for the given ``user_id`` rows."""
    quiz = first_quiz.select("user_id", "role", "experience", "first_feature")
    joined = users.join(quiz, "user_id", "left").join(models_used.select("user_id", "used_models"), "user_id", "left")
    return joined.select(
        "user_id",
        strip_lower("role").alias("role"),
        strip_lower("experience").alias("experience"),
        F.coalesce(F.col("first_feature"), F.lit("")).alias("first_feature"),
        F.coalesce(F.col("used_models"), F.array().cast("array<string>")).alias("used_models"),
    )


FIRST_QUIZ_SQL = """
SELECT user_id, response_id, submitted_at, frustration, first_feature, flow_type, experience,
  usage_plan, role, source, team_size
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at NULLS LAST, response_id) AS rn
      FROM signup_quizzes WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

QUIZ_FEATURES_SQL = f"""
SELECT user_id,
  CAST(coalesce(frustration IN ('high-cost', 'High cost of top models'), false) AS INTEGER) AS quiz_high_cost,
  CAST(coalesce(frustration IN ('hard-prompt', 'Hard to prompt', 'confusing', 'AI is confusing to me'), false) AS INTEGER) AS quiz_hard_prompt,
  CAST(coalesce(frustration IN ('inconsistent', 'Inconsistent results'), false) AS INTEGER) AS quiz_inconsistent,
  CAST(coalesce(frustration IN ('limited', 'Limited generations'), false) AS INTEGER) AS quiz_limited,
  CAST(coalesce(experience = 'beginner', false) AS INTEGER) AS is_beginner,
  CAST(coalesce(experience IN ('advanced', 'expert'), false) AS INTEGER) AS is_expert,
  CAST(coalesce(flow_type = 'invited', false) AS INTEGER) AS is_invited,
  CAST(coalesce(flow_type = 'personal', false) AS INTEGER) AS is_personal,
  CAST(coalesce(usage_plan = 'limited', false) AS INTEGER) AS usage_limited,
  CAST(coalesce(regexp_matches(first_feature, 'video|Video|cinema|Cinema|commercial|Commercial|viral|Viral'), false) AS INTEGER) AS wants_video,
  CAST(coalesce(regexp_matches(role, 'film|Film|cinema|Cinema|creator|Creator|director|Director'), false) AS INTEGER) AS is_filmmaker_role,
  CAST(coalesce(source = 'youtube', false) AS INTEGER) AS from_youtube,
  CAST(coalesce(source = 'twitter', false) AS INTEGER) AS from_twitter,
  CAST(coalesce(source = 'instagram', false) AS INTEGER) AS from_instagram,
  CAST(CASE team_size WHEN '1' THEN 1 WHEN 'small' THEN 3 WHEN 'growing' THEN 10 WHEN 'midsize' THEN 30
       WHEN 'enterprise' THEN 100 ELSE 1 END AS INTEGER) AS team_size_num
FROM ({FIRST_QUIZ_SQL})
"""

USER_PROFILES_SQL = f"""
WITH users AS (SELECT DISTINCT user_id FROM scoring_cohort WHERE user_id IS NOT NULL),
q AS ({FIRST_QUIZ_SQL}),
used AS (SELECT user_id, list_sort(list_distinct(list(generation_type) FILTER (WHERE generation_type IS NOT NULL))) AS used_models
         FROM generations WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id,
  coalesce(lower(regexp_replace(q.role, '^\\s+|\\s+$', '', 'g')), '') AS role,
  coalesce(lower(regexp_replace(q.experience, '^\\s+|\\s+$', '', 'g')), '') AS experience,
  coalesce(q.first_feature, '') AS first_feature,
  coalesce(used.used_models, []) AS used_models
FROM users u LEFT JOIN q USING (user_id) LEFT JOIN used USING (user_id)
"""
