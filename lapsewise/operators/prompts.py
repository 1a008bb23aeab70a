"""Prompt phrases that reliably give finished generations, per signup goal."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quizzes import FIRST_QUIZ_SQL, first_quiz_per_user

Z_95 = 1.96


def phrases(prompt: Column) -> Column:
    """The distinct pieces of a prompt between commas, bars and line breaks, in lower case and with single spaces."""
    lower = F.translate(prompt, string.ascii_uppercase, string.ascii_lowercase)
    pieces = F.split(F.regexp_replace(lower, "[ \t]+", " "), "[,|\n\r]")
    return F.array_distinct(F.filter(F.transform(pieces, lambda piece: F.trim(piece)), lambda piece: piece != ""))


def lower_bound(hits: Column, n: Column) -> Column:
    """The lower end of the 95% Wilson interval of a share: few rows give a low score."""
    p, z2 = hits / n, Z_95 * Z_95
    score = (p + z2 / (2 * n) - Z_95 * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    return F.when(hits == 0, 0.0).otherwise(score)


def prompt_phrases_by_goal(generations: DataFrame, signup_quizzes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phrases per goal with the best lower bound of their completion rate; phrases of one user stay private.

    Rows are counted per user and phrase before goals are joined, so an account with very many generations
    adds one row a phrase.  Spark keeps the best ``k`` rows of each task before it sorts a goal's phrases."""
    used = generations.where("user_id is not null").select(
        "user_id", (F.col("status") == "completed").alias("done"), F.explode(phrases(F.col("prompt"))).alias("phrase"))
    per_user = used.groupBy("user_id", "phrase").agg(F.count(F.lit(1)).alias("n"), F.count_if("done").alias("done"))
    goals = first_quiz_per_user(signup_quizzes).where("first_feature is not null").select("user_id", "first_feature")
    counts = per_user.join(goals, "user_id").groupBy("first_feature", "phrase").agg(
        F.sum("n").alias("generations"), F.sum("done").alias("completed"), F.count(F.lit(1)).alias("users"))
    scored = counts.where("users > 1").withColumn("score", lower_bound(F.col("completed"), F.col("generations")))
    best_first = Window.partitionBy("first_feature").orderBy(F.desc("score"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "first_feature", "rank", "phrase", "generations", "completed", "users", "score")


PROMPT_PHRASES_SQL = f"""
WITH goals AS (SELECT user_id, first_feature FROM ({FIRST_QUIZ_SQL}) WHERE first_feature IS NOT NULL),
numbered AS (
  SELECT row_number() OVER () AS id, first_feature, g.user_id, status,
    regexp_replace(translate(prompt, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[ \\t]+', ' ', 'g') AS prompt
  FROM generations g JOIN goals USING (user_id)),
pieces AS (
  SELECT DISTINCT id, first_feature, user_id, status, trim(piece) AS phrase
  FROM (SELECT *, unnest(string_split_regex(prompt, '[,|\\n\\r]')) AS piece FROM numbered)),
counted AS (
  SELECT first_feature, phrase, count(*) AS generations, count(*) FILTER (WHERE status = 'completed') AS completed,
    count(DISTINCT user_id) AS users, completed / generations AS p
  FROM pieces WHERE phrase <> '' GROUP BY first_feature, phrase HAVING count(DISTINCT user_id) > 1),
scored AS (
  SELECT *, CASE WHEN completed = 0 THEN 0.0::DOUBLE ELSE (p + 3.8416::DOUBLE / (2 * generations)
    - 1.96::DOUBLE * sqrt(p * (1 - p) / generations + 3.8416::DOUBLE / (4 * generations * generations)))
    / (1 + 3.8416::DOUBLE / generations) END AS score
  FROM counted),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY first_feature ORDER BY score DESC, phrase) AS INTEGER) AS rank FROM scored)
SELECT first_feature, rank, phrase, generations, completed, users, score FROM ranked WHERE rank <= 10
"""
