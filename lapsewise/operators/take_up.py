"""How often users take up recommended models: the last month replayed for three ways to choose them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quizzes import first_quiz_per_user, profiles_for
from .rules import with_recommendations

REPLAYED_MICROS = 30 * 86_400_000_000
OFFERS = 2


def known_and_tried(generations: DataFrame) -> DataFrame:
    """Per user, the sorted models ``known`` before the last 30 days and those ``tried`` first within them."""
    created = F.unix_micros("created_at")
    start = generations.agg(F.max(created) - REPLAYED_MICROS).scalar()
    model = F.col("generation_type")
    sets = generations.where("user_id is not null and created_at is not null and generation_type is not null").groupBy(
        "user_id").agg(F.sort_array(F.collect_set(F.when(created < start, model))).alias("known"),
                       F.collect_set(F.when(created >= start, model)).alias("_later"))
    return sets.select("user_id", "known", F.array_except("_later", "known").alias("tried"))


def best_first(score: str, model: str) -> Column:
    """An aggregate: the models by descending score, ties to the smaller id."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col(score)).alias("s"), F.col(model).alias("m"))))
    return F.transform(ranked, lambda pair: pair["m"])


def offers_by_use(known_sets: DataFrame, active: DataFrame) -> tuple[Column, DataFrame]:
    """Active models by how many users know them, and per set of known models (``known``) the active models
    by how many of the set's models their users know as well (``co_used``).

    ``known_sets``: ``known`` and its number of ``users``.  Users with the same set count as one row, so the
    pairs of models are formed per distinct set, whose length the number of models bounds."""
    single = known_sets.select("users", "known", F.explode("known").alias("model_id")).join(active, "model_id")
    popular = single.groupBy("model_id").agg(F.sum("users").alias("n")).agg(best_first("n", "model_id")).scalar()
    pairs = single.select("model_id", "users", F.explode("known").alias("other")).groupBy("model_id", "other").agg(
        F.sum("users").alias("n"))
    sums = known_sets.select("known", F.explode("known").alias("other")).join(pairs, "other").groupBy(
        "known", "model_id").agg(F.sum("n").alias("n"))
    return popular, sums.groupBy("known").agg(best_first("n", "model_id").alias("co_used"))


def recommendation_take_up(generations: DataFrame, signup_quizzes: DataFrame, intent_models: DataFrame,
                           model_catalog: DataFrame) -> DataFrame:
    """Per method, the users who tried a new model in the last 30 days, and how many of them one of the two
    models that the method would have offered.

    ``rules`` offers models by goal and role, ``popular`` those known to most users, ``co_use`` those whose
    users know the same models as the user.  Always three rows."""
    users = known_and_tried(generations)
    active = model_catalog.where("is_active").select("model_id").distinct()
    known_sets = users.where(F.size("known") > 0).groupBy("known").agg(F.count(F.lit(1)).alias("users"))
    popular, co_used = offers_by_use(known_sets, active)
    unused_last = F.coalesce(active.agg(F.array_sort(F.collect_list("model_id"))).scalar(), F.array().cast("array<string>"))

    tested = users.where((F.size("known") > 0) & (F.size("tried") > 0))
    profiles = profiles_for(tested.select("user_id"), first_quiz_per_user(signup_quizzes),
                            tested.select("user_id", F.col("known").alias("used_models")))
    ruled = with_recommendations(profiles, intent_models, OFFERS).select("user_id", F.col("recommended_models").alias("rules"))

    def offered(ranked: Column) -> Column:
        everything = F.concat(F.coalesce(ranked, F.array().cast("array<string>")), unused_last)
        return F.slice(F.array_except(everything, "known"), 1, OFFERS)

    offers = tested.join(ruled, "user_id").join(co_used, "known", "left").select(
        "tried", "rules", offered(popular).alias("popular"), offered(F.col("co_used")).alias("co_use"))
    methods = ["rules", "popular", "co_use"]
    totals = offers.agg(F.count(F.lit(1)).alias("users"),
                        *[F.count_if(F.arrays_overlap(m, "tried")).alias(m) for m in methods])
    rows = totals.select("users", F.inline(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("hits")) for m in methods])))
    return rows.select("method", "users", "hits", F.try_divide("hits", "users").alias("hit_rate"))
