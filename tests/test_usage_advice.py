"""Prompt phrases by goal, and how often recommended models are taken up."""

import datetime as dt
import random

import pytest

from lapsewise.operators.prompts import PROMPT_PHRASES_SQL, phrases
from lapsewise.operators.take_up import recommendation_take_up
from lapsewise.config import FALLBACK_MODELS
from lapsewise.plans.tables_jobs import prompt_phrases_by_goal_job
from tests.compare import assert_same, duck

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
QUIZ_SCHEMA = ("response_id string, user_id long, submitted_at timestamp, frustration string, first_feature string, "
               "flow_type string, experience string, usage_plan string, role string, source string, team_size string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_match_reference(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(prompt_phrases_by_goal_job(spark, folder), duck(folder, PROMPT_PHRASES_SQL))


def test_phrases_of_one_prompt(spark):
    rows = spark.createDataFrame([(" Soft \t Light,soft light|ÄRA\r\n,, x",), ("",), (None,)], "prompt string")
    assert [r[0] for r in rows.select(phrases(rows.prompt)).collect()] == [["soft light", "Ära", "x"], [], None]


def take_up_by_hand(rows, lists, goals, active):
    last = max(at for _, at, _ in rows if at)
    start = last - 30 * DAY
    known, later = {}, {}
    for user, at, model in rows:
        if user is not None and at and model:
            (known if at < start else later).setdefault(user, set()).add(model)
    tested = [u for u in known if later.get(u, set()) - known[u]]
    hits = {"rules": 0, "popular": 0, "co_use": 0}
    for u in tested:
        free = [m for m in active if m not in known[u]]
        ruled = [m for m in [*lists.get(goals.get(u), []), *FALLBACK_MODELS] if m not in known[u]]
        offers = {
            "rules": list(dict.fromkeys(ruled))[:2],
            "popular": sorted(free, key=lambda m: (-sum(m in k for k in known.values()), m))[:2],
            "co_use": sorted(free, key=lambda m: (-sum(len(k & known[u]) for k in known.values() if m in k), m))[:2]}
        for method, offered in offers.items():
            hits[method] += bool(set(offered) & later[u])
    return {method: (len(tested), n) for method, n in hits.items()}


@pytest.mark.parametrize("n_users", [60, 0])
def test_take_up_equals_comparing_all_users(spark, n_users):
    draw = random.Random(11)
    models = [*FALLBACK_MODELS[:3], "m1", "m2", "m3", "m4", "retired", "unlisted", None]
    rows = [(draw.choice([*range(n_users), None]), START + draw.randrange(60) * DAY, models[min(draw.randrange(10), draw.randrange(10))])
            for _ in range(500 if n_users else 5)]
    rows += [(1 if n_users else None, None, "m1"), (None, START + 61 * DAY, "m2")]
    active = [*FALLBACK_MODELS[:3], "m1", "m2", "m3", "m4", "never used"]
    goals = {u: "clips" for u in range(0, n_users, 2)}
    quizzes = [(f"r{u}", u, START, None, goal, None, None, None, None, None, None) for u, goal in goals.items()]
    result = recommendation_take_up(
        spark.createDataFrame(rows * 2, "user_id long, created_at timestamp, generation_type string"),
        spark.createDataFrame(quizzes, QUIZ_SCHEMA),
        spark.createDataFrame([("first_feature", "clips", "Clips", 1, "m4"), ("first_feature", "clips", "Clips", 2, "m3")],
                              "answer_field string, answer_value string, answer_label string, priority int, model_id string"),
        spark.createDataFrame([*[(m, True) for m in active], ("retired", False)], "model_id string, is_active boolean"))
    found = {r["method"]: (r["users"], r["hits"]) for r in result.collect()}
    assert found == take_up_by_hand(rows, {"clips": ["m4", "m3"]}, goals, active)
    assert n_users == 0 or found["rules"][0] > 10
    assert n_users or [r["hit_rate"] for r in result.collect()] == [None] * 3
