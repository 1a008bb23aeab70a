"""Payment recovery, retention curves and the export audit on small made-up tables."""

import datetime as dt
import json
import random

import pytest

from lapsewise.operators.audit import audit_exports
from lapsewise.operators.recovery import payment_retry_recovery
from lapsewise.operators.retention_curves import cohort_retention

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def test_recovery_equals_comparing_all_attempts(spark):
    draw = random.Random(4)
    attempts = [(f"t{i % 40}", draw.choice([1, 2, 3, None]), START + draw.randrange(60 * 24 * 4) * DAY / 96,
                 draw.choice([None, "declined", "expired"])) for i in range(400)]
    attempts += [("same", 9, START, "declined"), ("same", 9, START, None), ("on time", 9, START + 3 * DAY, None),
                 ("last", 8, START + 80 * DAY, None)]
    attempts += attempts[:50]
    purchases = [("t1", 1), ("t1", 1), ("t2", 7), (None, 1), ("t3", None)]
    owners = {}
    for t, u in purchases:
        if t and u:
            owners.setdefault(t, set()).add(u)
    linked = {(u, t, at, code) for t, user, at, code in attempts for u in ([user] if user else owners.get(t, []))}
    wanted = {}
    for user, _, at, code in linked:
        if code and at <= START + 66 * DAY:
            waits = [b - at for u, _, b, c in linked if u == user and c is None and b > at]
            row = wanted.setdefault(code, [0, 0, 0, 0])
            for i, days in enumerate((10_000, 3, 7, 14)):
                row[i] += i == 0 or any(w <= days * DAY for w in waits)
    table = spark.createDataFrame([(*a, None, None) for a in attempts],
                                  "transaction_id string, user_id long, attempted_at timestamp, failure_code string, "
                                  "amount_in_usd double, billing_address_country string")
    found = payment_retry_recovery(table, spark.createDataFrame(purchases, "transaction_id string, user_id long"))
    assert {r["failure_code"]: [r["failures"], r["recovered_3d"], r["recovered_7d"], r["recovered_14d"]]
            for r in found.collect()} == wanted


def test_retention_counts_only_ended_periods(spark):
    subscriptions = [(u, START + hours * DAY / 24, "Pro", "US", START) for u, hours in ((1, 0), (2, 5), (3, 0), (4, 0))]
    subscriptions += [(5, START + 40 * DAY, "Pro", "US", START), (6, None, "Pro", "US", START)]
    rows = [(1, START), (1, START + 30 * DAY), (2, START + 30 * DAY), (3, START + 89 * DAY), (1, START - DAY), (None, START),
            (1, None), (6, START), (5, START + 95 * DAY), (4, START + 90 * DAY)]
    generations = [(u, at, START + 90 * DAY) for u, at in rows] * 2
    found = cohort_retention(
        spark.createDataFrame(subscriptions, "user_id long, subscription_start_date timestamp, subscription_plan string, "
                                             "country_code string, updated_at timestamp"),
        spark.createDataFrame(generations, "user_id long, created_at timestamp, ingested_at timestamp"))
    # User 2 started five hours later, so their third period is still open; their one row lies in period 0.
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (0, 4, 2, 0.5), (1, 4, 1, 0.25), (2, 3, 1, pytest.approx(1 / 3))]


def test_audit_stores_every_affected_row(spark, data_root, tmp_path):
    found = audit_exports(spark, f"{data_root}/odd", str(tmp_path / "findings")).collect()
    assert len(found) == 11
    stored = spark.read.parquet(str(tmp_path / "findings")).collect()
    for r in found:
        rows = [json.loads(s["row"]) for s in stored if (s["table_name"], s["problem"]) == (r["table_name"], r["problem"])]
        assert len(rows) == r["affected"] <= r["total"]
        if r["problem"] == "no_user":
            assert all(row["user_id"] is None for row in rows)


def test_rows_that_differ_only_in_where_a_null_is_are_not_equal(spark, tmp_path):
    from lapsewise.operators.audit import repeated_rows
    rows = [("a", None, float("nan")), (None, "a", float("nan")), ("a", None, float("nan")), ("a", "a", 0.0)]
    spark.createDataFrame(rows, "x string, y string, z double").write.parquet(str(tmp_path / "t"))
    found = repeated_rows(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert [(r["x"], r["y"]) for r in found] == [("a", None)]
