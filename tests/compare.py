"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["subscribers", "scoring_cohort", "generations", "subscriptions", "signup_quizzes", "purchases",
          "payment_attempts", "model_catalog", "intent_models"]


class Result:
    def __init__(self, columns, records):
        self.columns = columns
        self.records = records


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    out = []
    for x in r:
        if isinstance(x, float):
            x = round(x, 6)
        out.append((x is None, type(x).__name__ if not isinstance(x, (int, float)) else "num",
                    x if x is not None else 0))
    return tuple(out)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, expected: Result, rel=1e-9, ordered=False):
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a = spark_rows(spark_df)
    b = [tuple(_norm(x) for x in r) for r in expected.records]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for name, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (name, ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (name, ra, rb)
            else:
                assert x == y, (name, ra, rb)
