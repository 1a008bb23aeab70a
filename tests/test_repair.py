"""Repaired copies of the exports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.repair import KNOWN_VALUES, country_code, known_value, latest_generations, repair_exports

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_values_are_mended_but_for_case_and_blanks(spark):
    # The last text holds a Kelvin sign, which is no letter K.
    texts = [" invol_CHURN\n", "vol_churn", "vol churn", "", None, "us", " Na\t", "USA", "u\u212a"]
    rows = spark.createDataFrame([(t,) for t in texts], "x string")
    found = rows.select(known_value("x", ["vol_churn", "invol_churn"]), country_code("x")).collect()
    assert [r[0] for r in found] == ["invol_churn", *texts[1:]]
    assert [r[1] for r in found] == [*texts[:5], "US", "NA", "USA", "u\u212a"]


def test_latest_row_of_a_generation_stays(spark):
    late = START + dt.timedelta(hours=1)
    rows = [("a", 1, START, "completed"), ("a", 1, late, "queued"), ("a", 2, START, "queued"), ("b", None, START, "queued"),
            ("b", None, START, "failed"), ("c", 1, START, None), ("c", 1, START, "processing"), (None, 1, START, "failed"),
            (None, 1, late, "failed")]
    table = spark.createDataFrame(rows, "generation_id string, user_id long, ingested_at timestamp, status string")
    found = {(r[0], r[1], r[3]) for r in latest_generations(table).collect()}
    assert found == {("a", 1, "queued"), ("a", 2, "queued"), ("b", None, "failed"), ("c", 1, None), (None, 1, "failed")}
    assert latest_generations(table).count() == 6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairing_twice_changes_nothing(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    first = {r["table_name"]: r for r in repair_exports(spark, folder, str(tmp_path / "one")).collect()}
    assert set(first) == set(KNOWN_VALUES)
    for name, r in first.items():
        raw, copy = spark.read.parquet(f"{folder}/{name}.parquet"), spark.read.parquet(str(tmp_path / "one" / f"{name}.parquet"))
        assert copy.dtypes == raw.dtypes
        assert r["rows_in"] == raw.count() and r["rows_out"] == r["rows_in"] - r["repeated"] - r["superseded"]
        assert copy.count() == copy.distinct().count() == r["rows_out"]
    generations = spark.read.parquet(str(tmp_path / "one" / "generations.parquet")).where(F.col("generation_id").isNotNull())
    assert generations.groupBy("generation_id", "user_id").count().where("count > 1").count() == 0
    for r in repair_exports(spark, str(tmp_path / "one"), str(tmp_path / "two")).collect():
        assert (r["mended"], r["repeated"], r["superseded"]) == (0, 0, 0) and r["rows_out"] == first[r["table_name"]]["rows_out"]
