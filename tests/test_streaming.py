"""Streams must give the batch result whatever the batch sizes and restarts."""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lapsewise.operators.generations import generation_rates, generation_usage
from lapsewise.operators.payments import PAYMENT_FEATURE_COLUMNS, payment_features
from lapsewise.streaming.features import (USAGE_STREAM_COLUMNS, generation_usage_stream_job,
                                          run_generation_usage_stream, run_payment_features_stream)


def same_rows(a, b, key="user_id"):
    ra = {r[key]: r for r in a.collect()}
    rb = {r[key]: r for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k, x in ra.items():
        for c in a.columns:
            u, v = x[c], rb[k][c]
            if isinstance(u, float) and v is not None:
                assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12), (k, c, u, v)
            else:
                assert u == v, (k, c, u, v)


def split_into(table_path, folder, name, parts):
    t = pq.read_table(table_path)
    n = t.num_rows
    bounds = [i * n // parts for i in range(parts + 1)]
    return [(f"{folder}/{name}-{i}.parquet", t.slice(bounds[i], bounds[i + 1] - bounds[i])) for i in range(parts)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_generation_usage_stream_survives_restart(spark, medium, files_per_batch):
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    pieces = split_into(f"{medium}/generations.parquet", inbox, "generations", 5)
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    run_generation_usage_stream(spark, inbox, f"{work}/ck", f"{work}/table", files_per_batch=files_per_batch)
    for path, piece in pieces[2:]:
        pq.write_table(piece, path)
    result = run_generation_usage_stream(spark, inbox, f"{work}/ck", f"{work}/table",
                                         files_per_batch=files_per_batch)
    again = run_generation_usage_stream(spark, inbox, f"{work}/ck", f"{work}/table")
    g = spark.read.parquet(f"{medium}/generations.parquet")
    expected = generation_usage(g).join(generation_rates(g), "user_id").select(*USAGE_STREAM_COLUMNS)
    same_rows(result, expected)
    same_rows(again, expected)


def test_payment_features_stream_matches_batch(spark, medium):
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    purchases = spark.read.parquet(f"{medium}/purchases.parquet")
    pieces = split_into(f"{medium}/payment_attempts.parquet", inbox, "payment_attempts", 4)
    for path, piece in pieces[:1]:
        pq.write_table(piece, path)
    run_payment_features_stream(spark, inbox, purchases, f"{work}/ck", f"{work}/table", files_per_batch=1)
    for path, piece in pieces[1:]:
        pq.write_table(piece, path)
    result = run_payment_features_stream(spark, inbox, purchases, f"{work}/ck", f"{work}/table", files_per_batch=2)
    attempts = spark.read.parquet(f"{medium}/payment_attempts.parquet")
    expected = payment_features(attempts, purchases).select(*PAYMENT_FEATURE_COLUMNS)
    same_rows(result, expected)


def test_stream_job_reads_a_table_of_part_files(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    spark.read.parquet(f"{small}/generations.parquet").repartition(3).write.parquet(f"{folder}/generations.parquet")
    same_rows(generation_usage_stream_job(spark, folder), generation_usage_stream_job(spark, small))


def test_a_replaced_file_stops_the_stream(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/generations.parquet")
    target = f"{tmp_path}/generations.parquet"
    rows.coalesce(1).write.parquet(target)
    first = generation_usage_stream_job(spark, str(tmp_path)).count()
    assert first == generation_usage_stream_job(spark, str(tmp_path)).count() > 0
    rows.limit(10).coalesce(1).write.mode("overwrite").parquet(target)
    with pytest.raises(ValueError):
        generation_usage_stream_job(spark, str(tmp_path))
