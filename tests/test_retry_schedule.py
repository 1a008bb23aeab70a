"""The retry schedule must not depend on batches, restarts or the order of arrival."""

import os

import pyarrow.parquet as pq
import pytest

from lapsewise.streaming.retries import PAYMENT_RETRY_SCHEDULE_SQL, run_payment_retry_stream
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale,backwards", [("sf0.01", False), ("sf0.01", True), ("odd", False)])
def test_schedule_survives_restarts_in_any_order(spark, data_root, tmp_path, scale, backwards):
    folder, inbox = f"{data_root}/{scale}", tmp_path / "inbox"
    os.makedirs(inbox)
    attempts = pq.read_table(f"{folder}/payment_attempts.parquet")
    size = attempts.num_rows // 5 + 1
    pieces = [attempts.slice(i * size, size) for i in range(5)]
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")

    def run():
        return run_payment_retry_stream(spark, str(inbox), purchases, str(tmp_path / "checkpoint"), str(tmp_path / "table"),
                                        files_per_batch=1)

    for i, piece in enumerate(reversed(pieces) if backwards else pieces):
        pq.write_table(piece, inbox / f"payment_attempts-{i}.parquet")
        if i == 1:
            run()
    wanted = duck(folder, PAYMENT_RETRY_SCHEDULE_SQL)
    assert wanted.records
    assert_same(run(), wanted)
    assert_same(run(), wanted)
    # The second run wrote three snapshots and removed the oldest; the first run's two stay.
    assert len(os.listdir(tmp_path / "table")) == 4
