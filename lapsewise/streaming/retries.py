"""The users whose payment is still failing, kept current while attempts arrive.

A user's failures are open until a later charge succeeds.  After each
micro-batch the open failures and each user's latest success are written as a
new snapshot, made from the one before and the batch.  A success drops the
failures before it for good, so a snapshot grows with the users and their open
failures, not with all attempts.  Attempts may arrive in any order.

A batch that is repeated after a stop starts from the same earlier snapshot,
so no row is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.payments import link_attempts
from ..operators.recovery import MICROS_PER_DAY, RETRY_DAYS
from ..sources.tables import read_table
from .features import _arriving_files, _stream_dirs, stream_source

# A row without failure_code holds its user's latest success; the one without a user, the latest attempt of all.
STATE_SCHEMA = "user_id long, transaction_id string, at long, failure_code string"


def linked_state(attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Attempts as state rows; those without a user count for the latest time only."""
    at = F.unix_micros("attempted_at").alias("at")
    owned = link_attempts(attempts, purchases).where("resolved_user_id is not null").select(
        F.col("resolved_user_id").alias("user_id"), "transaction_id", at, "failure_code")
    none = F.lit(None)
    latest = attempts.agg(F.max(F.unix_micros("attempted_at")).alias("at")).select(
        none.cast("long").alias("user_id"), none.cast("string").alias("transaction_id"), "at",
        none.cast("string").alias("failure_code"))
    return owned.union(latest)


def still_open(state: DataFrame) -> DataFrame:
    """Each distinct failure without a success at its time or later, and one row per user's latest success."""
    done = state.where("failure_code is null").groupBy("user_id").agg(F.max("at").alias("at"))
    failures = state.where("failure_code is not null").distinct()
    last = done.select("user_id", F.col("at").alias("_success"))
    unpaid = failures.join(last, "user_id", "left").where("_success is null or at > _success")
    return unpaid.select(*state.columns).unionByName(done, allowMissingColumns=True)


def retry_schedule(state: DataFrame) -> DataFrame:
    """One row per user with open failures, and the first retry day after the latest attempt of all."""
    now = state.where("user_id is null").agg(F.max("at")).scalar()
    users = state.where("user_id is not null and failure_code is not null").groupBy("user_id").agg(
        F.min("at").alias("_first"), F.count(F.lit(1)).alias("open_failures"),
        F.max(F.struct("at", "failure_code"))["failure_code"].alias("last_failure_code"))
    retries = [F.col("_first") + days * MICROS_PER_DAY for days in RETRY_DAYS]
    due = F.coalesce(*[F.when(retry > now, retry) for retry in retries])
    return users.select("user_id", F.timestamp_micros("_first").alias("first_failed_at"), "open_failures",
                        "last_failure_code", F.timestamp_micros(due).alias("next_retry_at"))


class Snapshots:
    """The states after each batch, as folders ``<batch>-<unique>`` below ``folder``.

    Readers take the latest complete one.  Those that this run wrote are removed once two newer ones exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.own = spark, folder, []
        self.root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def before(self, batch_id: float = float("inf")) -> DataFrame:
        """The state before a batch; without one, the latest."""
        names = [f.getPath().getName() for f in self.fs.listStatus(self.root)] if self.fs.exists(self.root) else []
        batches = {name: int(name.split("-")[0]) for name in names if self._path(name, "_SUCCESS")}
        earlier = [name for name, batch in batches.items() if batch < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.folder}/{max(earlier, key=batches.get)}")

    def write(self, state: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/{batch_id}-{uuid.uuid4().hex}"
        state.write.parquet(path)
        self.own.append(path)
        if len(self.own) > 2:
            self.fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.own.pop(0)), True)

    def _path(self, *parts: str) -> bool:
        return self.fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts])))


def run_payment_retry_stream(spark: SparkSession, folder: str, purchases: DataFrame, checkpoint: str, table: str,
                             file_glob: str = "payment_attempts*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Processes every payment-attempts file that has arrived, then returns the retry schedule."""
    snapshots = Snapshots(spark, table)

    def update(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(still_open(snapshots.before(batch_id).union(linked_state(batch, purchases))), batch_id)

    source = stream_source(spark, folder, file_glob, files_per_batch)
    (source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(availableNow=True)
     .start().awaitTermination())
    return retry_schedule(snapshots.before())


def payment_retry_schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's payment attempts, linked through its purchases, and returns the retry schedule."""
    checkpoint, table = _stream_dirs(spark, folder, "payment_retries", "payment_attempts")
    source, file_glob = _arriving_files(spark, folder, "payment_attempts")
    return run_payment_retry_stream(spark, source, read_table(spark, folder, "purchases"), checkpoint, table, file_glob)


PAYMENT_RETRY_SCHEDULE_SQL = """
WITH pairs AS (
  SELECT DISTINCT transaction_id, user_id FROM purchases WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL),
linked AS (
  SELECT DISTINCT coalesce(a.user_id, p.user_id) AS user_id, a.transaction_id, a.attempted_at, a.failure_code
  FROM payment_attempts a LEFT JOIN pairs p ON a.user_id IS NULL AND a.transaction_id = p.transaction_id),
successes AS (SELECT user_id, max(attempted_at) AS at FROM linked WHERE failure_code IS NULL GROUP BY user_id),
schedule AS (
  SELECT l.user_id, min(attempted_at) AS first_failed_at, count(*) AS open_failures,
    max({'at': attempted_at, 'code': failure_code}).code AS last_failure_code
  FROM linked l LEFT JOIN successes s ON l.user_id = s.user_id
  WHERE l.user_id IS NOT NULL AND failure_code IS NOT NULL AND (s.at IS NULL OR attempted_at > s.at)
  GROUP BY l.user_id)
SELECT user_id, first_failed_at, open_failures, last_failure_code,
  (SELECT min(first_failed_at + to_days(d)) FROM (VALUES (3), (7), (14)) AS days(d)
   WHERE first_failed_at + to_days(d) > (SELECT max(attempted_at) FROM payment_attempts)) AS next_retry_at
FROM schedule
"""
