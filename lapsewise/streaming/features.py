"""Per-user generation and payment features kept current over append-only
streams.

Both jobs are Structured Streaming aggregations keyed by user.  The state
store (under the checkpoint folder) holds each user's running aggregates,
so batch boundaries and restarts do not change the result: the checkpoint
records which files were consumed and the state they produced, and a
restarted query resumes from there without losing or re-counting rows.

After each micro-batch the users whose aggregates changed are upserted into
the published table: the batch writes its changed rows as partition
``batch_id=<n>`` (overwriting that partition if the batch is replayed), and
readers take each user's row from the latest batch that touched it.
Nothing is dropped for lateness; there is no watermark, because every
row counts regardless of its event time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import resolution_rank, safe_ratio, zero_if_missing
from ..functions.grouping import first_per_key
from ..operators import payments as pay
from ..plans.training import folder_state, path_exists
from ..session import folder_key, work_dir
from ..sources.tables import is_folder, read_table, table_path

USAGE_STREAM_COLUMNS = [
    "user_id", "gen_count", "completed_count", "failed_count", "nsfw_count", "avg_credit_cost", "total_credits",
    "unique_models", "avg_resolution", "max_resolution", "avg_duration", "max_duration", "completion_rate",
    "nsfw_rate", "fail_rate_gen", "frustration_score",
]


def stream_source(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int | None = None,
                  schema=None) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob``, read as an
    append-only stream in arrival (file) order."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def usage_aggregation(generations: DataFrame) -> DataFrame:
    """Running per-user usage and rates (works on a stream or a table)."""
    g = generations.where(F.col("user_id").isNotNull()).select(
        "user_id", "generation_id", "status", "generation_type",
        zero_if_missing("credit_cost").alias("credit_cost"), zero_if_missing("duration").alias("duration"),
        resolution_rank("resolution").alias("resolution_rank"))
    status = F.col("status")
    agg = g.groupBy("user_id").agg(
        F.count("generation_id").alias("gen_count"),
        F.count_if(status == "completed").alias("completed_count"),
        F.count_if(status == "failed").alias("failed_count"),
        F.count_if(status == "nsfw").alias("nsfw_count"),
        F.avg("credit_cost").alias("avg_credit_cost"),
        F.sum("credit_cost").alias("total_credits"),
        F.collect_set("generation_type").alias("_models"),
        F.avg("resolution_rank").alias("avg_resolution"),
        F.max("resolution_rank").alias("max_resolution"),
        F.avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"),
    )
    d = F.col("gen_count")
    return agg.select(
        "user_id", "gen_count", "completed_count", "failed_count", "nsfw_count", "avg_credit_cost",
        "total_credits", F.size("_models").cast("long").alias("unique_models"), "avg_resolution",
        "max_resolution", "avg_duration", "max_duration",
        safe_ratio("completed_count", d).alias("completion_rate"),
        safe_ratio("nsfw_count", d).alias("nsfw_rate"),
        safe_ratio("failed_count", d).alias("fail_rate_gen"),
        ((F.lit(1.5) * F.col("nsfw_count") + F.col("failed_count")) / F.greatest(d.cast("double"), F.lit(1.0)))
        .alias("frustration_score"),
    )


def payment_aggregation(attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Running per-user payment features; ``attempts`` may be a stream,
    ``purchases`` is a table read whole."""
    rows = pay.flagged_links(attempts, purchases)
    agg = rows.groupBy(F.col("resolved_user_id").alias("user_id")).agg(*pay.payment_aggregates())
    return pay.finish_payment_features(agg)


def upsert_into(table: str):
    """foreachBatch writer that upserts a batch of changed users."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))
    return write


def start_upserting(aggregated: DataFrame, checkpoint: str, table: str, name: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_into(table)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published(spark: SparkSession, table: str, columns: list) -> DataFrame:
    """Current per-user rows: each user's row from the latest batch."""
    log = spark.read.parquet(table)
    return first_per_key(log, "user_id", [("batch_id", False)], [c for c in columns if c != "user_id"],
                         largest=True).select(*columns)


def run_generation_usage_stream(spark: SparkSession, folder: str, checkpoint: str, table: str,
                                file_glob: str = "generations*.parquet",
                                files_per_batch: int | None = None) -> DataFrame:
    """Processes every generations file that has arrived, then returns the
    published per-user usage table."""
    source = stream_source(spark, folder, file_glob, files_per_batch)
    query = start_upserting(usage_aggregation(source), checkpoint, table)
    query.awaitTermination()
    return published(spark, table, USAGE_STREAM_COLUMNS)


def run_payment_features_stream(spark: SparkSession, folder: str, purchases: DataFrame, checkpoint: str,
                                table: str, file_glob: str = "payment_attempts*.parquet",
                                files_per_batch: int | None = None) -> DataFrame:
    """Processes every payment-attempts file that has arrived, then returns
    the published per-user payment features."""
    source = stream_source(spark, folder, file_glob, files_per_batch)
    query = start_upserting(payment_aggregation(source, purchases), checkpoint, table)
    query.awaitTermination()
    return published(spark, table, pay.PAYMENT_FEATURE_COLUMNS)


def _stream_dirs(spark: SparkSession, folder: str, name: str, source: str) -> tuple[str, str]:
    """The checkpoint and the published table of a folder's stream.

    Rows that were read already are part of the state for good, so the job stops if a file that an earlier run
    has read is gone or has another size."""
    key = hashlib.sha1(folder_key(folder).encode()).hexdigest()[:16]
    base = work_dir(spark, "streams", key, name)
    files, seen = {state.rsplit(":", 1)[0] for state in folder_state(spark, table_path(folder, source))}, f"{base}/files"
    if path_exists(spark, seen):
        changed = {row["value"] for row in spark.read.text(seen).collect()} - files
        if changed:
            raise ValueError(f"files changed after the stream had read them: {', '.join(sorted(changed))}")
    spark.createDataFrame([(f,) for f in sorted(files)], "value string").coalesce(1).write.mode("overwrite").text(seen)
    return f"{base}/checkpoint", f"{base}/table"


def _arriving_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The folder and the file pattern of a table that is one file or a folder of part files."""
    path = table_path(folder, name)
    if is_folder(spark, path):
        return path, "*.parquet"
    return folder, f"{name}.parquet"


def generation_usage_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's generations table into the published per-user
    usage table (resuming from its checkpoint) and returns that table."""
    checkpoint, table = _stream_dirs(spark, folder, "generation_usage", "generations")
    source, file_glob = _arriving_files(spark, folder, "generations")
    return run_generation_usage_stream(spark, source, checkpoint, table, file_glob)


def payment_features_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's payment attempts, linked through its purchases,
    into the published per-user payment table and returns that table."""
    checkpoint, table = _stream_dirs(spark, folder, "payment_features", "payment_attempts")
    purchases = read_table(spark, folder, "purchases")
    source, file_glob = _arriving_files(spark, folder, "payment_attempts")
    return run_payment_features_stream(spark, source, purchases, checkpoint, table, file_glob)
