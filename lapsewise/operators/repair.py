"""Corrected copies of the exports: known values spelt right, every row and generation once."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import col_
from ..sources.tables import table_path
from .audit import fingerprint

# The values that features look for, per table and column.
KNOWN_VALUES = {
    "subscribers": {"churn_status": config.CHURN_TYPES},
    "scoring_cohort": {},
    "generations": {"status": ["completed", "failed", "nsfw"], "resolution": list(config.RESOLUTION_RANK)},
    "subscriptions": {"subscription_plan": list(config.PLAN_TIER)},
    "purchases": {"purchase_type": ["Subscription Create", "Subscription Update", "Credits package"]},
    "payment_attempts": {},
    "signup_quizzes": {
        "experience": ["beginner", "advanced", "expert"], "flow_type": ["invited", "personal"],
        "usage_plan": ["limited"], "source": ["youtube", "twitter", "instagram"], "team_size": list(config.TEAM_SIZE),
    },
}
COUNTRY_COLUMNS = {"subscriptions": ["country_code"],
                   "payment_attempts": ["card_country", "bank_country", "billing_address_country"]}
UNSETTLED = ["queued", "processing"]


def bare(text) -> Column:
    """The text without surrounding spaces, tabs and line breaks."""
    return F.btrim(col_(text), F.lit(" \t\r\n"))


def known_value(column: str, values: list[str]) -> Column:
    """The known value that the text equals but for the case of A-Z and surrounding blanks, else the text itself."""
    plain = F.translate(bare(column), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(*[F.when(plain == value.lower(), F.lit(value)) for value in values], F.col(column))


def country_code(column: str) -> Column:
    """Two letters as capitals; any other text stays as it is."""
    code = F.translate(bare(column), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(code.rlike(r"\A[A-Z]{2}\z"), code).otherwise(F.col(column))


def mended_values(name: str) -> dict[str, Column]:
    """The mended columns of a table."""
    known = {column: known_value(column, values) for column, values in KNOWN_VALUES[name].items()}
    return known | {column: country_code(column) for column in COUNTRY_COLUMNS.get(name, [])}


def latest_generations(generations: DataFrame) -> DataFrame:
    """One row per generation and user: the last to arrive, at a tie rather a settled one.  Rows without an id all stay.

    Remaining ties go to the greatest row, so the same input always gives the same copy."""
    settled = ~F.coalesce(F.col("status").isin(UNSETTLED), F.lit(False))
    row = F.struct(*generations.columns)
    latest = generations.where("generation_id is not null").groupBy("generation_id", "user_id").agg(
        F.max(F.struct("ingested_at", settled.alias("_settled"), row.alias("_row"))).alias("_last"))
    return latest.select("_last._row.*").union(generations.where("generation_id is null"))


def repair_exports(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Writes a corrected copy of each export to the new folder ``target`` and reports what changed per table.

    The exports stay as they are, and repairing the copies changes nothing.  Rows are counted by fingerprints
    of 128 bits, so only these are shuffled for the report."""
    report = []
    for name in KNOWN_VALUES:
        raw, fixes = spark.read.parquet(table_path(folder, name)), mended_values(name)
        fixed = raw.withColumns(fixes) if fixes else raw
        changed = F.lit(False)
        for column, value in fixes.items():
            changed = changed | ~F.col(column).eqNullSafe(value)
        rows_in, mended = raw.agg(F.count(F.lit(1)), F.count_if(changed)).first()
        distinct = fixed.select(*fingerprint(raw.columns)).distinct().count()
        once = fixed.distinct()
        path = table_path(target, name)
        (latest_generations(once) if name == "generations" else once).write.parquet(path)
        rows_out = spark.read.parquet(path).count()
        report.append((name, rows_in, mended, rows_in - distinct, distinct - rows_out, rows_out))
    return spark.createDataFrame(report, "table_name string, rows_in long, mended long, repeated long, superseded long, "
                                         "rows_out long")
