"""Rows of the exports that the features would count twice, lose or replace by a default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import resolution_rank
from ..sources.tables import table_path
from .payments import purchase_links

REPEATED_IN = ["subscribers", "scoring_cohort", "generations", "purchases", "payment_attempts"]

# What each table's default-value problem looks like.
DEFAULTED = {
    "subscribers": ("churn_status", config.CHURN_TYPES),
    "generations": ("resolution", list(config.RESOLUTION_RANK)),
    "subscriptions": ("subscription_plan", list(config.PLAN_TIER)),
    "signup_quizzes": ("team_size", list(config.TEAM_SIZE)),
}

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a whole row.  Nulls equal nulls in the same column only, and NaN equals NaN."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *nulls, *columns).alias(f"_print_{seed}") for seed in (0, 1)]


def repeated_rows(rows: DataFrame) -> DataFrame:
    """All rows but the first of each group of equal ones.  ``rows`` must come straight from Parquet files,
    whose names and row numbers tell equal rows apart.  Only hashes are shuffled."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    placed = rows.select("*", place, *fingerprint(rows.columns))
    prints = ["_print_0", "_print_1"]
    groups = placed.groupBy(*prints).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return placed.join(groups.where("_n > 1"), prints).where("_place <> _first").select(*rows.columns)


def affected_rows(spark: SparkSession, folder: str) -> dict[tuple[str, str], DataFrame]:
    """The affected rows per (table, problem)."""
    def table(name: str) -> DataFrame:
        return spark.read.parquet(table_path(folder, name))

    found = {(name, "repeated_row"): repeated_rows(table(name)) for name in REPEATED_IN}
    found["generations", "no_user"] = table("generations").where("user_id is null")
    found["payment_attempts", "no_user"] = table("payment_attempts").where("user_id is null").join(
        purchase_links(table("purchases")), "transaction_id", "left_anti")
    for name, (column, known) in DEFAULTED.items():
        found[name, "default_value"] = table(name).where(~F.coalesce(F.col(column).isin(known), F.lit(False)))
    return found


def audit_exports(spark: SparkSession, folder: str, findings: str) -> DataFrame:
    """Affected and total rows per table and problem: repeated rows, rows without a user, and values that
    features replace by a default.  The exports stay as they are.

    Every affected row is written to the new folder ``findings`` as ``row`` (JSON), below one subfolder per
    ``table_name`` and ``problem``."""
    problems = affected_rows(spark, folder)
    for (name, problem), rows in problems.items():
        rows.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("row")).write.parquet(
            f"{findings}/table_name={name}/problem={problem}")
    stored = spark.read.schema("row string, table_name string, problem string").parquet(findings)
    counts = {(r["table_name"], r["problem"]): r["count"] for r in stored.groupBy("table_name", "problem").count().collect()}
    totals = {name: spark.read.parquet(table_path(folder, name)).count() for name, _ in problems}
    return spark.createDataFrame([(*key, counts.get(key, 0), totals[key[0]]) for key in problems],
                                 "table_name string, problem string, affected long, total long")


def _audit_sql() -> str:
    repeated = [f"""SELECT '{t}' AS table_name, 'repeated_row' AS problem,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS affected,
  (SELECT count(*) FROM {t}) AS total""" for t in REPEATED_IN]
    filtered = {("generations", "no_user"): "user_id IS NULL",
                ("payment_attempts", "no_user"): """user_id IS NULL AND transaction_id NOT IN (
  SELECT transaction_id FROM purchases WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL)"""}
    for t, (column, known) in DEFAULTED.items():
        values = ", ".join(f"'{v}'" for v in known)
        filtered[t, "default_value"] = f"NOT coalesce({column} IN ({values}), false)"
    return "\nUNION ALL\n".join(repeated + [
        f"""SELECT '{t}', '{p}', count(*) FILTER (WHERE {condition}), count(*) FROM {t}"""
        for (t, p), condition in filtered.items()])


AUDIT_EXPORTS_SQL = _audit_sql()
