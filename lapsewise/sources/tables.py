"""Read the service's exported tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table name -> the columns the churn jobs use.  Reading by name prunes the
# scan to these columns (free text such as prompts is never read).
TABLE_COLUMNS = {
    "subscribers": ["user_id", "churn_status", "labelled_at"],
    "scoring_cohort": ["user_id", "exported_at"],
    "generations": [
        "generation_id", "user_id", "created_at", "ingested_at", "status",
        "generation_type", "credit_cost", "resolution", "duration",
    ],
    "subscriptions": ["user_id", "subscription_start_date", "subscription_plan", "country_code", "updated_at"],
    "signup_quizzes": [
        "response_id", "user_id", "submitted_at", "frustration", "first_feature", "flow_type",
        "experience", "usage_plan", "role", "source", "team_size",
    ],
    "purchases": ["transaction_id", "user_id", "purchase_type", "purchase_amount_dollars", "purchased_at"],
    "payment_attempts": [
        "transaction_id", "user_id", "attempted_at", "amount_in_usd", "failure_code", "card_brand",
        "card_funding", "card_country", "bank_country", "billing_address_country", "cvc_check",
        "card_3d_secure_support", "is_3d_secure_authenticated", "digital_wallet", "is_business",
        "is_virtual", "is_prepaid",
    ],
    "model_catalog": ["model_id", "modality", "description", "launched_at", "list_credits", "is_active"],
    "intent_models": ["answer_field", "answer_value", "answer_label", "priority", "model_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported table, limited to the columns the jobs use."""
    df = spark.read.parquet(table_path(folder, name))
    wanted = TABLE_COLUMNS.get(name)
    return df.select(*wanted) if wanted else df


class Tables:
    """Lazy access to the tables of one export folder: ``Tables(spark, folder).generations``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
