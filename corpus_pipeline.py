"""From raw documents to token ids: the text operators as one pipeline.

Documents of low quality go, one of each group of near-duplicates stays,
documents with benchmark passages go, personal data is masked, and the rest is
encoded.  Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.byte_pairs import default_vocabulary, encoded
from lapsewise.llm.compression_quality import KEPT_FROM, quality_scores
from lapsewise.llm.contamination import contamination
from lapsewise.llm.near_duplicates import near_duplicates
from lapsewise.llm.personal_data import personal_data, redacted
from lapsewise.llm.tables import read
from lapsewise.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    scored = quality_scores(docs, read(spark, sf_dir, "labels"))
    return scored.where(F.col("quality_score") >= KEPT_FROM).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without an id all stay."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null"))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    found = contamination(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    masked = redacted(personal_data(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit integers, and their number."""
    found = encoded(docs, default_vocabulary())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_passages", clean_documents),
    ("personal_data", masked_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the work folder and read again."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
