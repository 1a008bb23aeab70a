"""Classifiers by held-out accuracy, and the text statistics against plain counts."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from lapsewise.llm.compression_quality import quality_scores, quality_scores_job
from lapsewise.llm.labelled import held_out
from lapsewise.llm.outliers import quality_rules
from lapsewise.llm.toxicity import toxicity, toxicity_job
from tests.llm.cases import SCHEMA, odd_texts, rows


def right_share(spark, data_root, found, label):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    return {r[0]: r[1] for r in found.where("held_out").join(labels, "doc_id").groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()}


def test_quality_of_held_out_documents(spark, data_root):
    share = right_share(spark, data_root, quality_scores_job(spark, os.path.join(data_root, "sf0.1")), "quality")
    assert share[1] > 0.97 and share[0] > 0.85


def test_toxicity_of_held_out_documents(spark, data_root):
    share = right_share(spark, data_root, toxicity_job(spark, os.path.join(data_root, "sf0.1")), "toxic")
    assert share[0] > 0.97 and share[1] > 0.85


def test_toxic_sentences_are_located(spark):
    texts = {i: f"Text number {i} is here. " + ("What a zork you are! " if i % 2 else "What a day it is! ") + "Bye." for i in range(300)}
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int")
    found = toxicity(spark.createDataFrame(rows(texts), SCHEMA), labels).collect()
    for r in found:
        assert (r.score >= 0.5) == (r.doc_id % 2 == 1)
        assert [texts[r.doc_id][s.start : s.end].strip() for s in r.sentences] == ["What a zork you are"] * (r.doc_id % 2)


def test_odd_texts_and_missing_labels_are_scored(spark):
    table = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    labels = spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int")
    for given in (labels, labels.limit(0)):
        assert quality_scores(table, given).where("quality_score between 0 and 1").count() == len(odd_texts())
        assert toxicity(table, given).where("score between 0 and 1").count() == len(odd_texts())
    assert spark.range(1000).select(held_out("id").alias("h")).where("h").count() in range(150, 250)


def test_statistics_equal_plain_counts_and_odd_documents_go(spark, medium):
    texts = odd_texts() | {r.doc_id + 100: r.text for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()}
    texts[50] = " ".join("###$$$ ok" for _ in range(3)) + " " + " ".join(f"w{i}***" for i in range(60))
    for r in quality_rules(spark.createDataFrame(rows(texts), SCHEMA)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated), failed)
        assert r.kept is False if failed or r.doc_id == 50 else r.kept in (True, False)
