"""Rearranged documents against slices of the text, and exact round trips."""

import hashlib

from pyspark.sql import functions as F

from lapsewise.llm.infilling import infilling, infilling_job, restored
from tests.llm.cases import SCHEMA, odd_texts, rows


def expected(doc_id, text, seed=1, share=90, suffix_first_share=20):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if text == "" or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first_share:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    # Made-up texts, some of them full of sentinels or parts of sentinels.
    texts = odd_texts() | {60: "a<P>b", 61: "<<S<M<P", 62: "P>S>M>", 63: "<", 64: "日本語😀<"}
    texts |= {100 + i: "<é>SPM<"[: i % 8] * (i % 5) for i in range(200)}
    table = spark.createDataFrame(rows(texts), SCHEMA)
    found = restored(infilling(table)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling(table.limit(0)).count() == 0
    assert infilling(spark.createDataFrame([(None, "ab")], "doc_id long, text string")).count() == 1


def test_digests_of_a_whole_table(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    for r in infilling_job(spark, small).collect():
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert infilling_job(spark, small).where(F.col("doc_id").isNull()).count() == 0
