"""The pipeline from documents to token ids, stage by stage and as a whole."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewise.llm.byte_pairs import default_vocabulary
from tests.llm.cases import SCHEMA, odd_texts, rows, words
from tests.llm.test_duplicates import shingles


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_one_document_of_each_group_stays(spark):
    base = words(40, 100)
    texts = odd_texts() | {20: " ".join(base), 21: " ".join(base), 22: " ".join([*base[:99], "changed"]), 23: " ".join(words(41, 100))}
    table = spark.createDataFrame(rows(texts), SCHEMA)
    kept = corpus_pipeline.distinct_documents(spark, table, "")
    assert kept.columns == table.columns
    assert ids(kept) == sorted(set(texts) - {5, 6, 21, 22})
    assert corpus_pipeline.distinct_documents(spark, table.limit(0), "").count() == 0


def test_documents_with_benchmark_text_go(spark, tmp_path):
    item = words(50, 40)
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = odd_texts() | {30: " ".join(words(51, 50) + item[5:25]), 31: " ".join(words(52, 2000) + item[5:25]), 32: " ".join(item[:12])}
    table = spark.createDataFrame(rows(texts), SCHEMA)
    kept = corpus_pipeline.clean_documents(spark, table, str(tmp_path))
    assert kept.columns == table.columns and ids(kept) == sorted(set(texts) - {30})


def test_personal_data_is_masked_and_lengths_follow(spark):
    # The address is made up for the test.
    table = spark.createDataFrame([(1, "write to jo@example.org now", 27), (2, None, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.masked_documents(spark, table, "").collect()}
    assert found[1] == ("write to <email> now", 20) and found[3] == ("", 0) and not found[2][0]


def test_whole_run_encodes_what_the_stages_keep(spark, small):
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, small).collect()}
    assert len(documents) / 2 < len(found) < len(documents) and found.keys() <= documents.keys()
    sets = {i: shingles(documents[i], 5) for i in found}
    for a in found:
        for b in found:
            both = len(sets[a] & sets[b])
            assert a == b or not both or 100 * both < 80 * (len(sets[a]) + len(sets[b]) - both)
    library, same = Tokenizer.from_file(default_vocabulary()), 0
    for doc_id, row in found.items():
        own = np.frombuffer(row.ids, "<u4").tolist()
        assert row.n_tokens == len(own)
        same += own == library.encode(documents[doc_id], add_special_tokens=False).ids
    assert len(found) / 2 < same < len(found)  # all but the masked texts
