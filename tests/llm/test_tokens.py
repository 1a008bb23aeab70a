"""Encoding against the vocabulary's own library, and training order by exact round trips."""

import random

import numpy as np
from tokenizers import Tokenizer

from lapsewise.llm.byte_pairs import default_vocabulary, encoded
from lapsewise.llm.tables import saved
from lapsewise.llm.training_order import permuted, read_training_order, training_order_job, write_training_order
from tests.llm.cases import SCHEMA, odd_texts, rows


def test_ids_and_decoded_text_equal_the_library(spark):
    draw = random.Random(7)
    texts = odd_texts() | {50: "a<|endoftext|>b", 51: "ΑΣ İ ½ ² ﬁ ẹ́", 52: "it's we'll I'D ''s </w>", 53: "\x1c\x1da\x85b​　"}
    texts |= {100 + i: "".join(draw.choice("abcdeinrsth'. 1é<|/w>") for _ in range(60)) for i in range(300)}
    texts |= {500 + i: "".join(chr(draw.choice([draw.randrange(32, 0x600), draw.randrange(0x2000, 0x2100)])) for _ in range(20)) for i in range(300)}
    library = Tokenizer.from_file(default_vocabulary())
    for r in encoded(spark.createDataFrame(rows(texts), SCHEMA), default_vocabulary()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_permutation_is_one_to_one_and_depends_on_the_key():
    for count in (1, 2, 3, 5, 1000, 4097):
        assert sorted(permuted(np.arange(count), count, "a").tolist()) == list(range(count))
    assert permuted(np.arange(1000), 1000, "a").tolist() != permuted(np.arange(1000), 1000, "b").tolist()


def test_shards_hold_every_sequence_once_and_resume(spark, tmp_path):
    texts = {i: (t or "").encode("utf-16-le") for i, t in odd_texts().items()} | {20: b"\n\r\0\n" * 50}
    table = spark.createDataFrame([(i, bytearray(t), 1) for i, t in texts.items()], "doc_id long, ids binary, slot int")
    table = saved(table.repartition(3))
    sizes = {"length": 50, "width": 2, "shard_records": 64}
    count = write_training_order(table, str(tmp_path / "shards"), "key", **sizes)
    found = read_training_order(spark, str(tmp_path / "shards"), **sizes).collect()
    assert sorted(r.slot for r in found) == list(range(count))
    assert {(r.doc_id, r.sequence): bytes(r.ids) for r in found} == {
        (i, k): t[100 * k : 100 * k + 100] for i, t in texts.items() for k in range(-(-len(t) // 100))}
    assert read_training_order(spark, str(tmp_path / "shards"), **sizes, start=70).count() == count - 70
    assert write_training_order(table.limit(0), str(tmp_path / "none"), "key", **sizes) == 0


def test_shards_of_a_whole_table_hold_the_ids_of_every_text(spark, small):
    import hashlib
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    library, expected = Tokenizer.from_file(default_vocabulary()), {}
    for doc_id, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected |= {(doc_id, i // 512): hashlib.sha256(np.array(ids[i : i + 512], "<u2").tobytes()).hexdigest() for i in range(0, len(ids), 512)}
    found = training_order_job(spark, small).collect()
    assert {(r.doc_id, r.sequence): r.ids_sha256 for r in found} == expected
    assert sorted(r.slot for r in found) == list(range(len(expected)))
