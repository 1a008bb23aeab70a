"""Whole tables through the text jobs: every count and digest against a plain version."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.byte_pairs import default_vocabulary, encoded, encoded_job
from lapsewise.llm.compression_quality import quality_scores
from lapsewise.llm.contamination import contamination, contamination_job
from lapsewise.llm.near_duplicates import near_duplicates_job
from lapsewise.llm.outliers import quality_rules_job
from lapsewise.llm.personal_data import personal_data_job
from lapsewise.llm.repeated_units import repeated_units_job
from lapsewise.llm.secrets import secrets, secrets_job
from lapsewise.llm.toxicity import toxicity
from tests.llm.cases import SCHEMA, odd_texts, rows
from tests.llm.test_duplicates import LOWER, shingles
from tests.llm.test_spans import ASSIGNED, digits, luhn


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_document(found, texts):
    found = found.collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    return {r.doc_id: r for r in found}


def assert_spans(row, base, kinds):
    """``base`` is listed in full; the method may only add spans of another kind."""
    named = [f"{kind}:{start}:{end}" for kind, start, end in base]
    assert row.base_sha256 == sha256(",".join(named))
    assert [s for s in row.spans.split(",") if s.split(":")[0] in kinds] == named
    assert [row[f"n_{k}"] for k in kinds] == [sum(kind == k for kind, *_ in base) for k in kinds]


def test_secrets(spark, folder, texts):
    for doc_id, row in by_document(secrets_job(spark, folder), texts).items():
        text = texts[doc_id]
        base = [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        base += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        base += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert_spans(row, [(kind, start, end) for start, _, kind, end in sorted(base)], ["assign", "access", "hex"])


def test_personal_data(spark, folder, texts):
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    for doc_id, row in by_document(personal_data_job(spark, folder), texts).items():
        base = [(kind, m.start(), m.end()) for kind, (form, check) in forms.items()
                if kind != "email" or "@" in texts[doc_id] for m in re.finditer(form, texts[doc_id]) if check(m[0])]
        assert_spans(row, base, list(forms))


def test_benchmark_passages(spark, folder, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id is not null").collect():
        item = split(r.text)
        size = min(13, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            windows[tuple(item[i : i + size])].add(r.item_id)
    sizes = {len(w) for w in windows}
    for doc_id, row in by_document(contamination_job(spark, folder), texts).items():
        own, hit, items = split(texts[doc_id]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                found = windows.get(tuple(own[i : i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(items))
        assert row.items_sha256 == sha256(",".join(sorted(map(str, items))))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_token_ids(spark, folder, texts):
    library = Tokenizer.from_file(default_vocabulary())
    for doc_id, row in by_document(encoded_job(spark, folder), texts).items():
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False))


def test_quality_rules(spark, folder, texts):
    for doc_id, row in by_document(quality_rules_job(spark, folder), texts).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [line for line in texts[doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[doc_id]))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_near_duplicates(spark, folder, texts):
    sets = {i: shingles(text, 2) for i, text in texts.items()}
    component = {i: i for i in texts}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(texts)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    for doc_id, row in by_document(near_duplicates_job(spark, folder), texts).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[doc_id]), root(doc_id), root(doc_id) == doc_id)


def test_repeated_units_are_repeats_of_what_stays(spark, folder, texts):
    """Each reported unit has the words of the text that begins where its first occurrence stays."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
    lines = defaultdict(list)
    for doc_id in sorted(texts):
        start = 0
        for line in texts[doc_id].split("\n"):
            if words(line):
                lines[tuple(words(line))].append((doc_id, start, start + len(line)))
            start += len(line) + 1
    found = repeated_units_job(spark, folder).collect()
    for r in found:
        unit = words(texts[r.doc_id][r.start : r.end])
        first = texts[r.first_doc_id][r.first_start :]
        assert unit and words(first[: 4 * (r.end - r.start) + 100])[: len(unit)] == unit
        assert (r.first_doc_id, r.first_start) < (r.doc_id, r.start)
    reported = {(r.doc_id, r.start, r.end) for r in found}
    assert all(place in reported for places in lines.values() for place in places[1:])


def test_tables_without_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "five words are an item")], "item_id long, text string")
    for found in (secrets(none), toxicity(none, labels), quality_scores(none, labels), contamination(none, items),
                  encoded(none, default_vocabulary())):
        assert found.count() == 0


def test_repeated_rows_are_judged_alike(spark):
    table = spark.createDataFrame(rows(odd_texts()), SCHEMA)
    twice = table.union(table)
    items = spark.createDataFrame([(1, odd_texts()[4])], "item_id long, text string")
    for found in (secrets(twice), contamination(twice, items), encoded(twice, default_vocabulary())):
        counts = found.groupBy(*found.columns).count()
        assert {r["count"] for r in counts.select(F.col("count")).distinct().collect()} == {2}
