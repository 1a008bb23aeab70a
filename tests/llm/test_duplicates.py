"""Near-duplicates, repeated passages and benchmark passages against brute-force versions."""

import re

import pytest

import lapsewise.llm.near_duplicates as near_duplicates_module
from lapsewise.llm.contamination import contamination
from lapsewise.llm.near_duplicates import near_duplicates
from lapsewise.llm.repeated_units import repeated_units, without_repeats
from tests.llm.cases import SCHEMA, odd_texts, rows, words

LOWER = {code: code + 32 for code in range(65, 91)}


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    grams = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}
    return grams or ({tuple(found)} if found else set())


def near_copies():
    """Texts with more and more words changed, so that some links exist only through others."""
    texts = odd_texts()
    for family in range(3):
        current = words(100 + family, 80)
        for step in range(8):
            current = [*current]
            current[(7 * step) % 80] = f"new{family}{step}"
            texts[1000 + 10 * family + step] = " ".join(current)
    return texts


@pytest.mark.parametrize("size, block_bytes", [(2, 4 << 20), (5, 4 << 20), (2, 5000)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, size, block_bytes):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_BYTES", block_bytes)
    texts = near_copies()
    sets = {i: shingles(t, size) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:  # the smallest id spreads along the links
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), shingle=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def test_near_duplicates_without_ids_and_without_rows(spark):
    table = spark.createDataFrame([*rows({4: "a b c d e f", 9: "a b c d e f"}), *rows({None: "a b c d e f"}), *rows({4: "a b c d e f"})], SCHEMA)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(table).where("doc_id is not null").collect()} == {(4, 4), (9, 4)}
    assert near_duplicates(table).count() == 4
    assert near_duplicates(table.limit(0)).count() == 0


def test_repeated_units_keep_the_earliest(spark):
    passage = " ".join(words(5, 60))
    texts = odd_texts() | {20: f"First line.\n{passage}", 21: f"{passage.upper()}\nshort line", 22: f"Before it. {passage}. After it."}
    table = spark.createDataFrame(rows(texts), SCHEMA)
    found = {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in repeated_units(table).collect()}
    assert (21, 0, len(passage), 20, 12) in found and (22, 10, 11 + len(passage), 20, 12) in found
    assert not {r[0] for r in found} & {1, 2, 3, 4, 7, 8, 9, 10, 20}
    kept = {r.doc_id: r.text for r in without_repeats(table).collect()}
    assert kept[20] == texts[20] and kept[21] == "\nshort line" and kept[22] == "Before it.. After it." and kept[5] == ""
    assert repeated_units(table.limit(0)).count() == 0


def test_short_lines_and_passages_of_short_sentences_are_repeats(spark):
    passage = "It rained. We stayed in. Tea was made. Nobody spoke much. The clock ran on"
    texts = {
        1: f"Some title\nAll rights reserved\n{passage}.", 2: "Other title\nALL RIGHTS RESERVED.",
        3: f"He wrote. Then this: no. {passage}! Later it cleared.", 4: "...Only here, and only once, is this one line of words.",
        5: "前の文。今日は雨が降っています。後の文", 6: "別の文。今日は雨が降っています。違う文", 7: "東京都\n一", 8: "東京都\n二"}
    table = spark.createDataFrame(rows(texts), SCHEMA)
    kept = {r.doc_id: r.text for r in without_repeats(table).collect()}
    assert kept == texts | {2: "Other title\n", 3: "He wrote. Then this: no.! Later it cleared.", 6: "別の文。。違う文", 8: "\n二"}


def test_benchmark_windows_equal_a_plain_search(spark):
    items = {1: " ".join(words(30, 40)), 2: "Five words are an item", 3: None, 4: "!!", 5: " ".join(words(30, 20))}
    texts = odd_texts() | {
        30: " ".join(words(31, 50) + words(30, 40)[10:25] + words(32, 50)), 31: " ".join(words(30, 40)[:12]),
        32: "x FIVE words, are-an item y", 33: items[1] + " " + items[1]}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    expected = {}
    for doc_id, text in texts.items():
        own, hit, ids = split(text), set(), set()
        for item_id, item in items.items():
            item = split(item)
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(item_id)
        expected[doc_id] = (len(own), len(hit), sorted(ids), 0 < len(own) <= 20 * len(hit))
    table = spark.createDataFrame(rows(texts), SCHEMA)
    found = contamination(table, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    assert contamination(table, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0
