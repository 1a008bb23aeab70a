"""Text statistics against a plain count, and outliers in large and tiny groups."""

import re

from lapsewise.llm.outliers import quality_rules
from tests.llm.cases import SCHEMA, odd_texts, rows, words


def plain(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    twice = {g for g in set(grams) if grams.count(g) > 1} if len(grams) < 3000 else set()
    covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(8)}
    return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark):
    texts = odd_texts() | {20: "a b\na b\n\n \n\nc $ # é*", 21: "one two three four five six seven eight " * 3}
    table = spark.createDataFrame(rows(texts), SCHEMA)
    for r in quality_rules(table).collect():
        expected = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules(table.limit(0)).count() == 0


def test_odd_documents_go_in_groups_of_any_size(spark):
    """Made-up texts: one in twenty shouts in symbols; a verdict doesn't depend on how many others a source has."""
    table = []
    for source, size in (("large", 600), ("middle", 190), ("tiny", 3)):
        for i in range(size):
            text = words(1000 * size + i, 80)
            odd = i % 20 == 1
            table.append((f"{source}{i}", " ".join(w.upper() + "$#%&" for w in text) if odd else " ".join(text), source, odd))
    frame = spark.createDataFrame([(i, text, "en", source) for i, (_, text, source, _) in enumerate(table)],
                                  "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules(frame).collect()}
    assert all(kept[i] == (not odd) for i, (*_, odd) in enumerate(table))
