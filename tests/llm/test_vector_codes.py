"""Vector codes against a plain version that compares every entry with every vector."""

import hashlib
import math
import random

import numpy as np

from lapsewise.llm.vector_codes import ENTRIES, PARTS, Codebook, vector_codes, vector_codes_job

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(rows):
    """{vec_id: (code, error)} and the codebooks, by comparing everything."""
    kept = sorted((i, [math.floor(256 * np.float32(x).item()) for x in v]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // PARTS
    parts = {i: [v[p * size : p * size + size] for p in range(PARTS)] for i, v in kept}
    books = [[parts[i][p] for i, _ in kept[:ENTRIES]] for p in range(PARTS)]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = {}
            for own in parts.values():
                members.setdefault(nearest(book, own[p])[1], []).append(own[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else entry
                        for k, entry in enumerate(book)]
    found = {i: [nearest(book, own[p]) for p, book in enumerate(books)] for i, own in parts.items()}
    return {i: (bytes(k for _, k in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_a_plain_search(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-1, 1]) * draw.random() ** 3 for _ in range(32)], i % 3 or None, "x", "x") for i in range(150)]
    rows += [(200 + i, [0.5] * 32, 7, "x", "x") for i in range(30)] + [(300, [9.0] * 32, 7, "x", "x")]
    # Rows that can't be coded.
    rows += [(-1, None, 1, "x", "x"), (-2, [None] * 32, 1, "x", "x"), (-3, [float("nan")] * 32, 1, "x", "x"),
             (-4, [0.1] * 31 + [float("-inf")], 1, "x", "x"), (-5, [], 1, "x", "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    codes, books = vector_codes(table)
    want, want_books = plain_codes([r for r in rows if r[1] != []])
    assert books.tolist() == want_books
    assert {r.vec_id: (bytes(r.code).hex(), r.error) for r in codes.collect()} == want
    assert vector_codes(table.limit(0))[0].count() == 0


def test_nearest_entry_with_ties_and_far_values():
    rng = np.random.default_rng(1)
    entries = rng.integers(-5, 5, (64, 4)).astype(float)
    values = np.vstack([rng.integers(-8, 8, (500, 4)), np.full((1, 4), 10**6)]).astype(float)
    index, distance = Codebook(entries).nearest(values)
    apart = ((values[:, None] - entries[None]) ** 2).sum(axis=2)
    assert index.tolist() == apart.argmin(axis=1).tolist() and distance.tolist() == apart.min(axis=1).tolist()
    assert Codebook(np.zeros((1, 4))).nearest(values)[0].tolist() == [0] * 501


def test_whole_table_with_errors_per_label(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    want, books = plain_codes(rows)
    label = {r[0]: r[2] for r in rows}
    totals = {}
    for i, (_, error) in want.items():
        totals[label[i]] = totals.get(label[i], 0) + error
    found = vector_codes_job(spark, f"{data_root}/odd").collect()
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.vec_id: (r.code, r.error) for r in found} == want
    assert all(r.label_error == totals[label[r.vec_id]] and r.codebooks_sha256 == digest for r in found)
