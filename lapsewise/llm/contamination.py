"""Benchmark passages in training documents, found by winnowed fingerprints.

Of the ``k``-grams in each window of words only the one with the smallest hash
is that window's fingerprint, so equal windows always have equal fingerprints.
Documents emit the windows whose fingerprint may be in the benchmark, judged by
a bit map that is sized by the benchmark; a join with the benchmark's fingerprints extends each
hit to the whole window.  Every shared passage of a window's length is found.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import NOT_ALPHANUMERIC, bounds, byte_codes, each_slice, find_words, mix, ngrams, text_bytes
from lapsewise.llm.tables import read, saved

WINDOW = 13  # words; a shorter benchmark item is one window of its own length
GRAM = 5  # words of a fingerprint
LEAST_BITS, MOST_BITS = 22, 30  # the bit map of benchmark fingerprints has 2^22 to 2^30 bits (128 MB)


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest k-gram hash in each window of words."""
    gram = min(GRAM, window)
    grams, count = ngrams(hashes, gram), max(0, len(hashes) - window + 1)
    lowest = grams[:count].copy()
    for i in range(1, window - gram + 1):
        np.minimum(lowest, grams[i : i + count], out=lowest)
    return lowest


def _bit(prints: np.ndarray, bits: int) -> np.ndarray:
    """A fingerprint's place in a map of 2^bits bits."""
    return (mix(prints, seed=5) >> np.uint64(64 - bits)).astype(np.int64)


def bit_map(prints: np.ndarray) -> np.ndarray:
    """A map with at least 32 bits for each fingerprint, so that few windows pass it by chance."""
    bits = min(MOST_BITS, max(LEAST_BITS, len(prints).bit_length() + 5))
    places = np.unique(_bit(prints, bits))
    found = np.zeros(1 << (bits - 3), np.uint8)
    np.bitwise_or.at(found, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    return found


def in_map(prints: np.ndarray, known: np.ndarray) -> np.ndarray:
    places = _bit(prints, len(known).bit_length() + 2)
    return (known[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _item_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = find_words(*text_bytes(batch.column("text")), byte_codes(NOT_ALPHANUMERIC, fold_case=True))
    edges, rows = bounds(words, batch.num_rows), []
    for item, low, high in zip(batch.column("item_id").to_pylist(), edges[:-1], edges[1:]):
        size = int(min(WINDOW, high - low))
        if size:
            own = words.hash[low:high]
            rows += [(item, size, f, w) for f, w in zip(
                fingerprints(own, size).astype(np.int64).tolist(), ngrams(own, size, seed=3).astype(np.int64).tolist())]
    names, kinds = ["item_id", "size", "fingerprint", "window"], [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)


def _document_windows(sizes: list[int], sent: Broadcast):
    """Per document: its words and the windows whose fingerprint the bit map knows."""
    hit = pa.struct([("size", pa.int32()), ("at", pa.int64()), ("fingerprint", pa.int64()), ("window", pa.int64())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(*text_bytes(batch.column("text")), byte_codes(NOT_ALPHANUMERIC, fold_case=True))
        edges = bounds(words, batch.num_rows)
        found = []
        for size in sizes:
            prints = fingerprints(words.hash, size)
            at = np.flatnonzero(in_map(prints, sent.value))
            at = at[words.text[at] == words.text[at + size - 1]]
            whole = ngrams(words.hash, size, seed=3)[at]
            found.append((words.text[at], np.full(len(at), size), at - edges[words.text[at]], prints[at], whole))
        text, *columns = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        order = np.argsort(text, kind="stable")
        values = pa.StructArray.from_arrays(
            [pa.array(c[order].astype(np.int64)).cast(f.type) for c, f in zip(columns, hit)], fields=list(hit))
        starts = np.searchsorted(text[order], np.arange(batch.num_rows + 1))
        keys = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() if high > low else None
                for t, low, high in zip(batch.column("text").to_pylist(), starts[:-1], starts[1:])]
        return pa.record_batch([
            batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(np.diff(edges), pa.int64()),
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values),
        ], names=["doc_id", "text_key", "n_words", "windows"])

    return each_slice(work)


def contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """How much of each document is text of benchmark items.

    Words are runs of letters and digits, with A-Z in lower case; a document
    word counts as hit if it is inside an occurrence of a benchmark window.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``items``
    (the sorted ids of the items found) and ``contaminated`` (at least
    ``percent`` % of the words are hit).  Null and empty texts have no words and
    no hits; equal texts get equal results; null item ids are ignored, and so
    are other columns.
    """
    spark = documents.sparkSession
    schema = "item_id long, size int, fingerprint long, window long"
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    items = saved(items.mapInArrow(each_slice(_item_windows), schema).distinct())
    sizes = [r.size for r in items.select("size").distinct().collect()]
    # Eight bytes for each window of the benchmark, which doesn't grow with the documents.
    prints = items.select("fingerprint").distinct().toArrow()["fingerprint"].to_numpy().view(np.uint64)
    known = spark.sparkContext.broadcast(bit_map(prints))
    schema = "doc_id long, text_key binary, n_words long, windows array<struct<size:int,at:long,fingerprint:long,window:long>>"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = saved(texts.mapInArrow(_document_windows(sorted(sizes), known), schema))
    hits = rows.where("text_key is not null").groupBy("text_key").agg(F.first("windows").alias("windows"))
    hits = hits.select("text_key", F.explode("windows").alias("w")).select("text_key", "w.*")
    hits = hits.join(items, ["size", "fingerprint", "window"])
    # A document's words are counted once, however many windows cover them.
    spans = F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end"))))
    hits = hits.groupBy("text_key").agg(spans.alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate("spans", start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["at"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], a["end"]).alias("end")))
    hits = hits.select("text_key", covered["n"].alias("n_hit"), "items")
    # Documents without a window in the map have no key, and stay out of the join.
    empty = F.array().cast("array<bigint>")
    found = rows.where("text_key is not null").join(hits, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", empty).alias("items"))
    found = found.union(rows.where("text_key is null").select("doc_id", "n_words", F.lit(0).cast("long"), empty))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` items in ``documents``, with a digest of the items found."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated", "items")
