"""Passages that repeat across documents, found by hashing lines and sentences.

Each line that has a word, and each run of sentences long enough to say
something, is reduced to its words in lower case and hashed to 128 bits.  Of
equal units the earliest occurrence stays, in order of document id and position;
the others are reported with their offsets in the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import NOT_ALPHANUMERIC, Words, byte_codes, each_slice, find_words, mix, powers, text_bytes
from lapsewise.llm.tables import read, saved

LEAST_WORDS = 8  # shorter sentences are joined with their neighbours
SENTENCE_ENDS = b"\n.!?"
OTHER_ENDS = "。！？｡।؟۔"  # sentence ends of other scripts


def _unit_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, seed: int) -> np.ndarray:
    """A hash per run of words (``first`` to ``last``, exclusive), which depends on their order."""
    up, down = powers(1 << max(21, len(hashes).bit_length()))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes, seed) * up[: len(hashes)], out=total[1:])
    return mix((total[last] - total[first]) * down[first], seed)


def _runs(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last of the sentences in each shortest run of ``LEAST_WORDS`` words.

    A run begins at each sentence and one ends at each, so that a repeated
    passage is covered whatever stands around it."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    each = np.arange(len(sizes))
    last = np.searchsorted(total, total[:-1] + LEAST_WORDS) - 1
    first = np.searchsorted(total, total[1:] - LEAST_WORDS, side="right") - 1
    onward = last < np.searchsorted(text, text, side="right")
    back = first >= np.searchsorted(text, text)
    return np.concatenate([each[onward], first[back]]), np.concatenate([last[onward], each[back]])


def _units(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("text"))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    # Chinese and Japanese have no spaces: each of their characters (first byte E3 to E9) counts as a word.
    ideographs = np.concatenate([[0], np.cumsum((data >= 0xE3) & (data <= 0xE9))])
    plain = data.tobytes()
    for end in OTHER_ENDS:
        plain = plain.replace(end.encode(), b"." * len(end.encode()))
    data = np.frombuffer(plain, np.uint8)
    words = find_words(data, offsets, byte_codes(NOT_ALPHANUMERIC, fold_case=True))

    def with_words(ends: bytes) -> tuple[Words, np.ndarray, np.ndarray]:
        found = find_words(data, offsets, byte_codes(ends, fold_case=False))
        first, last = np.searchsorted(words.start, found.start), np.searchsorted(words.start, found.end)
        full = last > first
        return Words(*(x[full] for x in found)), first[full], last[full]

    lines, line_first, line_last = with_words(b"\n")
    parts, part_first, part_last = with_words(SENTENCE_ENDS)
    begin, end = _runs(parts.text, part_last - part_first + ideographs[parts.end] - ideographs[parts.start])
    text = np.concatenate([lines.text, parts.text[begin]])
    start, stop = np.concatenate([lines.start, parts.start[begin]]), np.concatenate([lines.end, parts.end[end]])
    first, last = np.concatenate([line_first, part_first[begin]]), np.concatenate([line_last, part_last[end]])
    # A run with the same words as its line is the line, not a repeat of it.
    once = np.unique(first * (len(words.start) + 1) + last, return_index=True)[1]
    text, start, stop, first, last = (x[once] for x in (text, start, stop, first, last))
    base = characters[offsets[text]]
    high, low = (_unit_hashes(words.hash, first, last, seed) for seed in (11, 12))
    return pa.record_batch([batch.column("doc_id").take(pa.array(text)), pa.array(characters[start] - base), pa.array(characters[stop] - base),
                            pa.array(high.view(np.int64)), pa.array(low.view(np.int64))],
                           names=["doc_id", "start", "end", "high", "low"])


def repeated_units(documents: DataFrame) -> DataFrame:
    """The units to remove: ``doc_id``, ``start``, ``end``, ``first_doc_id``, ``first_start``.

    Offsets count characters of the original text, ends exclusive; the last two
    columns say where the unit stays.  A repeated line and the runs of sentences in
    it are separate rows, whose spans overlap.  Texts without a word, null texts
    and rows without an id give no rows.  Repeated rows of one
    document are one document; other columns are ignored."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    units = saved(texts.mapInArrow(each_slice(_units), "doc_id long, start long, end long, high long, low long"))
    first = units.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"))
    first = saved(first.where("first <> last").select(
        "high", "low", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")))
    later = units.join(first, ["high", "low"]).where("doc_id <> first_doc_id or start <> first_start")
    return later.select("doc_id", "start", "end", "first_doc_id", "first_start").distinct()


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated units cut out of ``text``; all other text stays as it is."""
    spans = repeated_units(documents).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    kept = F.aggregate(
        "_spans", F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at")),
        lambda a, s: F.struct(
            F.when(s["start"] > a["at"], F.concat(a["parts"], F.array(F.substring("text", (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")))))
            .otherwise(a["parts"]).alias("parts"),
            F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring("text", (a["at"] + 1).cast("int"), F.length("text"))))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept)
    return documents.join(spans, "doc_id", "left").withColumn("text", text).select(*documents.columns)


def repeated_units_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines and sentences of ``documents``, with where each stays."""
    return repeated_units(read(spark, folder, "documents"))
