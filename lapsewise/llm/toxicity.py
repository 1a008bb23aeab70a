"""Toxic sentences, learnt from labels of whole documents.

Only documents are labelled, but a document is toxic because of some of its
sentences.  A logistic model scores each sentence from its hashed words, and a
document's score is their noisy-or: the chance that at least one sentence is
toxic.  The weights are trained through the noisy-or on document labels, so the
model also tells which sentences offend.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import NOT_ALPHANUMERIC, byte_codes, each_slice, find_words, mix, text_bytes
from lapsewise.llm.labelled import held_out, training_sample
from lapsewise.llm.tables import read

PER_CLASS = 2000  # labelled documents of each class that the model is fitted on
MOST_CHARS = 50_000  # longer texts aren't used for fitting; all are scored whole
TOTAL_CHARS = 6_000_000  # of each class that the model is fitted on; bounds the driver's memory
BUCKET_BITS = 18  # words are hashed to 2^18 weights
STEMS = (4, 6)  # bytes at the beginning of a word that are features too
SENTENCE_ENDS = b".!?\n"
STEPS, RATE, PULL = 150, 0.1, 0.3
# A telling word is in so many toxic documents, that share of them, and so many standard
# deviations more of them than chance puts it in.  Copies of one text don't reach the share.
LEAST_DOCUMENTS, LEAST_SHARE, SURPLUS = 3, 0.015, 4.5


def _sentence_words(texts: pa.Array):
    """Sentences of a batch, where the features of each begin, and the weight every feature uses.

    Features are the words and their first bytes, which inflected forms share."""
    data, offsets = text_bytes(texts)
    sentences = find_words(data, offsets, byte_codes(SENTENCE_ENDS, fold_case=False))
    words = find_words(data, offsets, byte_codes(NOT_ALPHANUMERIC, fold_case=True))
    edges = np.searchsorted(words.start, np.append(sentences.start, len(data)))
    features = [words.hash]
    codes, begun = byte_codes(NOT_ALPHANUMERIC, fold_case=True), np.zeros(len(words.hash), np.uint64)
    for i in range(max(STEMS)):
        at = np.minimum(words.start + i, words.end - 1)
        begun = mix(begun + np.where(words.start + i < words.end, codes[data[at]], 0))
        if i + 1 in STEMS:
            features.append(begun)
    buckets = (np.stack(features, axis=1).ravel() >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return data, offsets, sentences, edges * len(features), buckets


def _training_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, _, sentences, edges, buckets = _sentence_words(batch.column("text"))
    first = np.searchsorted(sentences.text, np.arange(batch.num_rows + 1))
    sizes = [np.diff(edges[a : b + 1]) for a, b in zip(first[:-1], first[1:])]
    words = [buckets[edges[a] : edges[b]] for a, b in zip(first[:-1], first[1:])]
    return pa.record_batch([
        batch.column("doc_id"), batch.column("label"), pa.array(sizes, pa.list_(pa.int32())), pa.array(words, pa.list_(pa.int32())),
    ], names=["doc_id", "label", "sizes", "words"])


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[edges[1:]] - total[edges[:-1]]


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """A weight per word bucket, the constant last, from a bounded sample of labelled documents."""
    sample = training_sample(documents, labels, "toxic", PER_CLASS, MOST_CHARS, TOTAL_CHARS)
    rows = sample.mapInArrow(each_slice(_training_rows), "doc_id long, label int, sizes array<int>, words array<int>")
    rows = rows.toArrow().sort_by("doc_id").combine_chunks()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    label = rows["label"].to_numpy()
    if not 0 < label.sum() < len(label):  # nothing to tell apart
        weights[-1] = -8.0 if not label.sum() else 8.0
        return weights
    sizes, words = rows["sizes"].combine_chunks(), rows["words"].combine_chunks()
    of_document = np.searchsorted(sizes.offsets.to_numpy(), np.arange(len(sizes.values)), side="right") - 1
    used, word = np.unique(words.values.to_numpy(), return_inverse=True)
    document = np.searchsorted(words.offsets.to_numpy(), np.arange(len(word)), side="right") - 1
    seen, reader = np.divmod(np.unique(word * len(label) + document), len(label))
    seen_in = np.bincount(seen, minlength=len(used))
    toxic_in = np.bincount(seen, label[reader], minlength=len(used))
    share, toxic = seen_in / len(label), label.sum()
    surplus = (toxic_in - toxic * share) / np.sqrt(toxic * share * (1 - label.mean()) + 1e-9)
    telling = (surplus > SURPLUS) & (toxic_in >= np.maximum(LEAST_DOCUMENTS, LEAST_SHARE * toxic))
    # Each telling word starts at its log-odds and is drawn towards them.
    start = np.where(telling, np.log((toxic_in + 0.5) / (seen_in - toxic_in + 0.5) * (len(label) - toxic) / toxic), 0.0)
    edges = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
    sentence = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    word, sentence = word[telling[word]], sentence[telling[word]]
    own, constant = start.copy(), -5.0
    moments = np.zeros((2, len(used) + 1))
    balance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))[of_document]
    for step in range(1, STEPS + 1):
        logit = constant + np.bincount(sentence, own[word], minlength=len(edges) - 1)
        p = 1 / (1 + np.exp(-np.clip(logit, -20, 20)))
        clean = np.exp(np.bincount(of_document, np.log1p(-p), minlength=len(label)))[of_document]
        # The slope of the document's log-likelihood in each sentence's logit.
        slope = balance * np.where(label[of_document] == 1, p * clean / np.maximum(1 - clean, 1e-9), -p)
        full = np.append(np.bincount(word, slope[sentence], minlength=len(used)) - PULL * (own - start), slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * full
        moments[1] = 0.99 * moments[1] + 0.01 * full**2
        change = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        own += change[:-1]
        own[~telling] = 0.0
        constant += change[-1]
    weights[used], weights[-1] = own, constant
    return weights


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1) and ``sentences``, the toxic ones.

    ``sentences`` holds ``start``, ``end`` (characters, end exclusive) and
    ``score`` of each sentence that scores 0.5 or more.  Null and empty texts
    have no sentence and score 0.  Other columns are ignored."""
    weights = fit_toxicity(documents, labels).astype(np.float32)
    sent = documents.sparkSession.sparkContext.broadcast(weights)  # 2^18 weights, whatever the data

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = sent.value
        data, offsets, sentences, edges, buckets = _sentence_words(batch.column("text"))
        p = 1 / (1 + np.exp(-np.clip(weights[-1] + _sums(weights[buckets], edges), -20, 20)))
        p[edges[1:] == edges[:-1]] = 0.0
        clean = np.bincount(sentences.text, np.log1p(-p), minlength=batch.num_rows)
        shown = np.flatnonzero(p >= 0.5)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        text = sentences.text[shown]
        start, end = (characters[x[shown]] - characters[offsets[text]] for x in (sentences.start, sentences.end))
        spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end), pa.array(p[shown])], ["start", "end", "score"])
        starts = np.searchsorted(text, np.arange(batch.num_rows + 1))
        return pa.record_batch([batch.column("doc_id"), pa.array(-np.expm1(clean)), pa.ListArray.from_arrays(
            pa.array(starts, pa.int32()), spans)], names=["doc_id", "score", "sentences"])

    schema = "doc_id long, score double, sentences array<struct<start:long,end:long,score:double>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(each_slice(work), schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each of ``documents``, learnt from ``labels``, and the toxic sentences."""
    found = toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
