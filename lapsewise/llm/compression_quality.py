"""Text quality from compression with a dictionary of good and one of bad text.

A text is cut into blocks, so that the dictionaries matter throughout a long
one.  If the dictionary of bad text saves more than that of good text, the text
looks bad.  The normalised difference of both sizes, along with how far the text
compresses by itself (which shows repetition), is calibrated on labelled texts
that the dictionaries haven't seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import each_slice
from lapsewise.llm.labelled import held_out, logistic, logistic_fit, training_sample
from lapsewise.llm.tables import read

PER_CLASS = 1500  # labelled texts of each class that the classifier is fitted on
MOST_CHARS = 50_000  # longer texts aren't used for fitting; all are scored whole
BLOCK, DICTIONARY, LEVEL = 2048, 32_768, 3
KEPT_FROM = 0.3


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves if they are too few to train one."""
    blocks = [b for t in texts for b in _blocks(t)[:25]]
    try:
        return zstandard.train_dictionary(DICTIONARY, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY:]


def _measures(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, and the log of its own compression ratio."""
    plain = {"write_content_size": False, "write_dict_id": False, "write_checksum": False}
    coders = []
    for content in (bad, good):
        shared = zstandard.ZstdCompressionDict(content)
        if content:
            shared.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared if content else None, **plain))
    alone = zstandard.ZstdCompressor(level=1, **plain)
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        blocks = _blocks(text)
        if blocks:
            with_bad, with_good = (sum(len(c.compress(b)) for b in blocks) for c in coders)
            itself = len(alone.compress(text.encode())) / sum(map(len, blocks))
            difference = (with_bad - with_good) / (with_bad + with_good)
            # Differences beyond 0.15 say no more about quality than 0.15 does.
            out[i] = 20 * np.clip(difference, -0.15, 0.15), 4 * min(0.0, np.log(itself / 0.3)), len(blocks) == 1
    return out


def fit_quality(documents: DataFrame, labels: DataFrame) -> tuple[bytes, bytes, np.ndarray]:
    """Dictionaries of good and bad text, and the calibration.

    Half of a bounded sample trains the dictionaries, the other half the
    calibration.  Without labels of both classes every text scores the same."""
    sample = training_sample(documents, labels, "quality", PER_CLASS, MOST_CHARS).toPandas().sort_values("doc_id")
    half = np.arange(len(sample)) % 2 == 0
    texts, label = sample.text.to_numpy(), sample.label.to_numpy()
    good, bad = (_dictionary(list(texts[half & (label == k)])) for k in (1, 0))
    rest = ~half & np.isin(label, [0, 1])
    return good, bad, logistic_fit(_measures(list(texts[rest]), good, bad), label[rest])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``documents`` and ``quality_score`` (0 to 1, higher is better).

    Every text is scored whole.  Null and empty texts get the calibration's
    constant; an input column ``quality_score`` is replaced."""
    good, bad, weights = fit_quality(documents, labels)
    kept = [c for c in documents.columns if c.lower() != "quality_score"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = logistic(_measures(batch.column("text").to_pylist(), good, bad), weights)
        return pa.record_batch([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "quality_score"])

    schema = documents.select(*kept, F.lit(0.0).alias("quality_score")).schema
    return documents.select(*kept).mapInArrow(each_slice(work), schema)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each of ``documents``, learnt from ``labels``."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = quality_scores(documents, read(spark, folder, "labels"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                        (F.col("quality_score") >= KEPT_FROM).cast("int").alias("predicted"))
