"""Documents rearranged for training a model to fill in the middle of a text.

Two cuts divide a text into prefix, middle and suffix.  Sentinels go in front
of the parts inside one byte buffer.  The parts then change places by
rotations within that buffer (reverse both blocks, then the whole), and the
inverse rotation restores the text exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import each_slice
from lapsewise.llm.tables import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def _reverse(view: np.ndarray) -> None:
    half = len(view) // 2
    left = view[:half].copy()
    view[:half] = view[::-1][:half]
    view[len(view) - half :] = left[::-1]


def exchange(buffer: bytearray, low: int, cut: int) -> None:
    """Swap ``buffer[low:cut]`` with everything after it, in place."""
    view = np.frombuffer(buffer, np.uint8)
    _reverse(view[low:cut])
    _reverse(view[cut:])
    _reverse(view[low:])


def rearranged(text: str, prefix: int, middle: int, suffix_first: bool) -> bytearray:
    """The text with its suffix moved before its middle, or before everything; lengths in characters."""
    buffer = bytearray(text.encode())
    first = len(text[:prefix].encode())
    second = first + len(text[prefix : prefix + middle].encode())
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    exchange(buffer, 0 if suffix_first else first + len(PREFIX), second + len(PREFIX + MIDDLE))
    return buffer


def put_back(buffer: bytearray, suffix_first: bool) -> bytearray:
    """The text that ``rearranged`` was given."""
    if suffix_first:
        exchange(buffer, 0, buffer.index(PREFIX))
    else:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer


def _transform(seed: int, share: int, suffix_first_share: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            text = text or ""
            n = len(text)
            digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
            if not n or draws[2] % 100 >= share or any(s.decode() in text for s in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((doc_id, n, "plain", None, None, text.encode()))
                continue
            first, second = sorted(d % (n + 1) for d in draws[:2])
            form = "spm" if draws[3] % 100 < suffix_first_share else "psm"
            rows.append((doc_id, n, form, first, second - first,
                         bytes(rearranged(text, first, second - first, form == "spm"))))
        columns = list(zip(*rows))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return each_slice(work)


def infilling(documents: DataFrame, seed: int = 1, share: int = 90, suffix_first_share: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``share`` % of the texts are rearranged, ``suffix_first_share`` % of those as ``spm`` (suffix,
    prefix, middle), the others as ``psm``.  Cuts and form follow from the seed and the document's id
    alone.  Empty and null texts, and texts that contain a sentinel, stay ``plain``: unchanged, without
    lengths.  Repeated rows give equal rows, a null id counts as an empty one, other columns are ignored.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _transform(seed, share, suffix_first_share), schema)
    return found.withColumn("output", F.col("output").cast("string"))


def _restore(batches):
    for batch in batches:
        texts = [output.encode() if form == "plain" else bytes(put_back(bytearray(output.encode()), form == "spm"))
                 for form, output in zip(batch.column("form").to_pylist(), batch.column("output").to_pylist())]
        at = batch.schema.get_field_index("restored")
        yield batch.set_column(at, "restored", pa.array(texts, pa.binary()).cast(pa.string()))


def restored(rearranged_rows: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, rebuilt from ``form`` and ``output`` alone."""
    rows = rearranged_rows.withColumn("restored", F.lit(None).cast("string"))
    return rows.mapInArrow(_restore, rows.schema)


def infilling_job(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` rearranged and restored, with digests of both texts."""
    found = restored(infilling(read(spark, folder, "documents")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
