"""Vectors as short codes: each part of a vector is named by its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  Per dimension, the
entries' coordinates are sorted, and a mask of 64 bits tells which entries lie
below each place.  A radius around a value selects a range of places, whose
entries are the difference of two masks; the masks of all dimensions, ANDed,
are the entries inside the box.  Once an entry is found within the radius, no
entry outside the box can be nearer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.tables import read

ENTRIES = 64  # one bit each in a mask
PARTS = 16
SCALE = 256
ROWS_AT_ONCE = 2_048


class Codebook:
    """The entries of one part position, sorted per dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.places = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.below = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        # Half of the entries have another one this near, which makes it a fair first radius.
        gaps = np.abs(entries[:, None] - entries[None]).max(axis=2) + np.diag(np.full(len(entries), np.inf))
        near = np.median(gaps.min(axis=1))
        self.radius = max(1.0, near) if np.isfinite(near) else 1.0

    def inside(self, values: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask per row: the entries that differ by at most ``radius`` in every dimension."""
        found = np.full(len(values), np.iinfo(np.uint64).max, np.uint64)
        for d in range(values.shape[1]):
            low = np.searchsorted(self.places[:, d], values[:, d] - radius, side="left")
            high = np.searchsorted(self.places[:, d], values[:, d] + radius, side="right")
            found &= self.below[high, d] ^ self.below[low, d]
        return found

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry (ties to the lower index) and its squared distance."""
        index, distance = np.zeros(len(values), np.int64), np.full(len(values), np.inf)
        radius, open_rows = np.full(len(values), self.radius), np.arange(len(values))
        while len(open_rows):
            masks = self.inside(values[open_rows], radius[open_rows]).astype("<u8")
            row, entry = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            apart = ((values[open_rows[row]] - self.entries[entry]) ** 2).sum(axis=1)
            if len(row):
                starts = np.flatnonzero(np.r_[True, np.diff(row) > 0])
                least = np.minimum.reduceat(apart, starts)
                best = np.flatnonzero(apart == np.repeat(least, np.diff(np.r_[starts, len(row)])))
                best = best[np.r_[True, np.diff(row[best]) > 0]]  # the first of equally near entries
                index[open_rows[row[best]]], distance[open_rows[row[best]]] = entry[best], apart[best]
            found = distance[open_rows]
            sure = found <= radius[open_rows] ** 2
            radius[open_rows] = np.where(np.isfinite(found), np.ceil(np.sqrt(found)), 2 * radius[open_rows])
            open_rows = open_rows[~sure]
        return index, distance


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    """Rows x parts x dimensions, as whole numbers (exact in doubles up to 2^53)."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).reshape(batch.num_rows, PARTS, -1)


def _small(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _sums(books: np.ndarray):
    """Per part position and entry: the vectors assigned to it and their sum."""

    def work(batches):
        codebooks = [Codebook(book) for book in books]
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in _small(batches):
            parts = _parts(batch)
            for p, codebook in enumerate(codebooks):
                index, _ = codebook.nearest(parts[:, p])
                count[p] += np.bincount(index, minlength=len(count[p]))
                np.add.at(total[p], index, parts[:, p].astype(np.int64))
        part, entry = np.nonzero(count)
        yield pa.record_batch([
            pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry], pa.int64()),
            pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    return work


def _codes(books: np.ndarray):
    def work(batches):
        codebooks = [Codebook(book) for book in books]
        for batch in _small(batches):
            parts = _parts(batch)
            found = [codebook.nearest(parts[:, p]) for p, codebook in enumerate(codebooks)]
            index = np.column_stack([i for i, _ in found]).astype(np.uint8)
            error = np.sum([d for _, d in found], axis=0).astype(np.int64)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                   pa.array([row.tobytes() for row in index], pa.binary()), pa.array(error)],
                                  names=["vec_id", "label", "code", "error"])

    return work


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows whose components are all finite numbers."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return embeddings.where(whole & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))


def fitted_codebooks(vectors: DataFrame, rounds: int = 2) -> np.ndarray:
    """Parts x entries x dimensions.  The entries start as the vectors of the smallest ids; each round
    replaces them by the mean, rounded down, of the parts assigned to them.  Unused entries stay."""
    first = vectors.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return np.zeros((PARTS, 0, 0))
    start = np.floor(np.array([row["vector"] for row in first]) * SCALE)
    books = start.reshape(len(start), PARTS, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.mapInArrow(_sums(books), "part int, entry int, n long, total array<bigint>")
        size = books.shape[2]
        sums = sums.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[d]) for d in range(size)])
        for part, entry, n, *total in sums.collect():  # at most PARTS x ENTRIES rows
            books[part, entry] = [t // n for t in total]
    return books


def vector_codes(embeddings: DataFrame, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (one byte a part) and ``error`` per usable vector, and the codebooks.

    Components count as whole multiples of 1 / SCALE, rounded down.  Vectors that are null or empty, or
    hold null or non-finite components, are left out.  All others must have the same length, a multiple of
    PARTS.  Repeated rows are coded alike, an empty table gives no codes, other columns are ignored."""
    vectors = usable_vectors(embeddings)
    books = fitted_codebooks(vectors, rounds)
    return vectors.mapInArrow(_codes(books), "vec_id long, label long, code binary, error long"), books


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, their errors in all and per label, and a digest of the codebooks."""
    codes, books = vector_codes(read(spark, folder, "embeddings"))
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    own, other = codes.alias("own"), errors.alias("other")
    return own.join(other, F.col("own.label").eqNullSafe(F.col("other.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
