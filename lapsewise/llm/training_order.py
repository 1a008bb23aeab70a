"""Token sequences written in shuffled training order, as files of equal records.

Sequences are numbered without gaps, and a keyed Feistel network permutes the
numbers: each sequence gets its own slot of the training order with no sort by
a random key and no table of the permutation.  A number that leaves the range
walks on along its cycle until it is back in it.  Each range of slots is one
shard file of equal records, so a reader finds any slot by arithmetic, reads on
from there in sequence, and can resume after a stop.

A record holds the document's id (8 bytes), the number of the sequence in its
document and the count of ids in use (4 bytes each), the ids, padded with zeros,
and a line end.  All numbers are little-endian.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import mix
from lapsewise.llm.byte_pairs import default_vocabulary, encoded_ids
from lapsewise.llm.tables import read, saved
from lapsewise.session import work_dir

ROUNDS = 4
HEADER = np.dtype([("doc_id", "<i8"), ("sequence", "<u4"), ("n_ids", "<u4")])


def permuted(numbers: np.ndarray, count: int, key: str) -> np.ndarray:
    """The slots of ``numbers`` (0 to ``count`` - 1): a permutation of that range."""
    half = max(1, ((max(count, 2) - 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    seeds = [int.from_bytes(hashlib.sha256(f"{key}:{i}".encode()).digest()[:6]) for i in range(ROUNDS)]
    slots = numbers.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> shift, slots[outside] & mask
        for seed in seeds:
            left, right = right, left ^ (mix(right, seed) & mask)
        slots[outside] = left << shift | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


def record_bytes(length: int, width: int) -> int:
    return HEADER.itemsize + length * width + 1


def write_training_order(documents: DataFrame, folder: str, key: str, length: int, width: int, shard_records: int) -> int:
    """Write the sequences of ``documents`` (``doc_id``, ``ids``) below ``folder``; returns their number.

    ``documents`` must come straight from files or a checkpoint: its partitions
    are read twice, first to number the sequences, and the job stops if they
    differ the second time.  ``ids`` is binary with ``width`` bytes per token id, cut into sequences of
    ``length`` ids.  Null and empty ids have no sequence; a null ``doc_id`` is
    written as -1; repeated rows are written each time.  Other columns are
    ignored.  The folder gets one file per shard, in ``shard=N``."""
    size = length * width
    given = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "ids")
    pieces = F.ceil(F.coalesce(F.octet_length("ids"), F.lit(0)) / size)
    counts = given.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(pieces).alias("n")).collect()
    held, first, count = {r.part: r.n for r in counts}, {}, 0  # one number per input partition
    for part in sorted(held):
        first[part], count = count, count + held[part]

    def cut(batches):
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                blocks = [ids[i : i + size] for i in range(0, len(ids or b""), size)]
                if not blocks:
                    continue
                heads = np.zeros(len(blocks), HEADER)
                heads["doc_id"], heads["sequence"] = doc_id, np.arange(len(blocks))
                heads["n_ids"] = [len(b) // width for b in blocks]
                slots = permuted(first[part] + done + np.arange(len(blocks)), count, key)
                done += len(blocks)
                yield pa.record_batch([
                    pa.array(slots), pa.array([h.tobytes() + b.ljust(size, b"\0") for h, b in zip(heads, blocks)], pa.binary()),
                ], names=["slot", "record"])
        if done != held.get(part, 0):  # another split of the input would give two sequences one slot
            raise RuntimeError("the input was partitioned anew while its sequences were numbered; save it first, or run the job again")

    if count:
        records = given.mapInArrow(cut, "slot long, record binary")
        records = records.withColumn("shard", F.floor(F.col("slot") / shard_records).cast("int"))
        shards = -(-count // shard_records)
        ordered = records.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")
        ordered.select("shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(folder)
    return count


def read_training_order(spark: SparkSession, folder: str, length: int, width: int, shard_records: int, start: int = 0) -> DataFrame:
    """``slot``, ``doc_id``, ``sequence``, ``n_ids`` and ``ids`` of the records from slot ``start`` on."""
    stride, size = record_bytes(length, width), length * width

    def parse(batches):
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)
                for low in range(0, len(data), 2048):
                    rows = data[low : low + 2048]
                    slots = shard * shard_records + low + np.arange(len(rows))
                    heads = np.ascontiguousarray(rows[:, : HEADER.itemsize]).view(HEADER)[:, 0]
                    ids = pa.array([r[HEADER.itemsize : HEADER.itemsize + int(n) * width].tobytes() for r, n in zip(rows, heads["n_ids"])], pa.binary())
                    found = pa.record_batch([
                        pa.array(slots), pa.array(heads["doc_id"]), pa.array(heads["sequence"].astype(np.int64)),
                        pa.array(heads["n_ids"].astype(np.int64)), ids], names=["slot", "doc_id", "sequence", "n_ids", "ids"])
                    yield found.filter(pa.array(slots >= start))

    files = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= start // shard_records)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(
        parse, "slot long, doc_id long, sequence long, n_ids long, ids binary")


def training_order_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode ``documents``, write their token ids in training order and list the records as read back.

    ``vocabulary`` defaults to that of ``byte_pairs``.  The shards stay in the work folder."""
    sizes = {"length": 512, "width": 2, "shard_records": 16_384}
    ids = saved(encoded_ids(read(spark, folder, "documents"), vocabulary or default_vocabulary()))
    target = work_dir(spark, "training-order", uuid.uuid4().hex)
    shards = f"{target}/shards"
    if not write_training_order(ids, shards, "training order", **sizes):
        return spark.createDataFrame([], "slot long, doc_id long, sequence long, n_ids long, ids_sha256 string")
    found = read_training_order(spark, shards, **sizes)
    return found.select("slot", "doc_id", "sequence", "n_ids", F.sha2("ids", 256).alias("ids_sha256"))
