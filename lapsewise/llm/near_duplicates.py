"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is the set of its distinct word shingles.  Each set gets a sketch of
``bins`` minima: in round ``i`` every shingle is thrown into one hashed bin (in
the last ``bins`` rounds all go to a fixed bin), earlier rounds win, and the
rounds end once no bin is empty.  So every coordinate fills, and the share of
equal coordinates is concentrated around the Jaccard similarity.

Sets that agree on all coordinates of a band are candidates.  A bucket isn't
expanded into pairs.  Its members are first compared with one leader, and the
links are joined into components.  Members outside the leader's component are
then compared with all others inside tasks, in tiles of bounded size: first by
their sketches, then, where those are alike, by their full sets.  A tile returns
only links that join components, so no result grows with the square of a group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.batches import SPACES, bounds, byte_codes, each_slice, find_words, mix, ngrams, text_bytes
from lapsewise.llm.components import connected_components
from lapsewise.llm.tables import read, saved

BANDS, ROWS_PER_BAND = 32, 4
ALIKE = 0.55  # share of equal bins; at a similarity of 0.8, about one pair in 1e9 has fewer
BLOCK_BYTES = 4 << 20  # a tile compares two blocks of this size
MEMBER_BYTES = 2048  # added to the size of each member, so that a block holds 2048 at most


def shingle_sets(column: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, byte_codes(SPACES, fold_case=True))
    edges, grams = bounds(words, len(column)), ngrams(words.hash, shingle)
    sets = []
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low >= shingle:
            sets.append(np.unique(grams[low : high - shingle + 1]))
        else:
            sets.append(ngrams(words.hash[low:high], high - low, seed=1) if high > low else grams[:0])
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` minima per non-empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    minima = np.full((len(sets), bins), np.iinfo(np.uint64).max)
    for turn in range(2 * bins):
        value = mix(items, seed=100 + turn)
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        ranked = (value >> np.uint64(10)) | np.uint64(turn << 54)
        np.minimum.at(minima.reshape(-1), owner * bins + place, ranked)
        open_sets = (minima == np.iinfo(np.uint64).max).any(axis=1)
        if not open_sets.any():
            break
        still = open_sets[owner]
        owner, items = owner[still], items[still]
    return minima


def _sketch_batch(shingle: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle)
        full = [i for i, s in enumerate(sets) if len(s)]
        keys: list = [None] * len(sets)
        bands: list = [None] * len(sets)
        sketch: list = [None] * len(sets)
        if full:
            minima = sketches([sets[i] for i in full], BANDS * ROWS_PER_BAND)
            band = np.zeros((len(full), BANDS), np.uint64)
            for k in range(ROWS_PER_BAND):
                band = mix(band + minima[:, k::ROWS_PER_BAND], seed=k)
            band = band.astype(np.int64)
            short = minima.astype(np.uint8)
            for at, i in enumerate(full):
                keys[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                bands[i], sketch[i] = band[at], short[at].tobytes()
        return pa.record_batch([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(keys, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())),
            pa.array(sketch, pa.binary()),
        ], names=["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    return each_slice(work)


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))[0].reshape(len(column), -1)


def _alike(batches):
    """Keep the pairs whose sketches are alike."""
    for batch in batches:
        if batch.num_rows:
            a, b = (_sketch_rows(batch.column(x)) for x in ("sketch_a", "sketch_b"))
            same = (a == b).mean(axis=1) >= ALIKE
            yield batch.filter(pa.array(same)).select(["a", "b"])


def _similar_batch(shingle: int, percent: int):
    """Keep the pairs whose full sets have the wanted Jaccard similarity."""

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts, place = part.column("text_a").dictionary_encode(), {}
                left_sets = shingle_sets(texts.dictionary, shingle)
                left = [left_sets[i] for i in texts.indices.to_pylist()]
                right = shingle_sets(part.column("text_b"), shingle)
                keep = []
                for a, b in zip(left, right):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return run


def _each_tile(batches):
    """The key and the members of each tile; ``rest`` are those outside the leader's component."""
    for batch in batches:
        for i in range(batch.num_rows):
            leader, main = batch.column("leader")[i].as_py(), batch.column("main")[i].as_py()
            node, component, data = batch.column("members")[i].values.flatten()
            component = component.to_numpy()
            yield leader, main, node.to_numpy(), component, np.flatnonzero(component != main), data


def _alike_members(batches):
    """The members whose sketch is like that of a member of another component."""
    for leader, main, node, component, rest, data in _each_tile(batches):
        sketch, found = _sketch_rows(data), np.zeros(len(node), bool)
        step = max(1, (16 << 20) // sketch.size)
        for low in range(0, len(rest), step):
            some = rest[low : low + step]
            near = (sketch[some, None] == sketch[None]).mean(axis=2) >= ALIKE
            near &= component[some, None] != component[None]
            found[some] |= near.any(axis=1)
            found |= near.any(axis=0)
        size = int(found.sum())
        yield pa.record_batch(
            [pa.array([leader] * size, pa.int64()), pa.array([main] * size, pa.int64()), pa.array(node[found]), pa.array(component[found])],
            names=["leader", "main", "node", "component"])


def shared_sizes(sets: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """The intersection size of each ``chosen`` set with every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    common = count[code] > 1
    owner, code = owner[common], (np.cumsum(count > 1) - 1)[code[common]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared, step = np.zeros((len(chosen), len(sets)), np.float32), 2048
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        part = slice(*np.searchsorted(code, [low, low + step]))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[part], code[part] - low] = 1
        shared += holds[chosen] @ holds.T
    return shared.astype(np.int64)


def _joining_links(shingle: int, percent: int):
    """Links between similar members, one for each two components that they join."""

    def run(batches):
        for _, _, node, component, rest, data in _each_tile(batches):
            sets = shingle_sets(data, shingle)
            size, label, links = np.array([len(s) for s in sets]), component.copy(), []
            for i, both in zip(rest, shared_sizes(sets, rest)):
                near = np.flatnonzero(100 * both >= percent * (size[i] + size - both))
                for j in near:
                    if label[j] != label[i]:
                        links.append((node[i], node[j]))
                        label[label == label[j]] = label[i]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of each document.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links of at least ``percent`` % Jaccard similarity
    reach) and ``kept`` (the row's id is the component's).  Words are cut at
    ASCII white space, with A-Z in lower case.  Null and empty texts, and rows
    without an id, are linked with nothing and kept.  Repeated rows and equal
    texts share a component; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch binary"
    rows = saved(texts.mapInArrow(_sketch_batch(shingle), schema))
    # Documents with equal sets are one node, named by the smallest id.
    named = rows.where("set_id is not null and doc_id is not null")
    nodes = saved(named.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    members = members.select(F.xxhash64("band", "key").alias("bucket"), "node").distinct()
    component = _linked_components(_crowded(members), nodes.select("node", "sketch"), texts, shingle, percent)
    nodes = saved(nodes.select("set_id", "node").join(component, "node", "left"))
    found = rows.drop("bands", "sketch").join(nodes, "set_id", "left")
    found = found.withColumn("component_id", F.coalesce("component", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _crowded(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one."""
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return saved(members.join(crowded.select("bucket"), "bucket"))


def _tiles(members: DataFrame, data: str) -> DataFrame:
    """Deal the members of each leader to tiles of bounded size.

    Each member outside the leader's component (``main``) meets every other
    member in one tile at least.  Left out are groups without such a member, and
    those that hold only one besides the leader, whose pairs are known."""
    rest, weight = F.col("component") != F.col("main"), F.octet_length(data) + MEMBER_BYTES
    blocks = lambda size: F.ceil(F.sum(size) / BLOCK_BYTES).cast("int")
    cuts = members.groupBy("leader").agg(F.count_if(F.col("node") != F.col("leader")).alias("others"), blocks(weight).alias("columns"), blocks(F.when(rest, weight)).alias("rows"))
    dealt = members.join(cuts.where("others > 1 and rows > 0").drop("others"), "leader")
    row, column = F.expr("int(pmod(xxhash64(node), rows))"), F.expr("int(pmod(xxhash64(node, 1), columns))")
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("row"), column.alias("column")))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda i: F.struct(row.alias("row"), i.alias("column")))
    dealt = dealt.withColumn("tile", F.explode(F.when(rest, F.array_union(down, across)).otherwise(down)))
    return dealt.groupBy("leader", "main", "tile").agg(F.collect_list(F.struct("node", "component", F.col(data).alias("data"))).alias("members"))


def _linked_components(members: DataFrame, sketch: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Components of the links between ``node``s that share a ``bucket``.

    The leader of a bucket is its member with the lowest hash.  Buckets with the
    same leader form one group, so a family of copies that meets in many buckets
    is compared in a few groups only."""
    leader = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("leader"))
    groups = saved(members.join(leader, "bucket").select("leader", "node").distinct())
    pairs = groups.where("leader <> node").toDF("a", "b")
    pairs = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b").mapInArrow(_alike, "a long, b long")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = saved(both.mapInArrow(_similar_batch(shingle, percent), "a long, b long"))

    component = connected_components(links)
    groups = groups.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = component.toDF("leader", "main")
    groups = groups.join(main, "leader", "left").withColumn("main", F.coalesce("main", "leader"))
    alike = _tiles(groups.join(sketch, "node"), "sketch").mapInArrow(_alike_members, "leader long, main long, node long, component long")
    alike = saved(alike.distinct()).join(texts.toDF("node", "text"), "node")
    more = _tiles(alike, "text").mapInArrow(_joining_links(shingle, percent), "a long, b long")
    return connected_components(links.union(more))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on pairs of neighbouring words."""
    return near_duplicates(read(spark, folder, "documents"), shingle=2)
