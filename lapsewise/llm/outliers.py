"""Quality rules on text statistics, and documents that are outliers in all of them together.

Each group of documents (by language and source) gets a centre and covariance
of least determinant: starting from medians, every pass keeps the share of
documents that are closest in Mahalanobis distance and estimates both again from
those alone, so a minority of odd documents can't shift the estimate.  Passes end
when the determinants no longer fall.  Every estimate is drawn towards that of its
language, the more so the fewer documents a group has.  All documents take part in
every pass; only sums per group are gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.llm.batches import SPACES, bounds, byte_codes, each_slice, find_words, ngrams, text_bytes
from lapsewise.llm.tables import read, saved

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8  # words
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_bytes"]
FEATURES = 5
KEPT_SHARE = 0.75  # of a group that its estimate rests on
LANGUAGE_WEIGHT = 200  # documents that the language's estimate counts for in each group's
LEAST_FALL = 0.01  # of the mean log-determinant; a smaller fall ends the passes
MOST_SENT = 100_000  # groups whose estimates go to every task; more are joined by group
CUT = 31.0  # squared distance that one in 100,000 draws of a 5-dimensional normal exceeds


def _covered(repeated: np.ndarray, size: int, count: int) -> np.ndarray:
    """Words inside any window marked in ``repeated``."""
    change = np.zeros(count + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, count), -1)
    return np.cumsum(change[:-1]) > 0


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which have an equal one before them."""
    _, first, place, count = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(values), bool)
    later[first] = False
    return count[place] > 1, later


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets, byte_codes(SPACES, fold_case=False))
    lines = find_words(data, offsets, byte_codes(b"\n", fold_case=False))
    edges, line_edges = bounds(words, batch.num_rows), bounds(lines, batch.num_rows)
    grams = ngrams(words.hash, REPEAT_WINDOW)
    # A line counts if a word begins in it.
    worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[offsets[1:]] - total[offsets[:-1]]

    is_space, is_symbol = np.zeros(256, bool), np.zeros(256, bool)
    is_space[list(SPACES)], is_symbol[list(SYMBOLS)] = True, True
    out = {
        "n_words": np.diff(edges),
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~is_space[data]),
        "n_symbols": per_text(is_symbol[data]),
        "n_upper": per_text((data >= 65) & (data <= 90)),
        "n_bytes": np.diff(offsets),
    }
    dup_lines, repeat_words, distinct = [], [], []
    for i in range(batch.num_rows):
        low, high = edges[i], edges[i + 1]
        own = slice(line_edges[i], line_edges[i + 1])
        dup_lines.append(int(_repeats(lines.hash[own][worded[own]])[1].sum()))
        distinct.append(len(np.unique(words.hash[low:high])))
        twice = _repeats(grams[low : high - REPEAT_WINDOW + 1])[0] if high - low > REPEAT_WINDOW else np.zeros(0, bool)
        repeat_words.append(int(_covered(twice, REPEAT_WINDOW, high - low).sum()) if twice.any() else 0)
    out |= {"n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "n_distinct_words": distinct}
    columns = [batch.column(c) for c in ("doc_id", "lang", "source")]
    return pa.record_batch(columns + [pa.array(out[c], pa.int64()) for c in STATS], names=["doc_id", "lang", "source", *STATS])


def _features() -> list:
    """Transformed statistics, each in units of the least spread that matters for quality."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(chars / words) / 0.15,
        F.sqrt(F.col("n_symbols") / chars) / 0.04,
        F.sqrt(F.col("n_upper") / chars) / 0.12,
        F.col("n_repeat_words") / words / 0.15,
        F.log((F.col("n_distinct_words") + 1) / F.pow(words + 1, 0.9)) / 0.25,
    ]


def _estimates(batches):
    """Centre, inverse covariance and log-determinant from a group's sums and those of its language."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            pull = LANGUAGE_WEIGHT / r["all_n"]
            sums, products = (np.array(r[c]) + pull * np.array(r[f"all_{c}"]) for c in ("sums", "products"))
            n = r["n"] + LANGUAGE_WEIGHT
            centre, square = sums / n, np.zeros((FEATURES, FEATURES))
            square[np.triu_indices(FEATURES)] = products / n
            square = square + square.T - np.diag(np.diag(square)) - np.outer(centre, centre)
            # One unit of spread is added, so statistics that hardly vary don't reject on a trifle.
            square += np.eye(FEATURES)
            rows.append((r["grp"], centre.tolist(), np.linalg.inv(square).ravel().tolist(), r["n"] * np.linalg.slogdet(square)[1]))
        kinds = [pa.string(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                              names=["grp", "centre", "inverse", "log_determinant"])


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group.  Up to MOST_SENT groups, rows stay where they are."""
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_SENT else groups, "grp")


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``d2``: each row's squared Mahalanobis distance from its group's centre."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(FEATURES)]
    d2 = sum(gap[i] * gap[j] * F.col("inverse")[i * FEATURES + j] for i in range(FEATURES) for j in range(FEATURES))
    return _joined(rows, estimates.select("grp", "centre", "inverse")).withColumn("d2", d2).drop("centre", "inverse")


def _quantile(column: str, share: float):
    return F.percentile_approx(column, share, 10_000)


def _least_determinant(rows: DataFrame) -> DataFrame:
    """Each document's ``distance`` under the least-determinant estimate of its group, in units of the median's."""
    x = [F.col("x")[i] for i in range(FEATURES)]
    of_language = Window.partitionBy("language")
    groups = saved(rows.groupBy("language", "grp").agg(F.count("*").alias("n")))
    count = groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Few languages: their medians are the start for all of their groups.
    middle = rows.groupBy("language").agg(F.array(*[F.percentile_approx(c, 0.5, 10_000) for c in x]).alias("centre"))
    spread = rows.join(F.broadcast(middle), "language").groupBy("language").agg(F.first("centre").alias("centre"), F.array(*[
        1 / (F.lit(1.0) + 2.2 * F.pow(F.percentile_approx(F.abs(c - F.col("centre")[i]), 0.5, 10_000), 2)) for i, c in enumerate(x)]).alias("scale"))
    inverse = F.array(*[F.col("scale")[i] if i == j else F.lit(0.0) for i in range(FEATURES) for j in range(FEATURES)])
    estimates, before = saved(groups.join(F.broadcast(spread), "language").select("grp", "centre", inverse.alias("inverse"))), None
    while True:
        near = _distances(rows, estimates)
        cut = saved(near.groupBy("grp").agg(_quantile("d2", KEPT_SHARE).alias("cut")))
        sums = _joined(near, cut).where("d2 <= cut").groupBy("language", "grp").agg(
            F.count("*").alias("n"), *map(F.sum, x), *[F.sum(x[i] * x[j]) for i in range(FEATURES) for j in range(i, FEATURES)])
        names = [f"s{i}" for i in range(len(sums.columns) - 3)]
        sums = sums.toDF("language", "grp", "n", *names)
        total = [F.sum(c).over(of_language) for c in names]
        sums = sums.select("grp", "n", F.array(*names[:FEATURES]).alias("sums"), F.array(*names[FEATURES:]).alias("products"),
                           F.sum("n").over(of_language).alias("all_n"), F.array(*total[:FEATURES]).alias("all_sums"),
                           F.array(*total[FEATURES:]).alias("all_products"))
        found = saved(sums.mapInArrow(_estimates, "grp string, centre array<double>, inverse array<double>, log_determinant double"))
        now = found.agg(F.sum("log_determinant")).first()[0]
        if now is None or (before is not None and now > before - LEAST_FALL * count):
            break
        estimates, before = found, now
    found = _distances(rows, estimates)
    typical = 4.351  # median of the chi-squared distribution with 5 degrees of freedom
    medians = found.groupBy("language", "grp").agg(_quantile("d2", 0.5).alias("median"), F.count("*").alias("n"))
    common = F.sum(F.col("median") * F.col("n")).over(of_language) / F.sum("n").over(of_language)
    unit = (F.col("n") * F.col("median") + LANGUAGE_WEIGHT * common) / (F.col("n") + LANGUAGE_WEIGHT)
    units = saved(medians.select("grp", F.greatest(unit, F.lit(typical)).alias("unit")))
    return _joined(found, units).withColumn("distance", F.col("d2") * typical / F.col("unit"))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Text statistics, fixed rules and the multivariate outlier verdict of each document.

    Returns one row per input row: ``doc_id``, ``STATS``, ``base_failed`` (under
    20 words, or over 30 % of the words in repeated 8-word windows),
    ``distance`` (squared, from the centre of the document's group; null if the
    rules fail) and ``kept``.  Null and empty texts have no words and fail.
    Null languages and sources are groups of their own, repeated rows count
    each time, and other columns are ignored.
    """
    given = documents.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("text", "lang", "source")])
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATS)
    rows = given.mapInArrow(each_slice(_statistics), schema)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = saved(rows.withColumn("base_failed", failed).withColumn("x", F.array(*_features())))
    judged = rows.where("not base_failed")
    judged = judged.withColumns({"language": F.to_json(F.array("lang")), "grp": F.to_json(F.array("lang", "source"))})
    judged = _least_determinant(judged).select("doc_id", *STATS, "base_failed", "distance")
    rest = rows.where("base_failed").select("doc_id", *STATS, "base_failed", F.lit(None).cast("double").alias("distance"))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUT)
    return judged.union(rest).withColumn("kept", kept)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for ``documents``."""
    found = quality_rules(read(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "distance")
