"""Where a pattern matches in a text, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # sizes summed up in one go, so that many matches don't cost their square


def running_sums(sizes: Column) -> Column:
    """The sums of the first 1, 2, ... entries of an array of numbers."""
    zero = F.lit(0).cast("long")

    def sums(values: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("all"), zero.alias("sum"))
        return F.aggregate(values, start, lambda a, x: F.struct(
            F.concat(a["all"], F.array(a["sum"] + x)).alias("all"), (a["sum"] + x).alias("sum")), lambda a: a["all"])

    def in_blocks(values: Column) -> Column:
        steps = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        return F.transform(steps, lambda i: sums(F.slice(values, i, BLOCK)))

    def joined(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.zip_with(blocks, before, lambda b, s: F.transform(b, lambda x: x + s - F.element_at(b, -1))))

    # The one-entry arrays hold values that are used twice, so that they are computed once.
    blocked = F.transform(F.array(sizes), in_blocks)
    return F.when(F.size(sizes) > 0, F.transform(blocked, joined)[0]).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: ``start``, ``end`` (characters, end exclusive), ``value`` and the ``gap`` before.

    Null if there is none: most texts then cost a single search."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    pieces = F.filter(pieces, lambda p: p["value"].isNotNull())

    def placed(found: Column) -> Column:
        ends = running_sums(F.transform(found, lambda p: (F.length(p["gap"]) + F.length(p["value"])).cast("long")))
        return F.zip_with(found, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), p["gap"].alias("gap")))

    return F.when(text.rlike(pattern), F.transform(F.array(pieces), placed)[0])


def listed(spans: Column) -> Column:
    """Spans (``kind``, ``start``, ``end``) as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
