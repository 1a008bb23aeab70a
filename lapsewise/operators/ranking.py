"""Exact ranks without moving all rows into one task.

A window with no ``partitionBy`` sorts every row in a single partition.
Instead:

* ``nth_values`` turns each value into a whole number of the same order and
  finds the wanted one 16 bits at a time: four passes, each of which counts the
  rows per next 16 bits (combined on the map side).  All groups are searched
  together, and the counts that reach the driver have at most 65,536 rows a group.
* ``cumulative_sums`` range-partitions rows by the order column, totals each
  range, and adds the totals of earlier ranges to a running sum computed
  inside each range.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir

DIGIT_BITS = 16


def number_of(values: np.ndarray) -> np.ndarray:
    """Whole numbers that sort as the given doubles do; the same step leads back."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(2 ** 63 - 1))


@F.pandas_udf(T.LongType())
def ordered_number(values: pd.Series) -> pd.Series:
    return pd.Series(number_of(values.to_numpy(np.float64) + 0.0))  # -0.0 becomes 0.0


def nth_values(df: DataFrame, column: str, positions: dict, group: str | None = None) -> dict:
    """Per group, the value at its 0-based position in ascending order (ties repeat, nulls are ignored).

    ``positions`` maps each value of ``group`` to its position; without a group its only key is None.
    ``column`` holds doubles or whole numbers."""
    exact = dict(df.dtypes)[column] in ("double", "float")
    key = ordered_number(F.col(column).cast("double")) if exact else F.col(column).cast("long")
    rows = df.where(F.col(column).isNotNull()).select((F.col(group) if group else F.lit(None).cast("int")).alias("g"),
                                                      key.alias("key"))
    found, left = dict.fromkeys(positions, 0), dict(positions)
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        candidate = F.lit(False)
        for g, prefix in found.items():
            same = F.shiftright("key", shift + DIGIT_BITS) == prefix if shift + DIGIT_BITS < 64 else F.lit(True)
            candidate = candidate | (F.col("g").eqNullSafe(F.lit(g)) & same)
        counts = rows.where(candidate).groupBy("g", F.shiftright("key", shift).alias("digits")).count()
        open_groups = set(positions)
        for row in sorted(counts.collect(), key=lambda r: r["digits"]):
            g = row["g"]
            if g in open_groups and left[g] < row["count"]:
                found[g] = row["digits"]
                open_groups.remove(g)
            elif g in open_groups:
                left[g] -= row["count"]
        if open_groups:
            raise ValueError(f"positions outside their groups: { {g: positions[g] for g in open_groups} }")
    if exact:
        return {g: float(number_of(np.array([n]).view(np.float64)).view(np.float64)[0]) for g, n in found.items()}
    return found


def kth_smallest(df: DataFrame, column: str, k: int) -> float:
    """The value at 0-based position ``k`` of ``column`` in ascending order
    (ties repeat, nulls are ignored)."""
    return nth_values(df, column, {None: k})[None]


def kth_largest(df: DataFrame, column: str, k: int, n: int | None = None) -> float:
    """The value at 0-based position ``k`` in descending order."""
    if n is None:
        n = df.where(F.col(column).isNotNull()).count()
    return kth_smallest(df, column, n - 1 - k)


def approx_kth_largest(df: DataFrame, column: str, k: int, n: int, rank_error: float) -> float:
    """A value whose descending rank is within ``rank_error * n`` of ``k``."""
    accuracy = int(max(10_000, math.ceil(10 / rank_error)))
    j = n - 1 - k
    return df.agg(F.percentile_approx(column, (j + 0.5) / n, accuracy)).first()[0]


def cumulative_sums(df: DataFrame, group_cols: list, order_col: str, value_cols: list,
                    n_ranges: int | None = None) -> DataFrame:
    """Adds ``cum_<v>``: the sum of ``v`` over rows of the same group whose
    ``order_col`` is lower or equal in row order (ascending, inclusive).

    Rows should be unique per (group, order value); ties in the order column
    are summed in an arbitrary but consistent order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if n_ranges is None:
        n_ranges = max(1, spark.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n_ranges, *group_cols, order_col)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(*group_cols, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_range",
                            *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}")
                              for v in value_cols])
    running = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(F.broadcast(offsets), [*group_cols, "_range"])
    return joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(running)).alias(f"cum_{v}")
                                        for v in value_cols])
