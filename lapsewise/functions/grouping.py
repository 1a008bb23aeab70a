"""Pick one row per key without a window.

``min``/``max`` over a struct is an ordinary aggregate, so Spark combines
partial results on the map side before the shuffle; a hot key therefore
never moves all of its rows to one task, unlike ``row_number()`` over a
window, which must sort every row of the key in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key, order, columns, largest: bool = False) -> DataFrame:
    """The row of each key that sorts first by ``order``.

    ``order`` lists ``(column, nulls_last)`` pairs compared in turn, ascending
    (descending when ``largest``; then nulls compare lowest).  ``columns`` are
    the values returned from the chosen row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = []
    for i, (name, nulls_last) in enumerate(order):
        if nulls_last:
            parts.append(F.col(name).isNull().alias(f"_n{i}"))
        parts.append(F.col(name).alias(f"_o{i}"))
    parts += [F.col(c).alias(c) for c in columns]
    pick = F.max if largest else F.min
    chosen = df.groupBy(*keys).agg(pick(F.struct(*parts)).alias("_row"))
    return chosen.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
