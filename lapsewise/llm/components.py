"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is joined to) for links ``a``, ``b``.

    Every pass hangs each node's larger neighbours, then its smaller ones, on
    the smallest node around it, until only stars are left: a logarithmic
    number of joins.  The smallest node of a component has no row of its own.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges, before = saved(edges.where("node <> component").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        outward = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        outward = outward.distinct()
        lowest = outward.groupBy("node").agg(F.min("other").alias("low"))
        inward = outward.join(lowest, "node").where("other > low").select(F.col("other"), "low")
        edges = saved(inward.union(lowest).toDF("node", "component").distinct())
