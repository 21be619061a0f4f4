"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that occurs in ``edges`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node passes the smallest
    id it knows to its larger neighbours, then to its smaller ones.  The edge
    count never grows, and rounds grow with the logarithm of the longest path.
    Returns ``id`` and ``component``; ids without an edge to another id, and
    edges with a null end, are left out.
    """
    current = saved(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "components")
    state = _fingerprint(current)
    while state[0]:
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        outward = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = outward.groupBy("u").agg(F.min("v").alias("low"))
        inward = outward.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("edge"))
        current = saved(inward.select("edge.*").where("u != v").distinct(), "components")
        before, state = state, _fingerprint(current)
        if before == state:
            break
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
