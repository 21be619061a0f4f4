"""Global top-k and per-group top-n with explicit tie-breakers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: every partition
    keeps its own k best rows and only those reach the final merge, so the
    cost is one pass over the input plus k rows per partition.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, keys, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` best rows of each group by ``order`` with a 1-based rank.

    A ``row_number() <= n`` filter lets Spark insert a partial
    WindowGroupLimit before the shuffle, so even a group holding a third of
    all rows sends at most n rows per map task to its reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
