"""Positions of rows in one global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.session import checkpoint


def with_place(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, the position from 0 of each row when all rows are sorted by ``order``.

    Rows are cut into ranges and numbered within each range; the sizes of the
    ranges before it, one number per range, give the rest.  No task sees more
    than one range, so ``order`` should end in columns that tell rows apart.
    """
    ranges = checkpoint(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_number", number).join(F.broadcast(before), "_range")
            .withColumn("place", F.col("_before") + F.col("_number") - 1)
            .drop("_range", "_before", "_number"))
