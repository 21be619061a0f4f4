"""Intermediate tables in the shared folder, and groups of a sorted stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.session import new_run_folder


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    The written table cuts the lineage: a lost executor costs no more than
    the tasks that read the table, and later steps read only its columns.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key from batches in which equal keys lie together."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if pending is not None:
            table = pa.concat_tables([pending, table]).combine_chunks()
        if not len(table):
            continue
        change = np.zeros(len(table) - 1, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            change |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(change) + 1)]
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)
        pending = table.slice(edges[-1])
    if pending is not None and len(pending):
        yield pending


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """Bring equal keys together, sorted, for functions that stream over groups."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def block_pairs(members: DataFrame, group: str, size: int, most: int) -> DataFrame:
    """Deal groups of any size to tasks that each hold at most two blocks of about ``most`` rows.

    ``size`` names the column with the group's row count and ``row_hash`` a
    64-bit hash of the row's id.  A group of up to ``most`` rows stays whole.  A larger one is split
    into blocks and every two blocks meet once, so no pair of rows is missed.
    Adds ``pair``: rows of one (group, pair) belong together.
    """
    blocks = F.ceil(F.col(size) / F.lit(most)).cast("long")
    block = F.pmod(F.col("row_hash"), F.col("blocks"))
    partners = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                           lambda other: F.least(other, F.col("block")) * F.col("blocks")
                           + F.greatest(other, F.col("block")))
    pairs = F.when(F.col("blocks") <= 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.when(F.col("blocks") == 2, F.array(F.lit(1).cast("long"))).otherwise(
            F.array_remove(partners, F.col("block") * F.col("blocks") + F.col("block"))))
    return (members.withColumn("blocks", blocks).withColumn("block", block)
            .withColumn("pair", F.explode(pairs)).drop("blocks", "block", size, "row_hash"))
