"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

Every vector is kept with a few layers of packed sign bits and their correction
scalars.  A block of queries estimates its inner products with a block of rows
from the codes; only rows whose estimate, widened by its error bound, can still reach a query's nearest
ones are ranked again by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm import bit_codes as bc
from tagwise.llm.tables import read_table, saved

#: Layers of codes, and standard deviations of an estimate that its error bound allows.
LAYERS, DEVIATIONS = 4, 4.0

CODED = "number long, vec_id long, vector binary, bits binary, alignments binary, remainder double"


def _coded(dimension: int):
    turns = bc.rotations(dimension, LAYERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = bc.usable_rows(batch, dimension)
            rows, vectors = rows.filter(pa.array(vectors.any(axis=1))), vectors[vectors.any(axis=1)]
            bits, alignments, remainder = bc.encode(vectors, turns)
            yield pa.record_batch([rows.column("number"), rows.column("vec_id").cast(pa.int64()), bc.binary(vectors),
                                   bc.binary(bits), bc.binary(alignments), pa.array(remainder)],
                                  names=["number", "vec_id", "vector", "bits", "alignments", "remainder"])
    return run


def _searched(dimension: int, most: int):
    turns = bc.rotations(dimension, LAYERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for task, queries, rows in bc.tasks_of(batches):
            if task != current:
                if current is not None:
                    yield found(numbers, best)
                current, numbers = task, queries.column("number").to_numpy()
                wanted = bc.matrix(queries.column("vector"), float, dimension)
                spread = DEVIATIONS * np.linalg.norm(wanted, axis=1) / np.sqrt(max(dimension - 1, 1))
                best = np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)  # query, score, id
                least = np.full(len(wanted), -np.inf)
            vectors, ids = bc.matrix(rows.column("vector"), float, dimension), rows.column("vec_id").to_numpy()
            coded = bc.decode(bc.matrix(rows.column("bits"), np.uint8, LAYERS, -(-dimension // 8)),
                              bc.matrix(rows.column("alignments"), float, LAYERS), turns)
            remainder, own = rows.column("remainder").to_numpy(), rows.column("number").to_numpy()
            for a in range(0, len(wanted), bc.PIECE_QUERIES):
                part = slice(a, a + bc.PIECE_QUERIES)
                estimate = wanted[part] @ coded.T
                estimate[numbers[part, None] == own] = -np.inf
                error = spread[part, None] * remainder
                if len(rows) > most:
                    least[part] = np.maximum(least[part], np.partition(estimate - error, -most, axis=1)[:, -most])
                query, row = np.nonzero((estimate + error >= least[part, None]) & (estimate > -np.inf))
                best = [np.concatenate(pair) for pair in zip(
                    best, (query + a, bc.products(wanted[part], vectors, query, row), ids[row]))]
            keep = bc.best_of(*best, most)
            best = [column[keep] for column in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(wanted)) == most)
            lowest = np.full(len(wanted), np.inf)
            np.minimum.at(lowest, best[0], best[1])
            least[full] = np.maximum(least[full], lowest[full])
        if current is not None:
            yield found(numbers, best)

    def found(numbers, best) -> pa.RecordBatch:
        return pa.record_batch({"number": numbers[best[0]], "vec_id": best[2], "score": best[1]})
    return run


def nearest_vectors(vectors: DataFrame, wanted: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest inner products with each query.

    ``wanted`` holds the ``vec_id`` of the rows that are queries.  Every other row is a candidate,
    whatever its id, so repeated rows are found as rows of their own and each
    repeated query has its own result.  Rows without an id, and vectors that are null or
    zero, hold null or non-finite components, or have another length than most, take no
    part.  Returns ``query_id``, ``rank`` from 1 (ties: smaller ids first), ``vec_id`` and ``score``,
    the inner product in double precision.  Other columns are ignored.
    """
    dimension = bc.common_length(vectors)
    numbered = vectors.where("vec_id is not null").select(
        F.monotonically_increasing_id().alias("number"), "vec_id", "embedding")
    coded = saved(numbered.mapInArrow(_coded(dimension), CODED), "coded-vectors")
    queries = saved(coded.join(wanted.select("vec_id").distinct(), "vec_id", "left_semi").select(*coded.columns), "queries")
    found = bc.blocks_met(queries, coded).mapInArrow(_searched(dimension, most), "number long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= most)
            .join(queries.select("number", F.col("vec_id").alias("query_id")), "number")
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
