"""Randomly rotated one-bit codes of vectors, and blocks of queries that meet blocks of rows.

A code keeps one bit per rotated component, its sign, and one correction
scalar: the alignment of the vector with its own sign vector.  What a code
leaves over is rotated anew and coded again, so every layer of codes shrinks the
remainder to about 0.6 of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries and rows that one task compares at most, on average, and tasks wanted for few rows.
QUERY_ROWS, DATA_ROWS, LEAST_BLOCKS = 1 << 14, 1 << 16, 16
#: Rows, and queries, whose estimates are held at a time.
PIECE_ROWS, PIECE_QUERIES = 1024, 1024


def rotations(dimension: int, layers: int, seed: int = 7) -> np.ndarray:
    """One random rotation per layer, the same in every process."""
    draws = np.random.default_rng(seed).normal(size=(layers, dimension, dimension))
    return np.linalg.qr(draws)[0] if dimension else draws


def encode(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs [row, layer, byte], alignments [row, layer] and lengths of the remainders [row]."""
    rest, bits, alignments = vectors, [], []
    for turn in turns:
        turned = rest @ turn
        signs = turned > 0
        bits.append(np.packbits(signs, axis=1, bitorder="little"))
        alignments.append(np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]))
        rest = rest - (np.where(signs, 1.0, -1.0) @ turn.T) * (alignments[-1] / np.sqrt(vectors.shape[1]))[:, None]
    return np.stack(bits, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1)


def decode(bits: np.ndarray, alignments: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The vectors that packed signs and alignments stand for."""
    dimension = turns.shape[1]
    total = np.zeros((len(bits), dimension))
    for layer, turn in enumerate(turns):
        signs = np.unpackbits(bits[:, layer], axis=1, count=dimension, bitorder="little") * 2.0 - 1.0
        total += (signs @ turn.T) * (alignments[:, layer] / np.sqrt(dimension))[:, None]
    return total


def binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows = np.ascontiguousarray(rows)
    size = rows.itemsize * int(np.prod(rows.shape[1:]))
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size)), pa.py_buffer(rows.tobytes())])


def matrix(column: pa.Array | pa.ChunkedArray, dtype, *shape: int) -> np.ndarray:
    """The matrix whose rows were written by :func:`binary`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def common_length(vectors: DataFrame) -> int:
    """The length that most embeddings have; the smallest of these if there are several, 0 if there are none."""
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    return lengths.n if lengths else 0


def usable_rows(batch: pa.RecordBatch, dimension: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Rows whose ``embedding`` has ``dimension`` finite components, and those as a matrix of doubles."""
    column = batch.column("embedding").cast(pa.list_(pa.float64()))
    rows = np.flatnonzero(np.diff(column.offsets.to_numpy()) == dimension) if dimension else np.zeros(0, int)
    rows = rows[column.is_valid().to_numpy(zero_copy_only=False)[rows]]
    batch = batch.take(pa.array(rows))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), dimension)
    fine = np.isfinite(values).all(axis=1)  # null components read as NaN
    return batch.filter(pa.array(fine)), values[fine]


def blocks_met(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Deal ``queries`` and ``rows`` (equal columns, ``number`` differs by row) so that each query meets each row once.

    Rows are dealt to blocks by their number; blocks of queries and blocks of rows
    form a grid, and each field of it is a ``task``.  ``is_row`` tells rows from
    queries.  Tasks are sorted, queries first, with both sides bounded.
    """
    across = -(-queries.count() // QUERY_ROWS) or 1
    total = rows.count()
    down = max(-(-total // DATA_ROWS), min(LEAST_BLOCKS, -(-total // 64)), 1)

    def dealt(side: DataFrame, own: int, other: int, is_row: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("number"), F.lit(own))
        others = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        task = F.col("other") * down + F.col("block") if is_row else F.col("block") * down + F.col("other")
        return side.withColumns({"block": block, "other": others}).select(
            task.alias("task"), F.lit(is_row).alias("is_row"), *side.columns)
    both = dealt(queries, across, down, False).union(dealt(rows, down, across, True))
    return both.repartition("task").sortWithinPartitions("task", "is_row")


def tasks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Yield (task, its queries, some of its rows) until all rows have met the queries of their task."""
    task, queries = None, []
    for batch in batches:
        numbers = batch.column("task").to_numpy()
        sides = batch.column("is_row").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (sides[1:] != sides[:-1])) + 1
        for a, b in zip([0, *edges], [*edges, len(batch)]):
            if a == b:
                continue
            piece = pa.Table.from_batches([batch.slice(a, b - a)])
            if numbers[a] != task:
                task, queries = int(numbers[a]), []
            if not sides[a]:
                queries.append(piece)
            elif queries:
                queries = [pa.concat_tables(queries)]
                for start in range(0, len(piece), PIECE_ROWS):
                    yield task, queries[0], piece.slice(start, PIECE_ROWS)


def best_of(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the first ``most`` entries of every group by score downwards, then id."""
    order = np.lexsort((ids, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < most]


def products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of chosen pairs of rows; equal rows give equal products wherever they lie."""
    parts = [(left[i[a:a + 65_536]] * right[j[a:a + 65_536]]).sum(axis=1) for a in range(0, len(i), 65_536)]
    return np.concatenate(parts) if parts else np.zeros(0, left.dtype)
