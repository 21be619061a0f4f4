"""Near-duplicate vectors by an exact metric range join.

Pivots partition the unit vectors into cells.  A vector within reach of the
border to another cell is copied there, so that every vector finds all its
partners in its own cell, and cells join independently.  Equal vectors are one
row with a count, so copies cost nothing further.  How much is copied depends on the
data: vectors in clusters stay in a few cells, while directions without any
clusters reach every cell, and the join then compares all vectors in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.llm.tables import read_table, saved, sorted_groups
from tagwise.llm.words import mix

#: Vectors of a cell, and of its partners, that are compared at a time.
BLOCK_ROWS = 4096
#: Most pivots, and vectors drawn per pivot to choose them from.
PIVOTS, DRAWN = 512, 16


def _parsed(dimension: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.array(v, float) if v is not None and len(v) == dimension and None not in v else None
                    for v in batch.column("embedding").to_pylist()]
            kept = [v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None for v in kept]
            digests = [xxhash.xxh3_128_digest(v) if v else None for v in kept]
            yield pa.record_batch({"vec_id": batch.column("vec_id").cast(pa.int64()), "digest": pa.array(digests, pa.binary()),
                                   "vector": pa.array(kept, pa.binary())})
    return parse


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    vectors = np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spread(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots far from each other: each next one is the sampled vector least like those chosen."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _cells(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = _unit(batch.column("vector")) @ pivots.T
                yield pa.record_batch({"cell": pa.array(near.argmax(axis=1)), "nearness": pa.array(near.max(axis=1))})
    return run


def _dealt(pivots: np.ndarray, blocks: np.ndarray, radius: np.ndarray, angle: float, parts: int):
    """Send each vector to its own block of its cell, and as a partner to every block that it may reach."""
    reach = 2 * math.sin(angle / 2)
    apart = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    first = np.concatenate([[0], np.cumsum(blocks)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                near = _unit(batch.column("vector")) @ pivots.T
                own = near.argmax(axis=1)
                border = near.max(axis=1)[:, None] - near <= reach * apart[own] + 1e-9
                border &= np.arccos(np.clip(near, -1, 1)) <= radius + angle + 1e-6
                draw = mix(batch.column("rep").to_numpy().view(np.uint64))
                home = first[own] + (draw % blocks[own].astype(np.uint64)).astype(np.int64)
                row, cell = np.nonzero(border)
                times = blocks[cell]
                inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                rows = np.concatenate([np.arange(len(batch)), np.repeat(row, times)])
                task = np.concatenate([home, np.repeat(first[cell], times) + inner])
                part = np.concatenate([np.zeros(len(batch), np.int64), 1 + (draw[np.repeat(row, times)] % np.uint64(parts)).astype(np.int64)])
                for a in range(0, len(rows), 10_000):
                    yield pa.record_batch([pa.array(task[a:a + 10_000]), pa.array(part[a:a + 10_000]),
                                           *batch.take(pa.array(rows[a:a + 10_000])).select(["rep", "copies", "vector"]).columns],
                                          names=["task", "part", "rep", "copies", "vector"])
    return run


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[list, list]:
    """Edges that join connected rows and columns to the first row of their component."""
    a, b = [], []
    rows, columns = linked.any(axis=1), np.ones(len(right), bool)
    for i in np.flatnonzero(rows):
        if not rows[i]:
            continue
        frontier = np.array([i])
        rows[i] = False
        while len(frontier):
            reached = np.flatnonzero(linked[frontier].any(axis=0) & columns)
            columns[reached] = False
            frontier = np.flatnonzero(linked[:, reached].any(axis=1) & rows)
            rows[frontier] = False
            b += [*right[reached], *left[frontier]]
        a += [left[i]] * (len(b) - len(a))
    return a, b


def _joined(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = None
        for group in sorted_groups(batches, ["task", "part"]):
            ids, vectors = group.column("rep").to_numpy(), _unit(group.column("vector"))
            if group.column("part")[0].as_py() == 0:
                task, home, home_vectors = group.column("task")[0].as_py(), ids, vectors
                continue
            if group.column("task")[0].as_py() != task:
                continue  # partners of a block that is empty
            cosine = home_vectors.astype(np.float32) @ vectors.astype(np.float32).T
            linked = cosine >= least
            i, j = np.nonzero(np.abs(cosine - np.float32(least)) < 1e-4)
            linked[i, j] = np.einsum("ij,ij->i", home_vectors[i], vectors[j]) >= least
            counts = linked @ group.column("copies").to_numpy().astype(np.float64)
            i, j = np.nonzero(linked)
            linked[i[home[i] == ids[j]], j[home[i] == ids[j]]] = False
            a, b = _forest(linked, home, ids)
            found = np.flatnonzero(counts)
            yield pa.record_batch({"a": pa.array([*home[found], *a], pa.int64()), "b": pa.array([None] * len(found) + b, pa.int64()),
                                   "links": pa.array([*counts[found].astype(np.int64), *[None] * len(a)], pa.int64())})
    return run


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links with a cosine of at least ``least`` among all rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns per row ``vec_id``, ``n_links`` (other rows linked to it, copies
    included), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is its own).  Vectors that are null or zero, hold null or
    non-finite components, or have another length than most, link with nothing.
    Rows with a null id take part in no link and are kept.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    rows = saved(vectors.select("vec_id", "embedding").mapInArrow(
        _parsed(lengths.n if lengths else 0), "vec_id long, digest binary, vector binary"), "vectors")
    usable = rows.where("digest is not null and vec_id is not null")
    classes = usable.groupBy("digest").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    distinct = saved(classes.join(usable.select(F.col("vec_id").alias("rep"), "vector").dropDuplicates(["rep"]), "rep")
                     .select("rep", "copies", "vector"), "distinct")
    count = distinct.count()
    if count:
        wanted = min(PIVOTS, math.ceil(count / BLOCK_ROWS))
        drawn = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(max(1, count // (wanted * DRAWN)))) == 0).orderBy("rep").limit(4 * wanted * DRAWN)
        sample = drawn.select("vector").toArrow()
        pivots = _spread(_unit((sample if len(sample) else distinct.limit(1).select("vector").toArrow()).column("vector")), wanted)
        cells = distinct.select("vector").mapInArrow(_cells(pivots), "cell long, nearness double").groupBy("cell").agg(
            F.count("*").alias("n"), F.min("nearness").alias("nearness")).collect()
        blocks, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
        for cell in cells:
            blocks[cell.cell], radius[cell.cell] = math.ceil(cell.n / BLOCK_ROWS), math.acos(max(-1, min(1, cell.nearness)))
        dealt = distinct.mapInArrow(_dealt(pivots, blocks, radius, math.acos(least), math.ceil(count / BLOCK_ROWS)),
                                    "task long, part long, rep long, copies long, vector binary")
        found = saved(dealt.repartition("task").sortWithinPartitions("task", "part")
                      .mapInArrow(_joined(least), "a long, b long, links long"), "vector-links")
    else:
        found = spark.createDataFrame([], "a long, b long, links long")
    links = found.where("links is not null").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b")).select(F.col("id").alias("rep"), "component")
    labels = classes.join(links, "rep", "left").join(components, "rep", "left").select(
        "digest", "links", F.coalesce("component", "rep").alias("component"))
    linked = F.col("vec_id").isNotNull() & F.col("links").isNotNull()
    return (rows.select("vec_id", "digest").join(labels, "digest", "left").select(
        "vec_id", F.when(linked, F.col("links") - 1).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True))))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings at a cosine of 0.9."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"), 0.9)
