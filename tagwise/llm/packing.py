"""Packing documents into fixed-length sequences as a cutting-stock problem.

Documents longer than a sequence are cut into whole sequences and a rest.  The
histogram of piece lengths, which has a fixed number of classes however many
documents there are, goes to a linear program over patterns: ways to fill one
sequence.  New patterns come from a knapsack over the program's prices.  The
rounded pattern counts are then filled with documents by their rank in their
length class, on the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.subwords import SLICE_BYTES, subwords, vocabulary_file
from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import texts_of

#: Ids in a sequence, and the id that ends every document.
SEQUENCE, END = 2048, 1
#: Ids by which lengths are rounded up to classes.
STEP = 16
#: The program stops when no more than this share of the sequences could still be saved.
GAP = 0.002
#: Most patterns that the program tries; where it stops early, the rest is filled largest first.
ROUNDS = 1500
#: Rows that are ranked in one task.
RANKED_ROWS = 200_000


def _pieces(vocabulary: str, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords(vocabulary)
        for rows, data, offsets in texts_of(batches, most=SLICE_BYTES):
            ids, bounds = encoder.encode(data, offsets)
            row, start, length, crc, kept = [], [], [], [], []
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(END)).astype("<u4")
                for first in range(0, len(own), SEQUENCE):
                    piece = own[first:first + SEQUENCE]
                    row.append(i)
                    start.append(first)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    if with_ids:
                        kept.append(piece.astype(np.int32))
            out = {"doc_id": rows.column("doc_id").take(pa.array(row, pa.int64())).cast(pa.int64()), "start": pa.array(start, pa.int64()),
                   "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                   "doc_tokens": pa.array((np.diff(bounds) + 1)[row], pa.int64())}
            if with_ids:
                out["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.record_batch(out)
    return cut


def token_pieces(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``SEQUENCE`` ids of every document, in ``doc_id`` and ``start``."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_pieces(vocabulary, with_ids), schema)


def _best_pattern(prices: np.ndarray, splits: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence, where class c takes c units.

    A knapsack by dynamic programming: the best value of every amount of room
    with one piece, then with up to two, four and so on, by splitting the room in two.
    ``splits[w, a]`` is the room that remains of ``w`` after ``a``.
    """
    room = len(prices)
    values = [np.maximum.accumulate(np.concatenate([[0.0], prices]))]
    parts: list[np.ndarray] = []
    while True:
        options = np.where(splits < 0, -1.0, values[-1] + values[-1][splits])
        parts.append(options.argmax(axis=1))
        values.append(options.max(axis=1))
        if np.allclose(values[-1], values[-2], atol=1e-12):
            break
    pattern, rest = np.zeros(room, np.int64), [(len(parts), room)]
    while rest:
        level, space = rest.pop()
        if level:
            part = int(parts[level - 1][space])
            rest += [(level - 1, part), (level - 1, space - part)]
        elif values[0][space] > 0:
            pattern[int(np.searchsorted(values[0], values[0][space])) - 1] += 1
    return values[-1][room], pattern


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces are placed.

    ``demand[c - 1]`` counts the pieces of ``c`` units; a sequence has
    ``len(demand)`` units.  Column generation solves the relaxed program, its
    counts are rounded down, and the few pieces left over fill further patterns, largest first.
    """
    room = len(demand)
    splits = np.arange(room + 1)[:, None] - np.arange(room + 1)
    present = np.flatnonzero(demand)
    basis = np.zeros((len(present), len(present)))
    basis[np.arange(len(present)), np.arange(len(present))] = room // (present + 1)
    inverse, needed = np.diag(1 / np.diag(basis)) if len(present) else basis, demand[present].astype(float)
    amounts = inverse @ needed
    for _ in range(ROUNDS):
        prices = np.full(room, -1.0)
        prices[present] = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, splits)
        if value <= 1 + GAP:  # the optimum is at least the present count divided by this value
            break
        direction = inverse @ pattern[present]
        ratios = np.where(direction > 1e-9, np.maximum(amounts, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(np.argmin(ratios))
        basis[:, leaves] = pattern[present]
        row = inverse[leaves] / direction[leaves]
        inverse = inverse - np.outer(direction, row)
        inverse[leaves] = row
        amounts = inverse @ needed
    left = demand.astype(np.int64).copy()
    plan = []
    for column, amount in zip(basis.T, amounts):
        pattern = np.zeros(room, np.int64)
        pattern[present] = np.rint(column)
        count = int(min(np.floor(amount + 1e-6), *(left[pattern > 0] // pattern[pattern > 0])))
        if count > 0:
            plan.append((pattern, count))
            left -= count * pattern
    while left.any():
        pattern, space = np.zeros(room, np.int64), room
        for c in np.flatnonzero(left)[::-1]:
            pattern[c] = min(left[c], space // (c + 1))
            space -= pattern[c] * (c + 1)
        count = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, count))
        left -= count * pattern
    return plan


def _places(plan: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """Ranges of ranks per class, sorted: class and first rank, first sequence, and pieces per sequence."""
    rows, used, sequence = [], {}, 0
    for pattern, count in plan:
        for c in np.flatnonzero(pattern).tolist():
            rows.append((c + 1, used.get(c, 0), sequence, int(pattern[c])))
            used[c] = used.get(c, 0) + count * int(pattern[c])
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """A place in some sequence for every id of every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is a file as read by ``subwords``.  Each document ends with
    the id ``END``; a null text is only that.  Returns a row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Null ids and repeated rows are packed like
    any other row; other columns are ignored.
    """
    kind = F.ceil(F.col("length") / STEP).cast("long")
    pieces = saved(token_pieces(docs, vocabulary or vocabulary_file()).withColumn("kind", kind), "pieces")
    counts = {row.kind: row["count"] for row in pieces.groupBy("kind").count().collect()}
    demand = np.array([counts.get(c, 0) for c in range(1, SEQUENCE // STEP + 1)], np.int64)
    kinds, firsts, sequences, repeats = _places(plan_patterns(demand)) if demand.any() else [np.zeros(0, np.int64)] * 4

    buckets = max(1, -(-int(demand.max()) // RANKED_ROWS))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    earlier = Window.partitionBy("kind").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("kind", "bucket").count().select(
        "kind", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("kind", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(within) - 1).join(before, ["kind", "bucket"])

    def sequence(kind: pd.Series, rank: pd.Series) -> pd.Series:
        keys = (kinds << 44) + firsts
        at = np.searchsorted(keys, (kind.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.Series(sequences[at] + (rank.to_numpy() - firsts[at]) // repeats[at])
    placed = ranked.withColumn("sequence_id", F.pandas_udf(sequence, "long")("kind", F.col("before") + F.col("place")))
    filled = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "place").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(filled), F.lit(0)).cast("long").alias("offset"))


def packed_sequences(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` and the ``lengths`` of their pieces.

    ``docs`` must have unique, non-null ids, by which ids and places are joined.
    """
    ids = token_pieces(docs, vocabulary or vocabulary_file(), with_ids=True).select("doc_id", "start", "ids")
    pieces = pack(docs, vocabulary).join(ids, ["doc_id", "start"]).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("pieces"))
    return pieces.select("sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.length").alias("lengths"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack(read_table(spark, tables_dir, "documents"))
