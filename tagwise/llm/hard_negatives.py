"""Hard negatives for contrastive training, by intervals around one-bit code estimates.

Vectors become integers, so that scores are exact.  Rows keep packed sign bits of randomly
rotated components with their alignments; queries are cut into bit planes in the same rotations.
Counting the bits that they share estimates a score, and the Cauchy-Schwarz inequality bounds
what both left out, so that no score lies outside its interval.  Only pairs whose
interval can still matter are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm import bit_codes as bc
from tagwise.llm.tables import saved

#: Layers of codes per row, and bit planes per layer of a query.
LAYERS, PLANES = 5, 8
#: Integer steps per unit of a component, and the component from which scores might not fit a long.
STEPS, TOO_LARGE = 256, 2.0 ** 20
#: Shares of the positive's score, in percent, between which a negative is hard.
EASIEST, HARDEST = 30, 90

CODED = "number long, vec_id long, label long, vector binary, bits binary, alignments binary, remainder double"


def _coded(dimension: int):
    turns = bc.rotations(dimension, LAYERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = bc.usable_rows(batch, dimension)
            small = (np.abs(vectors) < TOO_LARGE).all(axis=1)
            rows, vectors = rows.filter(pa.array(small)), np.floor(STEPS * vectors[small])
            bits, alignments, remainder = bc.encode(vectors, turns)
            yield pa.record_batch([rows.column("number"), rows.column("vec_id").cast(pa.int64()), rows.column("label").cast(pa.int64()),
                                   bc.binary(vectors.astype(np.int64)), bc.binary(bits), bc.binary(alignments), pa.array(remainder)],
                                  names=["number", "vec_id", "label", "vector", "bits", "alignments", "remainder"])
    return run


def _words(bits: np.ndarray) -> np.ndarray:
    """Bytes of packed bits as 64-bit words, filled up with zero bits."""
    spare = -bits.shape[-1] % 8
    padded = np.concatenate([bits, np.zeros((*bits.shape[:-1], spare), np.uint8)], axis=-1)
    return np.ascontiguousarray(padded).view(np.uint64)


class _Queries:
    """Queries as bit planes of their rotated components."""

    def __init__(self, vectors: np.ndarray, turns: np.ndarray):
        self.length = np.linalg.norm(vectors, axis=1)
        self.dimension = vectors.shape[1]
        self.layers = []
        for turn in turns:
            turned = vectors @ turn
            low = turned.min(axis=1, initial=0.0)
            step = np.maximum((turned.max(axis=1, initial=0.0) - low) / (2 ** PLANES - 1), 1e-300)
            level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
            missed = np.linalg.norm(turned - low[:, None] - level * step[:, None], axis=1)
            planes = [_words(np.packbits(level >> p & 1, axis=1, bitorder="little")) for p in range(PLANES)]
            self.layers.append((low, step, level.sum(axis=1), missed, planes))

    def intervals(self, part: slice, signs: np.ndarray, alignments: np.ndarray, remainder: np.ndarray):
        """Estimated scores of the queries in ``part`` with all rows, and how far each may be off."""
        length = self.length[part, None]
        score, error = np.zeros((len(length), len(signs))), length * remainder
        for layer, (low, step, total, missed, planes) in enumerate(self.layers):
            ones = np.bitwise_count(signs[:, layer]).sum(axis=1, dtype=np.int64)
            shared = np.zeros(score.shape, np.int64)
            for p, plane in enumerate(planes):
                for word in range(signs.shape[2]):
                    shared += np.bitwise_count(plane[part, None, word] & signs[:, layer, word]).astype(np.int64) << p
            product = low[part, None] * (2 * ones - self.dimension) + step[part, None] * (2 * shared - total[part, None])
            scale = alignments[:, layer]
            score += product * (scale / np.sqrt(self.dimension))
            error = error + missed[part, None] * scale
        return score, error + 1e-9 * (1 + length * (remainder + alignments.sum(axis=1)))


def _scan(dimension: int, prepare, choose, result):
    """Run over tasks: estimate every query against every row, score what ``choose`` keeps, and let it rank that.

    ``prepare`` builds the state of a task from its queries; ``choose`` marks the pairs to score from
    their intervals and takes their scores; ``result`` makes the rows of a finished task.
    """
    turns = bc.rotations(dimension, LAYERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for task, queries, rows in bc.tasks_of(batches):
            if task != current:
                if current is not None:
                    yield result(state)
                current, state = task, prepare(queries)
                wanted = bc.matrix(queries.column("vector"), np.int64, dimension)
                coded = _Queries(wanted.astype(float), turns)
                numbers, labels = queries.column("number").to_numpy(), queries.column("label").to_numpy()
            vectors = bc.matrix(rows.column("vector"), np.int64, dimension)
            signs = _words(bc.matrix(rows.column("bits"), np.uint8, LAYERS, -(-dimension // 8)))
            alignments, remainder = bc.matrix(rows.column("alignments"), float, LAYERS), rows.column("remainder").to_numpy()
            own, ids, of = rows.column("number").to_numpy(), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            for a in range(0, len(wanted), bc.PIECE_QUERIES):
                part = slice(a, a + bc.PIECE_QUERIES)
                score, error = coded.intervals(part, signs, alignments, remainder)
                alike = labels[part, None] == of
                query, row = np.nonzero(choose.marks(state, part, score, error, alike, numbers[part, None] == own))
                choose.take(state, query + a, bc.products(wanted[part], vectors, query, row), ids[row])
        if current is not None:
            yield result(state)
    return run


class _Positives:
    """The best rows of the anchor's own label."""

    def __init__(self, most: int):
        self.most = most

    def prepare(self, queries: pa.Table) -> dict:
        return {"number": queries.column("number").to_numpy(), "least": np.full(len(queries), -np.inf),
                "best": [np.zeros(0, np.int64)] * 3}

    def marks(self, state, part, score, error, alike, same):
        fits = alike & ~same
        if score.shape[1] > self.most:
            surely = np.where(fits, score - error, -np.inf)
            state["least"][part] = np.maximum(state["least"][part], np.partition(surely, -self.most, axis=1)[:, -self.most])
        return fits & (score + error >= state["least"][part, None])

    def take(self, state, query, scores, ids):
        best = [np.concatenate(pair) for pair in zip(state["best"], (query, scores, ids))]
        keep = bc.best_of(*best, self.most)
        state["best"] = [column[keep] for column in best]

    def result(self, state) -> pa.RecordBatch:
        query, scores, ids = state["best"]
        return pa.record_batch({"number": state["number"][query], "vec_id": ids, "score": scores})


class _Negatives:
    """For every positive of an anchor, the best rows of other labels within its range of scores."""

    def __init__(self, most: int):
        self.most = most

    def prepare(self, queries: pa.Table) -> dict:
        lists = queries.column("positives").combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        scores = lists.flatten().to_numpy()
        query = np.repeat(np.arange(len(queries)), counts)
        low, high = -(-EASIEST * scores // 100), HARDEST * scores // 100
        least, most = np.full(len(queries), np.inf), np.full(len(queries), -np.inf)
        np.minimum.at(least, query, low)
        np.maximum.at(most, query, high)
        return {"number": queries.column("number").to_numpy(), "first": np.cumsum(counts) - counts, "counts": counts,
                "query": query, "low": low, "high": high, "reach": low.astype(float), "least": least, "most": most,
                "best": [np.zeros(0, np.int64)] * 3}

    def marks(self, state, part, score, error, alike, same):
        return ~alike & (score + error >= state["least"][part, None]) & (score - error <= state["most"][part, None])

    def take(self, state, query, scores, ids):
        times = state["counts"][query]
        pair = np.repeat(state["first"][query] - np.cumsum(times) + times, times) + np.arange(times.sum())
        scores, ids = np.repeat(scores, times), np.repeat(ids, times)
        fits = (scores >= state["reach"][pair]) & (scores <= state["high"][pair])
        best = [np.concatenate(both) for both in zip(state["best"], (pair[fits], scores[fits], ids[fits]))]
        keep = bc.best_of(*best, self.most)
        state["best"] = best = [column[keep] for column in best]
        lowest = np.full(len(state["low"]), np.inf)
        np.minimum.at(lowest, best[0], best[1])
        full = np.flatnonzero(np.bincount(best[0], minlength=len(lowest)) == self.most)
        state["reach"][full] = lowest[full]
        state["least"][:] = np.inf
        np.minimum.at(state["least"], state["query"], state["reach"])

    def result(self, state) -> pa.RecordBatch:
        pair, scores, ids = state["best"]
        query = state["query"][pair]
        return pa.record_batch({"number": state["number"][query], "place": pair - state["first"][query], "vec_id": ids, "score": scores})


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10) -> DataFrame:
    """Rows of other labels that lie close to an anchor, though not as close as its positives.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; ``anchors`` the ``vec_id`` of the
    anchors.  A component x counts as floor(256 * x), and a score is an inner product of such
    integers.  An anchor's positives are its ``positives`` best other rows of the same label; for
    each, up to ``negatives`` best rows of other labels are returned whose score is 30 to 90 percent of the
    positive's.  Ties go to smaller ids.  Rows take no part if their id, label or vector is null,
    if a component is null, not finite, or 2**20 or more in size, or if the vector has another length
    than most.  Repeated rows are rows of their own, and a repeated anchor has results for each copy.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Other columns are ignored.
    """
    dimension = bc.common_length(vectors)
    numbered = vectors.where("vec_id is not null and label is not null").select(
        F.monotonically_increasing_id().alias("number"), "vec_id", "label", "embedding")
    coded = saved(numbered.mapInArrow(_coded(dimension), CODED), "coded-vectors")
    wanted = saved(coded.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").select(*coded.columns), "anchors")

    first = _Positives(positives)
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")) - 1
    alike = bc.blocks_met(wanted, coded).mapInArrow(
        _scan(dimension, first.prepare, first, first.result), "number long, vec_id long, score long")
    alike = saved(alike.withColumn("place", place).where(F.col("place") < positives), "positives")

    lists = alike.groupBy("number").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))),
                                                    lambda p: p["score"]).alias("positives"))
    second = _Negatives(negatives)
    rows = coded.withColumn("positives", F.lit(None).cast("array<long>"))
    unlike = bc.blocks_met(wanted.join(lists, "number").select(*rows.columns), rows).mapInArrow(
        _scan(dimension, second.prepare, second, second.result), "number long, place long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("number", "place").orderBy(F.desc("score"), "vec_id"))
    return (unlike.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(alike.select("number", F.col("place").cast("long").alias("place"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["number", "place"])
            .join(wanted.select("number", F.col("vec_id").alias("anchor_id")), "number")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
