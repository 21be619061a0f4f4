"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tagwise.llm import bit_codes
from tagwise.llm.hard_negatives import LAYERS, _Queries, _words, hard_negatives

FIELDS = "vec_id long, embedding array<double>, label int"


def by_hand(rows, anchors):
    """Rows of the result from a plain search over every pair of (id, vector, label)."""
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
            if None not in (i, v, label) and None not in v and np.isfinite(np.array(v, float)).all()]
    out = []
    for n, (anchor, vector, label) in enumerate(rows):
        if anchor not in anchors:
            continue
        scored = sorted((-int(vector @ v), i, of) for m, (i, v, of) in enumerate(rows) if m != n)
        for positive_score, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and -30 * positive_score <= -100 * s[0] <= -90 * positive_score][:10]
            out += [(anchor, positive, rank, i, -positive_score, -score) for rank, (score, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("query_rows", [1 << 14, 3])
def test_given_vectors(spark, monkeypatch, query_rows):
    monkeypatch.setattr(bit_codes, "QUERY_ROWS", query_rows)
    vectors = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/embeddings.parquet").select("vec_id", "embedding", "label")
    found = sorted(map(tuple, hard_negatives(vectors, vectors.where("vec_id % 100 = 0")).collect()))
    assert found == by_hand([tuple(r) for r in vectors.collect()], range(0, 1 << 20, 100))


def test_copies_groups_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    centre, hot = draw.normal(size=10), draw.normal(size=10) * 0.1
    rows = [(i, (centre + draw.normal(size=10) * 0.3).tolist(), i % 3) for i in range(150)]
    rows += [(i, hot.tolist(), 1) for i in range(150, 300)] + [(300, (hot * 0.8).tolist(), 2)] * 3 + [(301, [0.0] * 10, 1)]
    odd = [(400, None, 1), (401, [1.0, None] * 5, 1), (402, [float("nan")] * 10, 1), (None, hot.tolist(), 1), (403, hot.tolist(), None)]
    anchors = [0, 1, 150, 300, 301, 400, 401, 403]
    vectors = spark.createDataFrame(rows + odd + [(404, [1.0], 1), (405, [1e30] * 10, 1)], FIELDS)
    found = hard_negatives(vectors, spark.createDataFrame([(a,) for a in anchors], "vec_id long"))
    assert sorted(map(tuple, found.collect())) == by_hand(rows + odd, anchors)


def test_few_rows(spark):
    one = spark.createDataFrame([(1, [2.0], 0)], FIELDS)
    assert hard_negatives(one.limit(0), one).count() == 0
    assert hard_negatives(one, one).count() == 0


@pytest.mark.parametrize("dimension", [1, 7, 64, 100])
def test_no_score_lies_outside_its_interval(dimension):
    draw = np.random.default_rng(dimension)
    rows, queries = (np.floor(draw.standard_t(2, size=(n, dimension)) * 100) for n in (300, 40))
    turns = bit_codes.rotations(dimension, LAYERS)
    bits, alignments, remainder = bit_codes.encode(rows, turns)
    score, error = _Queries(queries, turns).intervals(slice(0, None), _words(bits), alignments, remainder)
    assert (np.abs(score - queries @ rows.T) <= error).all()
    assert np.median(error) < 0.5 * np.median(np.linalg.norm(queries, axis=1)) * np.median(np.linalg.norm(rows, axis=1))
