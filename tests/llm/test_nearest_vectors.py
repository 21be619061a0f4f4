"""Nearest vectors against all inner products."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwise.llm import bit_codes
from tagwise.llm.nearest_vectors import nearest_vectors

FIELDS = "vec_id long, embedding array<double>"


def by_hand(rows, wanted, most):
    """(query, rank, id, score) from every pair of usable rows."""
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for n, (query, vector) in enumerate(rows):
        if query in wanted:
            scores = sorted((-(vector * other).sum(), i) for m, (i, other) in enumerate(rows) if m != n)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:most], 1)]
    return sorted(out)


def found(vectors, wanted, most):
    rows = nearest_vectors(vectors, vectors.sparkSession.createDataFrame([(w,) for w in wanted], "vec_id long"), most)
    assert rows.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("query_rows", [1 << 14, 7])
def test_given_vectors(spark, monkeypatch, query_rows):
    monkeypatch.setattr(bit_codes, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(bit_codes, "DATA_ROWS", 100)
    vectors = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/embeddings.parquet").withColumn("number", F.lit("clash"))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    wanted = [i for i, _ in rows if i % 20 == 0]
    got, expected = found(vectors, wanted, 20), by_hand(rows, set(wanted), 20)
    assert len({r[:3] for r in got} & {r[:3] for r in expected}) >= 0.999 * len(expected) == 0.999 * len(got)
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], atol=1e-12)


def test_copies_groups_and_odd_rows(spark):
    draw = np.random.default_rng(3)
    centre, hot = draw.normal(size=20), draw.normal(size=20) * 50
    rows = [(i, (centre + draw.normal(size=20) * 0.01).tolist()) for i in range(200)]
    rows += [(i, hot.tolist()) for i in range(200, 400)] + [(400, hot.tolist())] * 3
    nan, none = float("nan"), None
    rows += [(500, [0.0] * 20), (501, none), (502, [1.0, none] * 10), (503, [nan] * 20), (504, [float("inf")] * 20),
             (505, [1.0]), (506, []), (none, hot.tolist())]
    wanted = [0, 10, 200, 400, 500, 501, 505, 999]
    vectors = spark.createDataFrame(rows, FIELDS)
    got, expected = found(vectors, wanted, 7), by_hand([r for r in rows if r[0] != 505], set(wanted), 7)
    assert [r[:3] for r in got] == [r[:3] for r in expected]


def test_few_rows(spark):
    assert found(spark.createDataFrame([], FIELDS), [1], 3) == []
    assert found(spark.createDataFrame([(1, [2.0])], FIELDS), [1], 3) == []
    assert found(spark.createDataFrame([(1, [2.0]), (2, [-3.0])], FIELDS), [1], 3) == [(1, 1, 2, -6.0)]
