"""Near-duplicate components against comparing all pairs."""

import os
import random

import numpy as np
import pytest

from tagwise.llm import near_duplicates as near
from tagwise.llm.components import connected_components

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Two words"), (5, "two\nWORDS"), (6, "two words more"), (None, "two words")]


def expected(rows, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = [row[0] for row in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i) if label[i] is not None and label[j] is not None and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != label[j]
            label[i] = label[j] = low
    return sorted(((row[0], len(s), c, row[0] is None or c == row[0]) for row, s, c in zip(rows, sets, label)), key=str)


def near_copies(count, words, seed):
    """Copies of one text, each with a few words replaced."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(500)}" for _ in range(words)]
    texts = []
    for _ in range(count):
        text = list(base)
        for _ in range(draw.randrange(4)):
            text[draw.randrange(words)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(text))
    return texts


def result(spark, rows, percent):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, component_id int")
    return sorted(map(tuple, near.near_duplicates(docs, percent).collect()), key=str)


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_comparing_all_pairs(spark, percent):
    texts = near_copies(40, 90, 1) + near_copies(30, 60, 2) + ["the same text of six words"] * 5
    rows = ODD + [(100 + i, text) for i, text in enumerate(texts)]
    assert result(spark, rows, percent) == expected(rows, percent)


def test_large_nodes_branch_and_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE_ROWS", 12)
    monkeypatch.setattr(near, "SET_ROWS", 10)
    rows = [(i, text) for i, text in enumerate(near_copies(60, 90, 3))]
    assert result(spark, rows, 85) == expected(rows, 85)


def test_separate_pairs_with_a_common_passage_meet_though_all_nodes_branch(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE_ROWS", 1)
    rows = []
    for i in range(0, 2000, 2):
        own = [f"w{i}-{k}" for k in range(100)]
        for j, end in enumerate((own[88:], [f"x{i}-{k}" for k in range(12)])):
            rows.append((i + j, " ".join([f"common{k}" for k in range(12)] + own[:88] + end)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    apart = [r.doc_id for r in near.near_duplicates(docs, 80).collect() if r.component_id != r.doc_id // 2 * 2]
    assert apart == []


def test_given_documents_equal_comparing_all_pairs(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert result(spark, rows, 85) == expected(rows, 85)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 1), (2, "A b c d e f", 2), (9, None, 3)], "doc_id int, text string, kept int")
    kept = near.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 9]


def test_one_of_each_group_stays_though_ids_are_null(spark):
    texts = [(None, "a b c d e f"), (None, "A b c d e f"), (5, "q r s t u v"), (None, "q r s t u v"), (None, None), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [tuple(r) for r in near.keep_one_of_each_group(docs).collect()]
    assert len(kept) == 4 and (5, "q r s t u v") in kept and kept.count((None, None)) == 2
    assert sum((text or "").lower() == "a b c d e f" for _, text in kept) == 1


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_sets_in_column_blocks():
    draw = np.random.default_rng(0)
    sets = [np.unique(draw.integers(0, 60, 40).astype(np.uint64)) for _ in range(30)]
    want = [[100 * len(np.intersect1d(a, b)) >= 50 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert near.linked_sets(sets, 50, columns=7).tolist() == want


def test_connected_components_of_chains_and_cycles(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 50), (50, 30), (60, 60), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 40: 30, 50: 30}
