import math

import pytest

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import association, association_sql

CASES = [
    ("baskets", association.run_baskets, association_sql.BASKETS_SQL),
    ("materialize_baskets", association.run_materialize_baskets, association_sql.BASKETS_SQL),
    ("frequent_itemsets", association.run_frequent_itemsets, association_sql.FREQUENT_ITEMSETS_SQL),
    ("association_rules", association.run_association_rules, association_sql.ASSOCIATION_RULES_SQL),
    ("top_rules", association.run_top_rules, association_sql.TOP_RULES_SQL),
    ("mine_tag_associations", association.run_mine_tag_associations, association_sql.TOP_RULES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql):
    d = tables_dir("sf0.01")
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, name, job, sql):
    d = tables_dir("odd")
    assert_same_rows(job(spark, d), duck(d), sql)


def test_hand_worked_rules(spark):
    a, b, c, d = 1, 2, 3, 4
    baskets = spark.createDataFrame([([a, b, c],), ([a, b, c],), ([a, b],), ([d],)], "items array<bigint>")
    sets = association.frequent_itemsets(baskets, 0.5)
    assert sets.count() == 7
    rules = association.association_rules(sets, 4).collect()
    assert len(rules) == 12
    assert all(abs(r["lift"] - 4 / 3) < 1e-12 for r in rules)
    assert sum(1 for r in rules if len(r["consequents"]) == 2) == 3
    r = [r for r in rules if r["antecedents"] == [a] and r["consequents"] == [b, c]][0]
    assert abs(r["support"] - 0.5) < 1e-12 and abs(r["confidence"] - 2 / 3) < 1e-12
    assert abs(r["leverage"] - 0.125) < 1e-12 and abs(r["conviction"] - 1.5) < 1e-12
    r = [r for r in rules if r["antecedents"] == [c] and r["consequents"] == [a, b]][0]
    assert math.isinf(r["conviction"])


def test_exact_support_threshold():
    # 0.01 * 700 is 7.000000000000001 in floating point; the threshold must stay 7.
    assert association.min_count(700, 0.01) == 7
    assert association.min_count(701, 0.01) == 8
    assert association.min_count(100, 0.01) == 1


def test_basket_matrix(spark):
    ratings = spark.createDataFrame([("u1", 5, 3), ("u1", 7, 1), ("u2", 7, 10)],
                                    "user string, tag_id bigint, rating int")
    rows = {r["user"]: (r["5"], r["7"]) for r in association.basket_matrix(ratings, [5, 7]).collect()}
    assert rows == {"u1": (1, 1), "u2": (0, 1)}
