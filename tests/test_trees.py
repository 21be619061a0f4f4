import math

import pytest

from site_helpers import tables_dir
from tagwise.plans import features, trees


def _check_laws(rows, max_depth, min_rows, allowed, total, total_pro):
    by_id = {r["node_id"]: r for r in rows}
    roots = [r for r in rows if r["parent_id"] is None]
    assert len(roots) == 1 and roots[0]["rows"] == total and roots[0]["pro_rows"] == total_pro
    for r in rows:
        assert r["depth"] <= max_depth and r["rows"] >= min_rows
        p1 = r["pro_rows"] / r["rows"]
        if r["tree"] == "gini":
            want = 1 - p1 ** 2 - (1 - p1) ** 2
        else:
            want = -sum(p * math.log2(p) for p in (p1, 1 - p1) if p > 0)
        assert abs(r["impurity"] - want) < 1e-9
        assert r["prediction"] == ("PRO" if r["pro_rows"] > r["rows"] - r["pro_rows"] else "normal")
        kids = [k for k in rows if k["parent_id"] == r["node_id"]]
        if r["feature"] is None:
            assert not kids and r["threshold"] is None
        else:
            assert r["feature"] in allowed and len(kids) == 2
            assert sum(k["rows"] for k in kids) == r["rows"]
            assert sum(k["pro_rows"] for k in kids) == r["pro_rows"]
            assert all(k["depth"] == r["depth"] + 1 for k in kids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("preset,job", [("gini", trees.run_tree_gini), ("entropy", trees.run_tree_entropy)])
def test_tree_laws(spark, folder, preset, job):
    d = tables_dir(folder)
    feats = features.run_mentor_features(spark, d).collect()
    total, pro = len(feats), sum(r["pro_mentor"] for r in feats)
    rows = job(spark, d).collect()
    p = trees.PRESETS[preset]
    _check_laws(rows, p["max_depth"], p["min_rows"], p["features"], total, pro)
    assert len(rows) > 1
    if preset == "entropy":
        assert all(r["feature"] != "age" for r in rows)


def test_classify_mentors_returns_both_trees(spark):
    d = tables_dir("sf0.01")
    rows = trees.run_classify_mentors(spark, d).collect()
    assert {r["tree"] for r in rows} == {"gini", "entropy"}
    feats = features.run_mentor_features(spark, d).collect()
    total, pro = len(feats), sum(r["pro_mentor"] for r in feats)
    for name in ("gini", "entropy"):
        p = trees.PRESETS[name]
        _check_laws([r for r in rows if r["tree"] == name], p["max_depth"], p["min_rows"],
                    p["features"], total, pro)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_validation_laws(spark, folder):
    d = tables_dir(folder)
    feats = features.run_mentor_features(spark, d).collect()
    total, pro = len(feats), sum(r["pro_mentor"] for r in feats)
    rows = trees.run_cross_validate_mentor_trees(spark, d).collect()
    assert sorted((r["tree"], r["fold"]) for r in rows) == [(t, f) for t in ("entropy", "gini") for f in range(5)]
    sizes = {}
    for tree in ("gini", "entropy"):
        of = sorted((r for r in rows if r["tree"] == tree), key=lambda r: r["fold"])
        right = sum(r["true_pro"] + r["true_normal"] for r in of)
        sizes[tree] = [(sum(r[2:6]), r["true_pro"] + r["false_normal"]) for r in of]
        assert [sum(column) for column in zip(*sizes[tree])] == [total, pro]
        assert right / total >= max(pro, total - pro) / total - 0.05
        assert all(r["accuracy"] == pytest.approx((r["true_pro"] + r["true_normal"]) / sum(r[2:6])) for r in of if sum(r[2:6]))
    assert sizes["gini"] == sizes["entropy"]


def test_cross_validation_of_few_mentors(spark):
    schema = "id string, pro_mentor int, " + ", ".join(f"{c} double" for c in features.FEATURES)
    row = ("m", 1, *[0.0] * len(features.FEATURES))
    one = trees.cross_validate_trees(spark.createDataFrame([row], schema)).where("tree = 'gini'").collect()
    assert sum(r["false_normal"] for r in one) == 1 and sum(sum(r[2:6]) for r in one) == 1
    none = trees.cross_validate_trees(spark.createDataFrame([], schema)).collect()
    assert len(none) == 10 and all(r["accuracy"] is None and sum(r[2:6]) == 0 for r in none)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_are_the_labelled_shares_of_leaves(spark, folder):
    d = tables_dir(folder)
    rows = trees.run_score_mentors(spark, d).collect()
    feats = {r["id"]: r for r in features.run_mentor_features(spark, d).collect()}
    assert sorted(r["id"] for r in rows) == sorted(feats)
    for column, most, least in (("gini_share", 32, 10), ("entropy_share", 16, 9)):
        leaves = {}
        for r in rows:
            leaves.setdefault(r[column], []).append(r["pro_mentor"])
        assert len(leaves) <= most
        assert all(len(labels) >= min(least, len(rows)) and abs(sum(labels) / len(labels) - share) < 1e-12
                   for share, labels in leaves.items())
    if len(rows) < 1000:
        return

    def impurity(labels):
        return 2 * sum(labels) * (len(labels) - sum(labels)) / max(len(labels), 1)
    best = math.inf
    for name in features.FEATURES:
        values = sorted((float(f[name] or 0), f["pro_mentor"]) for f in feats.values())
        labels, pros, total = [y for _, y in values], 0, sum(y for _, y in values)
        for i in range(1, len(values)):
            pros += labels[i - 1]
            if 10 <= i <= len(values) - 10 and values[i - 1][0] < values[i][0]:
                right = total - pros
                best = min(best, 2 * pros * (i - pros) / i + 2 * right * (len(values) - i - right) / (len(values) - i))
    assert sum(2 * r["gini_share"] * (1 - r["gini_share"]) for r in rows) <= min(best, impurity([y for _, y in values])) + 1e-9


def test_no_mentors_have_no_scores(spark):
    assert trees.score_mentors(features.run_mentor_features(spark, tables_dir("odd")).limit(0)).count() == 0
