import re

import pytest
from pyspark.sql import functions as F

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import neighbours as nb
from tagwise.plans import neighbours_sql as nsql

CASES = [
    ("rating_stats", nb.run_rating_stats, nsql.RATING_STATS_SQL),
    ("user_similarity", nb.run_user_similarity, nsql.USER_SIMILARITY_SQL),
    ("item_similarity", nb.run_item_similarity, nsql.ITEM_SIMILARITY_SQL),
    ("baseline_biases", nb.run_baseline_biases, nsql.BASELINE_BIASES_SQL),
    ("unrated_pairs", nb.run_unrated_pairs, nsql.UNRATED_PAIRS_SQL),
    ("knn_basic_user_cosine_top10", nb.run_knn_basic_user_cosine_top10,
     nsql.KNN_BASIC_USER_COSINE_TOP10_SQL),
    ("knn_basic_user_msd_top10", nb.run_knn_basic_user_msd_top10, nsql.KNN_BASIC_USER_MSD_TOP10_SQL),
    ("knn_means_user_pearson_top10", nb.run_knn_means_user_pearson_top10,
     nsql.KNN_MEANS_USER_PEARSON_TOP10_SQL),
    ("knn_basic_item_cosine_top10", nb.run_knn_basic_item_cosine_top10,
     nsql.KNN_BASIC_ITEM_COSINE_TOP10_SQL),
    ("knn_means_item_pearson_top10", nb.run_knn_means_item_pearson_top10,
     nsql.KNN_MEANS_ITEM_PEARSON_TOP10_SQL),
    ("knn_zscore_user_cosine", nb.run_knn_zscore_user_cosine, nsql.KNN_ZSCORE_USER_COSINE_SQL),
    ("knn_zscore_item_cosine", nb.run_knn_zscore_item_cosine, nsql.KNN_ZSCORE_ITEM_COSINE_SQL),
    ("knn_baseline_user_cosine", nb.run_knn_baseline_user_cosine, nsql.KNN_BASELINE_USER_COSINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql):
    d = tables_dir("sf0.01")
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("name,job,sql", [CASES[1], CASES[5], CASES[11]], ids=["usim", "basic", "zitem"])
def test_matches_sql_on_odd_rows(spark, name, job, sql):
    d = tables_dir("odd")
    assert_same_rows(job(spark, d), duck(d), sql)


def _hand_ratings(spark):
    # Made-up ratings over tags 1..4: u1 = (1, 2, 3, -), u2 = (2, 4, 6, 8), u3 = (3, 2, 1, 2).
    rows = [("u1", 1, 1.0), ("u1", 2, 2.0), ("u1", 3, 3.0),
            ("u2", 1, 2.0), ("u2", 2, 4.0), ("u2", 3, 6.0), ("u2", 4, 8.0),
            ("u3", 1, 3.0), ("u3", 2, 2.0), ("u3", 3, 1.0), ("u3", 4, 2.0)]
    return spark.createDataFrame(rows, "user string, tag_id bigint, rating double")


@pytest.mark.parametrize("measure,sims,basic,means,zscore", [
    ("cosine", (1.0, 0.714286), 5.5, 3.75, 2.63901),
    ("pearson", (1.0, -1.0), 8.0, 5.0, 3.095445),
    ("msd", (0.176471, 0.272727), 4.357143, 3.178571, 2.430353),
])
def test_hand_worked_neighbours(spark, measure, sims, basic, means, zscore):
    ratings = _hand_ratings(spark)
    s = {(r["user_a"], r["user_b"]): r[measure] for r in nb.similarity_table(ratings, "user").collect()}
    assert abs(s[("u1", "u2")] - sims[0]) < 1e-6 and abs(s[("u1", "u3")] - sims[1]) < 1e-6
    for model, want in (("basic", basic), ("means", means), ("zscore", zscore)):
        est = nb.knn_model(ratings, "user", measure, model, ["u1"]).collect()
        assert len(est) == 1 and est[0]["tag_id"] == 4
        assert abs(est[0]["est"] - want) < 1e-5, (model, est[0]["est"])


def test_salted_pairs_equal_plain_pairs(spark):
    d = tables_dir("sf0.01")
    ratings, _ = nb.load_model_ratings(spark, d)
    eor = nb.oriented(ratings, "user")
    plain = nb.all_pair_similarity(eor, blocks=1).select("e1", "e2", "n_common", "sxy")
    for salted in (nb.all_pair_similarity(eor, blocks=3), nb.all_pair_similarity(eor, rows_per_block=7)):
        salted = salted.select("e1", "e2", "n_common", "sxy")
        assert plain.count() == salted.count()
        assert plain.exceptAll(salted).count() == 0


def test_recommendations_exclude_rated_pairs(spark):
    d = tables_dir("sf0.01")
    out = nb.run_knn_basic_user_cosine_top10(spark, d)
    ratings, _ = nb.load_model_ratings(spark, d)
    assert out.join(ratings, ["user", "tag_id"], "left_semi").count() == 0
    assert out.where((F.col("est") < 1) | (F.col("est") > 10)).count() == 0


def test_offsets_read_the_ratings_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def noted(rating):
        read.add(1)
        return rating
    rows = [(f"u{n % 7}", n % 5, float(1 + n % 10)) for n in range(35)]
    ratings = spark.createDataFrame(rows, "user string, tag_id long, rating double").withColumn("rating", noted("rating"))
    users, tags, _ = nb.baseline_biases(ratings, mu=5.0)
    assert (users.count(), tags.count()) == (7, 5)
    assert read.value == len(rows)


@pytest.mark.parametrize("axis, targets, user", [("user", ["u1", "u2"], "e2"), ("item", [1, 2], "o")])
def test_neighbour_models_leave_ratings_where_they_lie_by_user(spark, axis, targets, user):
    # Made-up ratings.
    rows = [(f"u{u}", t, float(1 + u * t % 10)) for u in range(12) for t in range(6) if (u + t) % 3]
    ratings = spark.createDataFrame(rows, "user string, tag_id long, rating double").repartition("user").cache()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = nb.knn_model(ratings, axis, "pearson", "means", targets)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        ratings.unpersist()
    assert not re.findall(rf"Exchange hashpartitioning\([^)]*\b{user}#.*", plan)
