import pytest
from pyspark.sql import functions as F

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import tags, tags_sql

CASES = [
    ("tag_score", tags.run_tag_score, tags_sql.TAG_SCORE_SQL),
    ("active_users", tags.run_active_users, tags_sql.ACTIVE_USERS_SQL),
    ("user_tag_activity", tags.run_user_tag_activity, tags_sql.USER_TAG_ACTIVITY_SQL),
    ("user_tag_follows", tags.run_user_tag_follows, tags_sql.USER_TAG_FOLLOWS_SQL),
    ("user_item_rating", tags.run_user_item_rating, tags_sql.USER_ITEM_RATING_SQL),
    ("partial_user_item_rating", tags.run_partial_user_item_rating,
     tags_sql.PARTIAL_USER_ITEM_RATING_SQL),
    ("tag_cooccurrence", tags.run_tag_cooccurrence, tags_sql.TAG_COOCCURRENCE_SQL),
    ("rating_views", tags.run_rating_views, tags_sql.RATING_VIEWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_rating_rule_hand_cases(spark):
    # Made-up users and tags: follows/posts combinations of the rating rule.
    tag = spark.createDataFrame([(1, "t1")], "id bigint, name string")
    tq = spark.createDataFrame([(1, f"q{i}") for i in range(8)], "tag_id bigint, question_id string")
    questions = [(f"q{i}", "e0", None, None, 1, 0) for i in range(8)]
    q = spark.createDataFrame(questions, "id string, mentee_id string, posted_date timestamp_ntz, "
                              "title string, body int, score int")
    answers = ([("a1", "u1", "q0")] + [(f"b{i}", "u5", f"q{i}") for i in range(5)]
               + [(f"c{i}", "u7", f"q{i % 3}") for i in range(7)]
               + [("c0", "u7", "q0")]  # a re-sent copy counts once
               + [("f1", "fu1", "q0")] + [(f"g{i}", "fu5", f"q{i}") for i in range(5)])
    a = spark.createDataFrame([(i, m, qq, None, 1, 0) for i, m, qq in answers],
                              "id string, mentor_id string, question_id string, "
                              "answered_date timestamp_ntz, body int, score int")
    tm = spark.createDataFrame([(1, "fu0"), (1, "fu1"), (1, "fu5"), (1, "fu5")],
                               "tag_id bigint, mentor_id string")
    te = spark.createDataFrame([], "tag_id bigint, mentee_id string")
    got = {r["user"]: r["rating"] for r in
           tags.user_item_rating(tag, tm, te, tq, q, a).collect()}
    assert got == {"u1": 1, "u5": 5, "u7": 5, "fu0": 5, "fu1": 6, "fu5": 10, "e0": 5}


def test_top_tags_plan_has_no_product(spark):
    d = tables_dir("sf0.01")
    plan = tags.run_partial_user_item_rating(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
