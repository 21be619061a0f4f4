import datetime as dt

import pytest

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import tags
from tagwise.session import new_run_folder
from tagwise.sources.tables import SPECS
from tagwise.streaming import jobs, jobs_sql

TAG_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT tag_id, 'mentor' AS k, mentor_id AS m FROM tag_mentor
           UNION SELECT DISTINCT tag_id, 'mentee', mentee_id FROM tag_mentee
           UNION SELECT DISTINCT tag_id, 'question', question_id FROM tag_question),
c AS (SELECT tag_id, count(*) FILTER (WHERE k = 'mentor') AS a, count(*) FILTER (WHERE k = 'mentee') AS b,
             count(*) FILTER (WHERE k = 'question') AS q FROM l WHERE m IS NOT NULL GROUP BY tag_id)
SELECT t.id AS tag_id, CAST(coalesce(a, 0) AS BIGINT) AS num_mentor, CAST(coalesce(b, 0) AS BIGINT) AS num_mentee,
       CAST(coalesce(q, 0) AS BIGINT) AS num_question,
       CAST(coalesce(a, 0) + coalesce(b, 0) + coalesce(q, 0) AS BIGINT) AS score
FROM (SELECT DISTINCT id FROM tag) t LEFT JOIN c ON c.tag_id = t.id
"""

DAILY_SQL = """
SELECT CAST(answered_date AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS answers,
       CAST(count(DISTINCT mentor_id) AS BIGINT) AS mentors
FROM answer GROUP BY 1
"""

INGEST_SQL = """
SELECT DISTINCT id, mentor_id, question_id, answered_date, body, score FROM answer a
WHERE id IS NOT NULL AND mentor_id IS NOT NULL AND question_id IS NOT NULL AND answered_date IS NOT NULL
  AND body IS NOT NULL AND score IS NOT NULL
  AND length(id) <= 255 AND length(mentor_id) <= 255 AND length(question_id) <= 255
  AND EXISTS (SELECT 1 FROM question q WHERE q.id = a.question_id)
  AND EXISTS (SELECT 1 FROM mentor m WHERE m.id = a.mentor_id)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_tag_score(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(jobs.run_stream_tag_score(spark, d), duck(d), TAG_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_daily_counts(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(jobs.run_stream_daily_answer_counts(spark, d), duck(d), DAILY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_answer_ingest(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(jobs.run_stream_answer_ingest(spark, d), duck(d), INGEST_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ratings_equal_batch_ratings(spark, folder):
    d = tables_dir(folder)
    got = jobs.run_stream_user_tag_rating(spark, d)
    t = tags.load_rating_inputs(spark, d)
    want = tags.tag_ratings(t["tag_mentor"], t["tag_mentee"], t["tag_question"], t["question"], t["answer"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_restart_changes_nothing(spark):
    d = tables_dir("sf0.01")
    out = new_run_folder(spark, "restart")
    first = sorted(map(tuple, jobs.stream_tag_score(spark, d, out).collect()))
    again = sorted(map(tuple, jobs.stream_tag_score(spark, d, out).collect()))
    assert first == again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overdue_questions(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(jobs.run_stream_overdue_questions(spark, d), duck(d), jobs_sql.OVERDUE_QUESTIONS_SQL)


def test_overdue_questions_follow_arrivals_and_restarts(spark, tmp_path):
    def day(n):
        return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)

    def arrive(questions, answers):
        spark.createDataFrame([(q, "asker", day(n), "title", 1, 0) for q, n in questions], jobs.SPECS["question"].schema) \
            .write.mode("append").parquet(f"{tmp_path}/question.parquet")
        spark.createDataFrame([(f"{q}{n}", "mentor", q, day(n), 1, 0) for q, n in answers], jobs.SPECS["answer"].schema) \
            .write.mode("append").parquet(f"{tmp_path}/answer.parquet")

    def listed():
        return sorted(r["question_id"] for r in jobs.stream_overdue_questions(spark, str(tmp_path), f"{tmp_path}/out").collect())

    arrive([("a", 0), ("b", 0), ("c", 1)], [("d", 9), ("a", 8)])
    assert listed() == []                      # no deadline has passed
    arrive([("d", 2), ("e", 7)], [])
    assert listed() == ["a", "b"]              # the answer to a came a day late
    assert listed() == ["a", "b"]              # a restart without new rows
    arrive([("f", 8)], [("a", -1), ("b", 20), ("b", 20)])
    assert listed() == ["b", "c"]              # an answer from before the question takes a off
    arrive([("g", 30)], [("b", 7)])
    assert listed() == ["c", "e", "f"]         # d was answered on its last day, before it arrived


def test_small_answer_files_share_a_batch(spark, tmp_path):
    # Made-up answers: six files, each with one answer of its own and one that all files repeat.
    for k in range(6):
        (spark.createDataFrame([(f"a{k}", f"m{k % 2}"), ("again", "m0")], "id string, mentor_id string")
         .selectExpr("id", "mentor_id", "'q' as question_id", "timestamp_ntz '2020-01-01 10:00:00' as answered_date", "1 as body", "0 as score")
         .coalesce(1).write.mode("append").parquet(f"{tmp_path}/answer.parquet"))
    got = jobs.stream_daily_answer_counts(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [(r.answers, r.mentors) for r in got] == [(7, 2)]
    assert spark.read.parquet(f"{tmp_path}/out/day_mentor").select("batch").distinct().count() == 1


def test_answer_ingest_with_parents_too_large_to_broadcast(spark, tmp_path):
    """The rows are made up for this test."""
    when = dt.datetime(2020, 1, 1)
    tables = {"question": [(f"q{i}", "e1", when, "title", 1, 0) for i in range(3)],
              "mentor": [(f"m{i}", None, None, None, when) for i in range(3)],
              "answer": [(f"a{i}", f"m{i % 4}", f"q{i % 3}", when, 1, 0) for i in range(8)] + [("a0", "m0", "q0", when, 1, 0)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = jobs.run_stream_answer_ingest(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.id for r in got) == ["a0", "a1", "a2", "a4", "a5", "a6"]
