import pytest

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import site, site_sql

CASES = [
    ("question_first_answer", site.run_question_first_answer, site_sql.QUESTION_FIRST_ANSWER_SQL),
    ("unanswered_questions", site.run_unanswered_questions, site_sql.UNANSWERED_QUESTIONS_SQL),
    ("top_mentors_by_answers", site.run_top_mentors_by_answers, site_sql.TOP_MENTORS_BY_ANSWERS_SQL),
    ("email_answer_conversion", site.run_email_answer_conversion,
     site_sql.EMAIL_ANSWER_CONVERSION_SQL),
    ("group_sizes", site.run_group_sizes, site_sql.GROUP_SIZES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def _arrival_sql(folder, pick):
    # Arrival order is file name, then row position inside the file.
    return f"""
    WITH m AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY filename {pick}, file_row_number {pick}) AS k
               FROM read_parquet('{folder}/mentee.parquet', filename=true, file_row_number=true))
    SELECT id, district, joined_date FROM m WHERE k = 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_keeps_last_arrival(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(site.run_upsert_mentees(spark, d), duck(d), _arrival_sql(d, "DESC"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insert_ignore_keeps_first_arrival(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(site.run_insert_ignore_mentees(spark, d), duck(d), _arrival_sql(d, "ASC"))


def test_top_mentor_is_the_busiest(spark):
    rows = site.run_top_mentors_by_answers(spark, tables_dir("sf0.01")).orderBy("rank").collect()
    assert rows[0]["rank"] == 1 and rows[0]["answers"] >= rows[1]["answers"]
