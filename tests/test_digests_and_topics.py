import pytest

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.operators.places import with_place
from tagwise.plans import digests, digests_sql, site, site_sql, topics, topics_sql

CASES = [
    (digests.run_plan_digests, digests_sql.PLAN_DIGESTS_SQL),
    (digests.run_answer_latency_by_frequency, digests_sql.ANSWER_LATENCY_BY_FREQUENCY_SQL),
    (site.run_mentor_retention, site_sql.MENTOR_RETENTION_SQL),
    (topics.run_merge_tags, topics_sql.MERGE_TAGS_SQL),
    (topics.run_suggest_tags_by_rules, topics_sql.SUGGEST_TAGS_BY_RULES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_places_follow_the_global_order(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as k")
    got = with_place(rows, rows.k.desc(), rows.id.asc()).collect()
    assert [(r.k, r.id) for r in sorted(got, key=lambda r: r.place)] == sorted(((i % 7, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert sorted(r.place for r in got) == list(range(1000))


def test_tags_merge_by_name_and_blank_names_stay_apart(spark):
    tag = spark.createDataFrame([(9, "c++ "), (5, "C++"), (7, " c++"), (12, None), (13, None), (14, " ")], "id long, name string")
    got = {r.id: (r.name, r.merged_ids) for r in topics.merged_tags(tag).collect()}
    assert got == {5: ("C++", [7, 9]), 12: (None, []), 13: (None, []), 14: (" ", [])}
