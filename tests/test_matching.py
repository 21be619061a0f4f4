import numpy as np
import pytest
from pyspark.sql import functions as F

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.operators import tag_match
from tagwise.plans import matching, matching_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (matching.run_suggest_group_members, matching_sql.SUGGEST_GROUP_MEMBERS_SQL),
    (matching.run_route_questions, matching_sql.ROUTE_QUESTIONS_SQL)], ids=["group_members", "routes"])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_answers_count_once_per_shared_tag(spark):
    tables = {
        "question": spark.createDataFrame([(q, None, None) for q in ("open", "open", "a", "b")], "id string, mentee_id string, posted_date date"),
        "answer": spark.createDataFrame([("1", "m", "a"), ("2", "m", "a"), ("2", "m", "a"), ("3", "m", "b"), ("4", "gone", "a")],
                                        "id string, mentor_id string, question_id string"),
        "tag_question": spark.createDataFrame([(1, "open"), (2, "open"), (1, "a"), (2, "a"), (2, "b"), (3, "b")], "tag_id long, question_id string"),
        "mentor": spark.createDataFrame([("m",), ("m",)], "id string")}
    assert [tuple(r) for r in matching.route_questions(tables).collect()] == [("open", 1, "m", 5)]


def test_members_are_not_suggested_and_districts_match_loosely(spark):
    def links(rows, person):
        return spark.createDataFrame(rows, f"tag_id long, {person} string")
    tables = {
        "mentoring_group": spark.createDataFrame([("g", "m"), ("h", "unknown")], "id string, mentor string"),
        "mentor": spark.createDataFrame([("m", " North ")], "id string, district string"),
        "mentee": spark.createDataFrame([("a", "north"), ("b", "NORTH"), ("b", "south"), ("c", "north"), ("d", "south"), ("e", None)],
                                        "id string, district string"),
        "tag_mentor": links([(1, "m"), (2, "m"), (2, "m")], "mentor_id"),
        "tag_mentee": links([(1, "a"), (1, "b"), (2, "b"), (1, "c"), (1, "d"), (1, "e"), (3, "a")], "mentee_id"),
        "group_membership": spark.createDataFrame([("g", "c")], "group_id string, mentee_id string")}
    assert [tuple(r) for r in matching.suggest_group_members(tables).collect()] == [("g", 1, "b", 2), ("g", 2, "a", 1)]


@pytest.mark.parametrize("people,sets", [(3, 2), (100, 100)])
def test_best_people_do_not_depend_on_blocks_and_no_rows_are_joined_by_tag(spark, monkeypatch, capsys, people, sets):
    # Made-up people and sets: everyone shares tag 1.
    monkeypatch.setattr(tag_match, "BLOCK_PEOPLE", people)
    monkeypatch.setattr(tag_match, "BLOCK_SETS", sets)
    crowd = spark.range(12).selectExpr("concat('p', char(97 + id)) as person", "'x' as place", "array(1L, 2 + id % 3) as tags",
                                       "array(1D, 2D) as weights", "if(id = 1, array('s2'), null) as barred")
    wanted = spark.range(5).selectExpr("concat('s', id) as key", "'x' as place", "array(1L, id + 2) as tags")
    got = tag_match.best_by_tags(wanted, crowd, 2)
    assert sorted(map(tuple, got.collect())) == [
        ("s0", 1, "pa", 3), ("s0", 2, "pd", 3), ("s1", 1, "pb", 3), ("s1", 2, "pe", 3), ("s2", 1, "pc", 3), ("s2", 2, "pf", 3),
        ("s3", 1, "pa", 1), ("s3", 2, "pb", 1), ("s4", 1, "pa", 1), ("s4", 2, "pb", 1)]
    capsys.readouterr()
    got.explain()
    assert "Join" not in capsys.readouterr().out


def test_people_and_sets_are_computed_once(spark):
    # Made-up people and sets, counted as they are computed.
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        made.add(1)
        return name
    people = spark.range(7).select(counted(F.concat(F.lit("p"), "id")).alias("person"), F.lit("").alias("place"), F.expr("array(1L) tags"),
                                   F.expr("array(1D) weights"), F.expr("cast(null as array<string>) barred"))
    sets = spark.range(3).select(counted(F.concat(F.lit("s"), "id")).alias("key"), F.lit("").alias("place"), F.expr("array(1L) tags"))
    assert tag_match.best_by_tags(sets, people, 2).count() == 6
    assert made.value == 10


def test_odd_answers_and_links_have_no_part_in_routes(spark):
    # Made-up rows: missing ids, an unknown mentor, a link without a question, repeated links, and an answer sent again
    # for another question.
    tables = {
        "question": spark.createDataFrame([("open", None, None), (None, None, None)], "id string, mentee_id string, posted_date date"),
        "answer": spark.createDataFrame([("1", "m", "a"), ("1", "m", "b"), (None, "m", "a"), ("2", None, "a"), ("3", "gone", "a"), ("4", "m", None)],
                                        "id string, mentor_id string, question_id string"),
        "tag_question": spark.createDataFrame([(1, "open"), (1, "open"), (1, "a"), (1, "a"), (1, "b"), (1, None), (None, "open")], "tag_id long, question_id string"),
        "mentor": spark.createDataFrame([("m",), (None,)], "id string")}
    assert [tuple(r) for r in matching.route_questions(tables).collect()] == [("open", 1, "m", 1)]


def test_only_people_who_can_be_among_the_best_are_added_up():
    # Made-up weights: person p has weight p % 1000 on tag 1 and 999 - p % 1000 on tag 2, which half of them lack.
    everyone = np.arange(20_000)
    some = everyone[::2]
    tags = [tag_match._Tag(everyone, everyone % 1000.0), tag_match._Tag(some, 999.0 - some % 1000)]
    whole = np.bincount(np.concatenate([everyone, some]), np.concatenate([tag.weights for tag in tags]))
    few, totals = tag_match._totals(tags[:1], 5, len(everyone), [999, 1999])
    assert few.tolist() == list(range(2999, 20_000, 1000)) and (totals == 999).all()
    likely, totals = tag_match._totals(tags, 5, len(everyone), [])
    assert (totals == whole[likely]).all() and set(np.flatnonzero(whole == whole.max())) <= set(likely)


def test_best_people_equal_plain_sums(spark):
    # Made-up people, a few of whom have large weights, and sets of one to four tags.
    dice = np.random.default_rng(7)
    people = [(f"p{i}", "", tags, np.floor(dice.pareto(1, len(tags)) + 1).tolist(), ["s3", "s4"] if i % 50 == 0 else None)
              for i in range(3000) if (tags := np.flatnonzero(dice.random(12) < 0.3).tolist())]
    sets = [(f"s{i}", "", dice.choice(13, 1 + i % 4, replace=False).tolist()) for i in range(20)]
    want = []
    for key, _, wanted in sets:
        totals = [(-sum(w for t, w in zip(tags, weights) if t in wanted), person) for person, _, tags, weights, barred in people
                  if not (barred and key in barred)]
        want += [(key, rank, person, int(-total)) for rank, (total, person) in enumerate(sorted(totals)[:5], 1) if total]
    got = tag_match.best_by_tags(
        spark.createDataFrame(sets, "key string, place string, tags array<long>"),
        spark.createDataFrame(people, "person string, place string, tags array<long>, weights array<double>, barred array<string>"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
