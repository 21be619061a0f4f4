import pytest
from pyspark.sql import functions as F

from site_helpers import duck, tables_dir
from tagwise.plans import neighbours as nb
from tagwise.plans import sketches, tags

REACH_SQL = """
WITH posts AS (SELECT DISTINCT id AS question_id, mentee_id AS u FROM question
               UNION SELECT DISTINCT question_id, mentor_id FROM answer)
SELECT tag_id, count(DISTINCT u) AS reach FROM (
  SELECT tag_id, mentor_id AS u FROM tag_mentor UNION ALL SELECT tag_id, mentee_id FROM tag_mentee
  UNION ALL SELECT tq.tag_id, p.u FROM tag_question tq LEFT JOIN posts p ON tq.question_id = p.question_id)
WHERE tag_id IS NOT NULL GROUP BY tag_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_exact_for_small_tags(spark, folder):
    d = tables_dir(folder)
    got = {r["tag_id"]: r["reach"] for r in sketches.run_approx_tag_reach(spark, d).collect()}
    want = dict(duck(d).sql(REACH_SQL).fetchall())
    assert set(got) == set(want)
    for t, n in want.items():
        assert got[t] == n if n <= 1000 else abs(got[t] - n) <= 0.05 * n


def test_reach_estimates_large_tags_within_five_percent(spark):
    # Made-up pairs: one tag with 50,000 distinct users, one with 300.
    pairs = spark.range(50_000).select(F.lit(1).alias("tag_id"), F.concat(F.lit("u"), F.col("id")).alias("user"))
    pairs = pairs.unionByName(spark.range(300).select(F.lit(2).alias("tag_id"),
                                                      F.concat(F.lit("v"), F.col("id")).alias("user")))
    got = {r["tag_id"]: r["reach"] for r in sketches.approx_tag_reach(pairs).collect()}
    assert abs(got[1] - 50_000) <= 2500 and got[2] == 300


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, folder):
    d = tables_dir(folder)
    delays = sketches.answer_delays(*[spark.read.parquet(f"{d}/{t}.parquet")
                                      for t in ("tag_question", "question", "answer")])
    exact = delays.groupBy("tag_id").agg(F.sort_array(F.collect_list("delay")).alias("v")).collect()
    got = {r["tag_id"]: r for r in sketches.run_approx_answer_delay_quantiles(spark, d).collect()}
    assert set(got) == {r["tag_id"] for r in exact}
    for r in exact:
        v, g = r["v"], got[r["tag_id"]]
        assert g["answers"] == len(v)
        for p, q in ((0.5, g["p50"]), (0.9, g["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - q) < 1e-9]
            assert ranks and min(abs(k - p * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_cooccurrence_sketch_is_exact_for_small_sets(spark):
    d = tables_dir("sf0.01")
    exact = {(r["tag_a"], r["tag_b"]): r["questions"] for r in tags.run_tag_cooccurrence(spark, d).collect()}
    sizes = dict(duck(d).sql("SELECT tag_id, count(DISTINCT question_id) FROM tag_question GROUP BY 1").fetchall())
    got = {(r["tag_a"], r["tag_b"]): r["questions"] for r in sketches.run_approx_tag_cooccurrence(spark, d).collect()}
    for pair, n in exact.items():
        if sizes[pair[0]] <= sketches.SKETCH_SIZE and sizes[pair[1]] <= sketches.SKETCH_SIZE:
            assert got.get(pair) == n
    assert set(got) == set(exact)


def test_large_tags_with_one_common_question_are_reported(spark):
    # Made-up bridge rows: two tags of 5,000 questions share a single one.
    rows = spark.range(9999).selectExpr("explode(if(id = 4999, array(1L, 2L), array(if(id < 4999, 1L, 2L)))) as tag_id",
                                        "string(id) as question_id")
    got = sketches.approx_tag_cooccurrence(sketches.bottom_k_sketches(rows), tags.tag_cooccurrence(rows)).collect()
    assert [(r.tag_a, r.tag_b) for r in got] == [(1, 2)] and 1 <= got[0].questions <= 100


def test_user_neighbours_do_not_depend_on_the_block_size(spark):
    # Made-up ratings: 300 users, many of them alike.
    ratings = spark.range(300).selectExpr("concat('u', id) as user", "explode(sequence(id % 5, id % 5 + 3)) as tag_id",
                                          "int(1 + id % 9) as rating")
    small, large = (sorted(map(tuple, sketches.simhash_neighbours(ratings, tables=2, window=10, block=size).collect()))
                    for size in (10, 10_000))
    assert small == large and len({r[0] for r in small}) == 300


def test_user_neighbours_are_found_without_joining_pairs_to_ratings(spark, capsys):
    # Made-up ratings: 50 users with three tags each.
    ratings = spark.range(50).selectExpr("concat('u', id) as user", "explode(sequence(id % 5, id % 5 + 2)) as tag_id", "int(1 + id % 9) as rating")
    found = sketches.simhash_neighbours(ratings, tables=2, window=10)
    assert found.groupBy("user", "neighbour").count().where("count > 1").count() == 0
    capsys.readouterr()
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_sketch_estimates_large_overlaps(spark):
    # Made-up bridge rows: tags 1 and 2 each carry 5,000 questions, 2,000 shared.
    a = spark.range(0, 5000).select(F.lit(1).cast("bigint").alias("tag_id"), F.col("id").cast("string").alias("question_id"))
    b = spark.range(3000, 8000).select(F.lit(2).cast("bigint").alias("tag_id"), F.col("id").cast("string").alias("question_id"))
    rows = a.unionByName(b)
    got = sketches.approx_tag_cooccurrence(sketches.bottom_k_sketches(rows), tags.tag_cooccurrence(rows)).collect()
    assert len(got) == 1 and abs(got[0]["questions"] - 2000) <= 400


def test_user_neighbours_are_mostly_the_true_nearest(spark):
    d = tables_dir("sf0.01")
    ratings, _ = nb.load_model_ratings(spark, d)
    got = sketches.simhash_neighbours(ratings).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user"], []).append(r)
    assert all(len(v) <= 40 for v in by_user.values())
    # Brute force: whole-vector cosine of every pair of users sharing a tag.
    rows = ratings.collect()
    vec = {}
    for r in rows:
        vec.setdefault(r["user"], {})[r["tag_id"]] = r["rating"]
    norm = {u: sum(x * x for x in v.values()) ** 0.5 for u, v in vec.items()}
    sim = {}
    for u, vu in vec.items():
        for w, vw in vec.items():
            if u != w:
                dot = sum(x * vw[t] for t, x in vu.items() if t in vw)
                if dot:
                    sim[(u, w)] = dot / (norm[u] * norm[w])
    assert all(abs(sim[(r["user"], r["neighbour"])] - r["cosine"]) < 1e-9 for r in got)
    hits = total = 0
    for u in vec:
        true = sorted((s for (a, b), s in sim.items() if a == u), reverse=True)[:40]
        if not true:
            continue
        total += len(true)
        hits += min(len(true), sum(1 for r in by_user.get(u, []) if r["cosine"] >= true[-1] - 1e-12))
    assert hits >= 0.5 * total
