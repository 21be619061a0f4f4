"""Approximate jobs for scale: distinct counts, quantiles, set overlaps, neighbours.

* Tag reach: HyperLogLog++ distinct counts per tag; tags whose estimate is
  small are recounted exactly over their own rows only, so small counts are
  exact and large ones carry about 1% error.
* Answer delay quantiles: ``percentile_approx`` per tag (rank error at most
  1/accuracy), with the exact number of delays.
* Tag co-occurrence: a bottom-k sketch (the k smallest question-id hashes)
  per tag.  For every pair of tags on a common question, the overlap of the
  two sketches estimates the Jaccard index and from it the number of shared
  questions; sets no larger than k are exact.
* User neighbours: users are ordered by several SimHash signatures of their
  rating vectors; each user is compared only with the users next to it in
  each order, and the 40 most similar candidates are kept.  Users carry their
  ratings along, so no pair is joined to ratings.  Work is linear in
  the number of users for fixed window and table counts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.places import with_place
from tagwise.operators.topk import top_n_per_group
from tagwise.plans import neighbours as nb
from tagwise.plans import tags
from tagwise.plans.site import distinct_answers
from tagwise.sources.tables import read_tables

EXACT_BELOW = 1000
SKETCH_SIZE = 256


def tag_users(tag_mentor: DataFrame, tag_mentee: DataFrame, tag_question: DataFrame,
              question: DataFrame, answer: DataFrame) -> DataFrame:
    """(tag_id, user) rows for following, asking or answering; repeats allowed.

    A tag on questions without a known user has a row with a NULL user.
    """
    tq = tag_question.select("tag_id", "question_id")
    asked = question.select(F.col("id").alias("question_id"), F.col("mentee_id").alias("user"))
    answered = answer.select("question_id", F.col("mentor_id").alias("user"))
    posts = asked.unionByName(answered).distinct()
    return (tag_mentor.select("tag_id", F.col("mentor_id").alias("user"))
            .unionByName(tag_mentee.select("tag_id", F.col("mentee_id").alias("user")))
            .unionByName(tq.join(posts, "question_id", "left").select("tag_id", "user"))
            .where(F.col("tag_id").isNotNull()))


def approx_tag_reach(pairs: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    est = pairs.groupBy("tag_id").agg(F.approx_count_distinct("user", rsd).alias("approx"))
    small = est.where(F.col("approx") <= exact_below).select("tag_id")
    exact = (pairs.join(small, "tag_id", "left_semi").distinct()
             .groupBy("tag_id").agg(F.count("user").alias("exact")))
    return (est.join(exact, "tag_id", "left")
            .select("tag_id", F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("reach")))


def answer_delays(tag_question: DataFrame, question: DataFrame, answer: DataFrame) -> DataFrame:
    """(tag_id, delay hours as double) per distinct answer and distinct bridge row."""
    a = distinct_answers(answer, "question_id", "answered_date")
    q = question.select(F.col("id").alias("question_id"), "posted_date")
    hours = F.timestamp_diff("MICROSECOND", F.col("posted_date"), F.col("answered_date")) / 3.6e9
    tq = tag_question.select("tag_id", "question_id").distinct()
    return a.join(q, "question_id").join(tq, "question_id").select("tag_id", hours.alias("delay"))


def approx_answer_delay_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    pct = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (delays.groupBy("tag_id")
            .agg(F.count(F.lit(1)).alias("answers"), pct.alias("_p"))
            .select("tag_id", "answers", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))


def bottom_k_sketches(tag_question: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """(tag_id, size, sketch): exact set size and the k smallest question hashes, ascending."""
    tq = (tag_question.select("tag_id", "question_id").distinct()
          .withColumn("h", F.xxhash64("question_id")))
    sizes = tq.groupBy("tag_id").agg(F.count(F.lit(1)).alias("size"))
    smallest = top_n_per_group(tq, ["tag_id"], [F.col("h").asc(), F.col("question_id").asc()], k, "_r")
    sketch = smallest.groupBy("tag_id").agg(F.sort_array(F.collect_list("h")).alias("sketch"))
    return sizes.join(sketch, "tag_id")


def approx_tag_cooccurrence(sketches: DataFrame, pairs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """(tag_a, tag_b, questions, jaccard) estimated for ``pairs`` of tags known to share a question.

    Large tags that share few questions may have sketches without a common
    hash; the estimate is then the least that is possible, one question.
    """
    sa = sketches.select(F.col("tag_id").alias("tag_a"), F.col("size").alias("na"), F.col("sketch").alias("sa"))
    sb = sketches.select(F.col("tag_id").alias("tag_b"), F.col("size").alias("nb"), F.col("sketch").alias("sb"))
    both = pairs.select("tag_a", "tag_b").join(sa, "tag_a").join(sb, "tag_b")
    union_k = F.slice(F.sort_array(F.array_union("sa", "sb")), 1, k)
    shared = F.size(F.array_intersect(union_k, F.array_intersect("sa", "sb")))
    jac = shared / F.size(union_k)
    # A sketch holding a whole set (size <= k) gives the overlap exactly.
    whole = (F.col("na") <= k) & (F.col("nb") <= k)
    common = F.size(F.array_intersect("sa", "sb"))
    est = F.when(whole, common.cast("bigint")).otherwise(
        F.round(jac * (F.col("na") + F.col("nb")) / (F.lit(1.0) + jac)).cast("bigint"))
    exact_jac = common / (F.col("na") + F.col("nb") - common)
    return both.select("tag_a", "tag_b", F.greatest(est, F.lit(1)).alias("questions"),
                       F.when(whole, exact_jac).otherwise(jac).alias("jaccard"))


def _cosines_in_order(window: int, block: int):
    """Cosines of every user of a block with the users up to ``window`` places before and after, best first."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        table, place, rated = rows["t"].to_numpy(), rows["place"].to_numpy(), rows["rated"].combine_chunks()
        tags, at = np.unique(rated.flatten().field("o").to_numpy(zero_copy_only=False), return_inverse=True)
        vectors = np.zeros((len(rows), len(tags)))
        np.add.at(vectors, (np.repeat(np.arange(len(rows)), rated.value_lengths().to_numpy(zero_copy_only=False)), at),
                  rated.flatten().field("r").to_numpy(zero_copy_only=False))
        norms, found = np.sqrt((vectors * vectors).sum(axis=1)), []
        for k in range(1, min(window, len(rows) - 1) + 1):
            dots = np.einsum("ij,ij->i", vectors[:-k], vectors[k:])
            i = np.flatnonzero((dots != 0) & (table[:-k] == table[k:]))
            cosine = dots[i] / (norms[i] * norms[i + k])
            found += [(i, i + k, cosine), (i + k, i, cosine)]
        i, j, cosine = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        own = (place // block == rows["block"].to_numpy())[i]
        i, j, cosine = i[own], j[own], cosine[own]
        order = np.argsort(i, kind="stable")
        users, starts = np.unique(i[order], return_index=True)
        names = rows["e"].combine_chunks()
        near = pa.StructArray.from_arrays([pa.array(-np.round(cosine[order], 9)), names.take(pa.array(j[order])), pa.array(cosine[order])],
                                          names=["distance", "neighbour", "cosine"])
        offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
        return pa.table([names.take(pa.array(users)), pa.ListArray.from_arrays(offsets, near)], names=["user", "near"])
    return run


def simhash_neighbours(ratings: DataFrame, n: int = nb.NEIGHBOURS, tables: int = 4, window: int = 20,
                       bits: int = 32, seed: int = 0, block: int = 10_000) -> DataFrame:
    """(user, rank, neighbour, cosine): about the ``n`` most similar users per rating user.

    Similarity is the cosine of whole rating vectors (unrated tags count as
    0), the measure SimHash approximates.  Each table draws ``bits`` random
    hyperplanes over the tags (a value per (tag, bit) from a hash, so
    nothing is collected) and orders users by the resulting signature; users
    within ``window`` places of each other become candidates.  Orders are
    read in blocks of ``block`` users (at least ``window``) that overlap, so
    the candidates do not depend on the block size and no task sees a whole order.
    """
    eor = nb.oriented(ratings, "user")
    signed = []
    for t in range(tables):
        plane = lambda b: (F.pmod(F.xxhash64(F.lit(seed), F.lit(t), F.lit(b), F.col("o")), F.lit(2001))
                           - 1000).cast("double")
        proj = eor.select("e", F.struct("o", "r").alias("rating"), *[(F.col("r") * plane(b)).alias(f"p{b}") for b in range(bits)])
        sums = proj.groupBy("e").agg(*[F.sum(f"p{b}").alias(f"p{b}") for b in range(bits)],
                                      F.collect_list("rating").alias("rated"))
        sig = reduce(lambda acc, b: acc + F.when(F.col(f"p{b}") > 0, F.lit(1 << b)).otherwise(F.lit(0)),
                     range(bits), F.lit(0).cast("bigint"))
        signed.append(sums.select(F.lit(t).alias("t"), sig.alias("sig"), "e", "rated"))
    ordered = with_place(reduce(lambda a, b: a.unionByName(b), signed), F.col("t").asc(), F.col("sig").asc(), F.col("e").asc())
    # A user also joins the blocks before and after its own if their users reach it.
    blocks = F.array_distinct(F.array(*[F.floor((F.col("place") + step) / block) for step in (0, -window, window)]))
    near = (ordered.select("t", "e", "place", "rated", F.explode(blocks).alias("block")).groupBy("block")
            .applyInArrow(_cosines_in_order(window, block), "user string, near array<struct<distance: double, neighbour: string, cosine: double>>"))
    # The same neighbour found in several orders has the same distance, so its copies stand side by side.
    merged = near.groupBy("user").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    once = F.filter("near", lambda x, i: (i == 0) | (x["neighbour"] != F.get("near", i - 1)["neighbour"]))
    return (merged.select("user", F.posexplode(F.slice(once, 1, n)).alias("at", "x"))
            .select("user", (F.col("at") + 1).alias("rank"), "x.neighbour", "x.cosine"))


# ---------------------------------------------------------------- jobs on a tables folder

def run_approx_tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag_mentor", "tag_mentee", "tag_question", "question", "answer"])
    return approx_tag_reach(tag_users(**t))


def run_approx_answer_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag_question", "question", "answer"])
    return approx_answer_delay_quantiles(answer_delays(**t))


def run_approx_tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    tag_question = read_tables(spark, tables_dir, ["tag_question"])["tag_question"]
    return approx_tag_cooccurrence(bottom_k_sketches(tag_question), tags.tag_cooccurrence(tag_question))


def run_approx_user_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash_neighbours(nb.load_model_ratings(spark, tables_dir)[0])
