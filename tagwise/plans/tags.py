"""Tag ranking and derived user-tag ratings.

A tag's popularity is the number of distinct mentors and mentees following
it plus the number of distinct questions carrying it.  A user's rating of a
tag combines following it (worth ``follow_weight``) with the user's
questions and answers on questions carrying it (capped at ``activity_cap``).
The ratings of the most popular tags feed association mining and the
recommenders.

Plan shape.  Every count is taken after deduplicating the bridge rows, with
map-side partial aggregation before each shuffle, so a mentor who writes a
tenth of all answers collapses to one row per (mentor, question) on each map
task.  The top-k tag list has at most ``k`` rows and is the only broadcast
side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.operators.topk import top_k
from tagwise.sources.tables import read_tables

TOP_TAGS = 50
FOLLOW_WEIGHT = 5
ACTIVITY_CAP = 5
MIN_RATINGS = 4

RATING_TABLES = ["tag", "tag_mentor", "tag_mentee", "tag_question", "question", "answer"]


def tag_links(tag_mentor: DataFrame, tag_mentee: DataFrame, tag_question: DataFrame) -> DataFrame:
    """Distinct (tag_id, kind, member) links from the three bridges."""
    return (tag_mentor.select("tag_id", F.lit("mentor").alias("kind"), F.col("mentor_id").alias("member"))
            .unionByName(tag_mentee.select("tag_id", F.lit("mentee").alias("kind"),
                                           F.col("mentee_id").alias("member")))
            .unionByName(tag_question.select("tag_id", F.lit("question").alias("kind"),
                                             F.col("question_id").alias("member")))
            .where(F.col("tag_id").isNotNull() & F.col("member").isNotNull())
            .distinct())


def tag_counts(tag: DataFrame, tag_mentor: DataFrame, tag_mentee: DataFrame,
               tag_question: DataFrame) -> DataFrame:
    """Every tag row with its distinct mentor, mentee and question counts and score."""
    counts = (tag_links(tag_mentor, tag_mentee, tag_question)
              .groupBy("tag_id")
              .agg(F.count_if(F.col("kind") == "mentor").alias("num_mentor"),
                   F.count_if(F.col("kind") == "mentee").alias("num_mentee"),
                   F.count_if(F.col("kind") == "question").alias("num_question")))
    scored = (tag.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name"))
              .join(counts, "tag_id", "left")
              .na.fill(0, ["num_mentor", "num_mentee", "num_question"]))
    return scored.withColumn(
        "score", F.col("num_mentor") + F.col("num_mentee") + F.col("num_question"))


def tag_score(tag: DataFrame, tag_mentor: DataFrame, tag_mentee: DataFrame,
              tag_question: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """The ``k`` best tags by score, ties by lower tag id, ranked from 1."""
    ranked = top_k(tag_counts(tag, tag_mentor, tag_mentee, tag_question),
                   [F.col("score").desc(), F.col("tag_id").asc()], k)
    return ranked.select("rank", "tag_id", "tag_name", "num_mentor", "num_mentee",
                         "num_question", "score")


def materialized_top(top: DataFrame) -> DataFrame:
    """The top-k tag list computed once and held as a small local relation.

    The list has at most k rows, so it is collected and rebuilt locally;
    every later use reads those rows instead of rescanning the bridges.
    """
    return top.sparkSession.createDataFrame(top.collect(), top.schema)


def active_users(tag_mentor: DataFrame, tag_mentee: DataFrame, question: DataFrame,
                 answer: DataFrame) -> DataFrame:
    """Every distinct id that follows a tag, asks a question or answers one."""
    ids = (tag_mentor.select(F.col("mentor_id").alias("user"))
           .unionByName(tag_mentee.select(F.col("mentee_id").alias("user")))
           .unionByName(question.select(F.col("mentee_id").alias("user")))
           .unionByName(answer.select(F.col("mentor_id").alias("user"))))
    return ids.where(F.col("user").isNotNull()).distinct()


def user_posts(question: DataFrame, answer: DataFrame) -> DataFrame:
    """(user, question_id, posts): questions asked and distinct answers given.

    Answer rows that repeat an id are re-sent copies, equal in every column, and count once; question
    ids are unique.  Posts are dealt out by question once: there copies meet, posts are
    summed per user, and joins find the question's tags.
    """
    asked = question.select(F.col("mentee_id").alias("user"), F.col("id").alias("question_id"),
                            F.lit(None).cast("string").alias("answer_id"), F.lit(False).alias("answered"))
    answers = answer.select(F.col("mentor_id").alias("user"), "question_id", F.col("id").alias("answer_id"),
                            F.lit(True).alias("answered"))
    return (asked.unionByName(answers)
            .where(F.col("user").isNotNull() & F.col("question_id").isNotNull())
            .repartition("question_id")
            .groupBy("user", "question_id", "answered", "answer_id").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("user", "question_id").agg(F.sum(F.when(F.col("answered"), 1).otherwise(F.col("copies"))).alias("posts")))


def user_tag_activity(tag_question: DataFrame, question: DataFrame, answer: DataFrame,
                      tags: DataFrame | None = None) -> DataFrame:
    """(user, tag_id, activity): a user's posts on questions carrying each tag."""
    tq = _question_tags(tag_question, tags)
    return (user_posts(question, answer).join(tq, "question_id")
            .groupBy("user", "tag_id").agg(F.sum("posts").alias("activity")))


def user_tag_follows(tag_mentor: DataFrame, tag_mentee: DataFrame) -> DataFrame:
    """(user, tag_id, roles): followed pairs and the sorted bridges that hold them."""
    rows = (tag_mentor.select(F.col("mentor_id").alias("user"), "tag_id", F.lit("mentor").alias("role"))
            .unionByName(tag_mentee.select(F.col("mentee_id").alias("user"), "tag_id",
                                           F.lit("mentee").alias("role"))))
    return (rows.where(F.col("user").isNotNull() & F.col("tag_id").isNotNull())
            .groupBy("user", "tag_id").agg(F.sort_array(F.collect_set("role")).alias("roles")))


def _question_tags(tag_question: DataFrame, tags: DataFrame | None) -> DataFrame:
    tq = tag_question.select("tag_id", "question_id").where(
        F.col("tag_id").isNotNull() & F.col("question_id").isNotNull())
    if tags is not None:
        tq = tq.join(F.broadcast(tags.select("tag_id")), "tag_id", "left_semi")
    return tq.repartition("question_id").distinct()  # by question, as joins need them


def tag_ratings(tag_mentor: DataFrame, tag_mentee: DataFrame, tag_question: DataFrame,
                question: DataFrame, answer: DataFrame, tags: DataFrame | None = None,
                follow_weight: int = FOLLOW_WEIGHT, activity_cap: int = ACTIVITY_CAP) -> DataFrame:
    """(user, tag_id, rating) for every pair with a follow or some activity.

    ``tags`` restricts the tags considered (a bounded list, broadcast); with
    None every tag counts.  Follows and activity are unioned and aggregated
    once on (user, tag_id), so the plan holds no outer join and no product.
    """
    tq = _question_tags(tag_question, tags)
    activity_rows = (user_posts(question, answer).join(tq, "question_id")
                     .select("user", "tag_id", F.col("posts").alias("activity"),
                             F.lit(0).alias("follows")))
    follow_rows = (tag_mentor.select(F.col("mentor_id").alias("user"), "tag_id")
                   .unionByName(tag_mentee.select(F.col("mentee_id").alias("user"), "tag_id"))
                   .where(F.col("user").isNotNull() & F.col("tag_id").isNotNull()))
    if tags is not None:
        follow_rows = follow_rows.join(F.broadcast(tags.select("tag_id")), "tag_id", "left_semi")
    follow_rows = follow_rows.select("user", "tag_id", F.lit(0).cast("bigint").alias("activity"),
                                     F.lit(1).alias("follows"))
    pairs = (activity_rows.unionByName(follow_rows)
             .groupBy("user", "tag_id")
             .agg(F.max("follows").alias("follows"), F.sum("activity").alias("activity")))
    rating = (F.col("follows") * follow_weight
              + F.least(F.col("activity"), F.lit(activity_cap))).cast("int")
    return pairs.select("user", "tag_id", rating.alias("rating")).where(F.col("rating") >= 1)


def user_item_rating(tag: DataFrame, tag_mentor: DataFrame, tag_mentee: DataFrame,
                     tag_question: DataFrame, question: DataFrame, answer: DataFrame,
                     k: int = TOP_TAGS, follow_weight: int = FOLLOW_WEIGHT,
                     activity_cap: int = ACTIVITY_CAP, top: DataFrame | None = None) -> DataFrame:
    """Ratings of the ``k`` top tags; ``item`` is the tag name (may be NULL)."""
    if top is None:
        top = materialized_top(tag_score(tag, tag_mentor, tag_mentee, tag_question, k))
    names = top.select("tag_id", F.col("tag_name").alias("item"))
    ratings = tag_ratings(tag_mentor, tag_mentee, tag_question, question, answer,
                          tags=names, follow_weight=follow_weight, activity_cap=activity_cap)
    return ratings.join(F.broadcast(names), "tag_id").select("user", "tag_id", "item", "rating")


def keep_active_raters(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Rows of users holding at least ``min_ratings`` rating rows."""
    w = Window.partitionBy("user")
    return (ratings.withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") >= min_ratings).drop("_n"))


def partial_user_item_rating(tag: DataFrame, tag_mentor: DataFrame, tag_mentee: DataFrame,
                             tag_question: DataFrame, question: DataFrame, answer: DataFrame,
                             k: int = TOP_TAGS, min_ratings: int = MIN_RATINGS,
                             top: DataFrame | None = None) -> DataFrame:
    return keep_active_raters(
        user_item_rating(tag, tag_mentor, tag_mentee, tag_question, question, answer, k, top=top),
        min_ratings)


def tag_cooccurrence(tag_question: DataFrame) -> DataFrame:
    """(tag_a, tag_b, questions): distinct questions carrying both tags, tag_a < tag_b.

    The self-join is keyed by question, and a question carries only a few
    tags, so the pairs per key stay small whatever the table size.
    """
    tq = _question_tags(tag_question, None)
    a = tq.select(F.col("tag_id").alias("tag_a"), "question_id")
    b = tq.select(F.col("tag_id").alias("tag_b"), "question_id")
    return (a.join(b, "question_id").where(F.col("tag_a") < F.col("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions")))


# ---------------------------------------------------------------- jobs on a tables folder

def load_rating_inputs(spark: SparkSession, tables_dir: str) -> dict:
    return read_tables(spark, tables_dir, RATING_TABLES)


def run_tag_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag", "tag_mentor", "tag_mentee", "tag_question"])
    return tag_score(t["tag"], t["tag_mentor"], t["tag_mentee"], t["tag_question"])


def run_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag_mentor", "tag_mentee", "question", "answer"])
    return active_users(t["tag_mentor"], t["tag_mentee"], t["question"], t["answer"])


def run_user_tag_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag_question", "question", "answer"])
    return user_tag_activity(t["tag_question"], t["question"], t["answer"])


def run_user_tag_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag_mentor", "tag_mentee"])
    return user_tag_follows(t["tag_mentor"], t["tag_mentee"])


def run_user_item_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_rating_inputs(spark, tables_dir)
    return user_item_rating(**t)


def run_partial_user_item_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_rating_inputs(spark, tables_dir)
    return partial_user_item_rating(**t)


def run_tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["tag_question"])
    return tag_cooccurrence(t["tag_question"])


def register_rating_views(spark: SparkSession, tables: dict, keep=lambda df, name: df) -> list[str]:
    """Register tag_score, user_item_rating and partial_user_item_rating as stacked views.

    Each view reads the one before it by name, so a later job (or a SQL
    user) can query any stage.  Re-registering replaces the views.  ``keep(df, name)`` may save
    the ranking and the partial ratings, and return what their views read instead.
    """
    keep(tag_score(tables["tag"], tables["tag_mentor"], tables["tag_mentee"],
                   tables["tag_question"]), "tag_score").createOrReplaceTempView("tag_score")
    user_item_rating(**tables, top=spark.table("tag_score")).createOrReplaceTempView("user_item_rating")
    keep(keep_active_raters(spark.table("user_item_rating")), "partial_user_item_rating").createOrReplaceTempView(
        "partial_user_item_rating")
    return ["tag_score", "user_item_rating", "partial_user_item_rating"]


def run_rating_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = register_rating_views(spark, load_rating_inputs(spark, tables_dir))
    counts = [spark.table(n).select(F.lit(n).alias("view_name"),
                                    F.count(F.lit(1)).alias("row_count")) for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
