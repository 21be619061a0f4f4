"""Bring people together: mentees for study groups, mentors for unanswered questions.

Hot keys.  A popular tag links many mentors with many questions, and many mentees with
many study groups.  Both jobs therefore compare blocks of people with blocks of tag
sets (see :mod:`tagwise.operators.tag_match`) and join no rows by tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.scalars import plain_name
from tagwise.operators.tag_match import best_by_tags
from tagwise.plans.site import unanswered_questions
from tagwise.session import checkpoint, new_run_folder
from tagwise.sources.tables import read_tables, table_path

LISTED = 10


def tags_by_district(people: DataFrame, links: DataFrame, person: str) -> DataFrame:
    """(``person``, place, tags) with the distinct followed tags; people without a district have no row.

    Districts are compared without case and outer white space.  Someone with
    several rows lives in every district they name.
    """
    homes = people.select(F.col("id").alias(person), plain_name(F.col("district")).alias("place")).where("place <> ''")
    return homes.distinct().join(links.groupBy(person).agg(F.collect_set("tag_id").alias("tags")), person)


def suggest_group_members(tables: dict[str, DataFrame], n: int = LISTED) -> DataFrame:
    """Up to ``n`` mentees per study group who live in its mentor's district and share most tags with the mentor.

    Members of the group are left out.  Ties go to the lower mentee id.
    """
    leaders = tables["mentoring_group"].select(F.col("id").alias("key"), F.col("mentor").alias("mentor_id")).distinct()
    wanted = (tags_by_district(tables["mentor"], tables["tag_mentor"], "mentor_id").join(leaders, "mentor_id")
              .groupBy("key", "place").agg(F.array_distinct(F.flatten(F.collect_list("tags"))).alias("tags")))
    joined = tables["group_membership"].groupBy("mentee_id").agg(F.collect_set("group_id").alias("barred"))
    mentees = tags_by_district(tables["mentee"], tables["tag_mentee"], "mentee_id").join(joined, "mentee_id", "left").select(
        F.col("mentee_id").alias("person"), "place", "tags", F.transform("tags", lambda _: F.lit(1.0)).alias("weights"), "barred")
    return best_by_tags(wanted, mentees, n).select(
        F.col("key").alias("group_id"), "rank", F.col("person").alias("mentee_id"), F.col("total").alias("shared_tags"))


def route_questions(tables: dict[str, DataFrame], n: int = LISTED) -> DataFrame:
    """Up to ``n`` mentors per unanswered question with the most answers on its tags.

    An answer counts once for every tag that its question shares with the
    unanswered one.  Ties go to the lower mentor id.  Answers shrink to one row per mentor
    before unknown mentors are left out.
    """
    tagged = tables["tag_question"].select("question_id", "tag_id").where("tag_id is not null")  # repeated links fall away below
    answers = tables["answer"].select("id", "mentor_id", "question_id").where("id is not null and mentor_id is not null")
    given = (answers.join(tagged, "question_id").select("mentor_id", "tag_id", "id").distinct()
             .groupBy("mentor_id", "tag_id").agg(F.count(F.lit(1)).cast("double").alias("answers"))
             .groupBy("mentor_id").agg(F.collect_list(F.struct("tag_id", "answers")).alias("of"))
             .join(tables["mentor"].select(F.col("id").alias("mentor_id")), "mentor_id", "left_semi"))
    mentors = given.select(F.col("mentor_id").alias("person"), F.lit("").alias("place"), F.col("of.tag_id").alias("tags"),
                           F.col("of.answers").alias("weights"), F.lit(None).cast("array<string>").alias("barred"))

    waiting = unanswered_questions(tables["question"], tables["answer"]).select(F.col("id").alias("question_id"))
    topics = checkpoint(tagged.join(waiting, "question_id", "left_semi").groupBy("question_id")
                        .agg(F.sort_array(F.collect_set("tag_id")).alias("tags"))
                        .withColumn("key", F.concat_ws(",", F.col("tags").cast("array<string>"))))
    best = best_by_tags(topics.select("key", F.lit("").alias("place"), "tags").distinct(), mentors, n)
    return topics.join(best, "key").select("question_id", "rank", F.col("person").alias("mentor_id"), F.col("total").alias("record"))


# ---------------------------------------------------------------- jobs on a tables folder

def run_suggest_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_group_members(read_tables(spark, tables_dir, [
        "mentoring_group", "group_membership", "mentor", "mentee", "tag_mentor", "tag_mentee"]))


def run_route_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of mentors per unanswered question as a table and return it."""
    path = table_path(new_run_folder(spark, "routes"), "question_route")
    route_questions(read_tables(spark, tables_dir, ["question", "answer", "tag_question", "mentor"])).write.parquet(path)
    return spark.read.parquet(path)
