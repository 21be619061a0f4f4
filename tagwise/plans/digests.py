"""Digest emails: which questions to send next, and how soon mentors answer them.

Plan shape.  A popular tag has many followers and many open questions, and
their product would swamp any join.  A mentor's ten newest candidates lie
among the newest ``10 + n`` open questions of each followed tag, where ``n``
is how many open questions the mentor was already sent, so only those are
fetched, by their position in the order of each tag's questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.scalars import plain_name
from tagwise.operators.places import with_place
from tagwise.operators.topk import top_n_per_group
from tagwise.plans.site import email_questions, unanswered_questions
from tagwise.session import new_run_folder
from tagwise.sources.tables import read_tables

DIGEST_QUESTIONS = 10


def plan_digests(mentor: DataFrame, tag_mentor: DataFrame, tag_question: DataFrame, question: DataFrame,
                 answer: DataFrame, email: DataFrame, n: int = DIGEST_QUESTIONS) -> DataFrame:
    """(recipient_id, question_ids): the newest open questions on followed tags not sent before.

    Open questions have no answer.  Up to ``n`` ids per mentor, latest first,
    ties by lower id; mentors without a candidate have no row.
    """
    open_questions = unanswered_questions(question, answer).select(F.col("id").alias("question_id"), "posted_date")
    sent = (email_questions(email).select("recipient_id", "question_id").distinct()
            .join(open_questions, "question_id", "left_semi"))
    placed = with_place(tag_question.select("tag_id", "question_id").distinct().join(open_questions, "question_id"),
                        F.col("tag_id").asc(), F.col("posted_date").desc(), F.col("question_id").asc())
    tags = placed.groupBy("tag_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    passed_over = sent.groupBy("recipient_id").agg(F.count(F.lit(1)).alias("sent"))
    follows = (tag_mentor.select(F.col("mentor_id").alias("recipient_id"), "tag_id").distinct()
               .join(mentor.select(F.col("id").alias("recipient_id")), "recipient_id", "left_semi")
               .join(passed_over, "recipient_id", "left"))
    last = F.least(F.col("last"), F.col("first") + F.coalesce("sent", F.lit(0)) + (n - 1))
    wanted = follows.join(tags, "tag_id").select("recipient_id", F.explode(F.sequence("first", last)).alias("place"))
    candidates = (wanted.join(placed.select("place", "question_id", "posted_date"), "place").drop("place").distinct()
                  .join(sent, ["recipient_id", "question_id"], "left_anti"))
    best = top_n_per_group(candidates, ["recipient_id"], [F.col("posted_date").desc(), F.col("question_id").asc()], n)
    ids = F.transform(F.array_sort(F.collect_list(F.struct("rank", "question_id"))), lambda q: q["question_id"])
    return best.groupBy("recipient_id").agg(ids.alias("question_ids"))


def answer_latency_by_frequency(email: DataFrame, answer: DataFrame) -> DataFrame:
    """Share of listed questions that the recipient answered after the email, and how soon, per digest level.

    Levels that differ in case or outer blanks are one.  A question counts
    for every email that lists it; its latency runs to the first answer at
    or after the email.  Medians are read off the global order of latencies.
    """
    sent = email.select("id", plain_name(F.col("frequency_level")).alias("frequency_level")).distinct()
    answers = answer.select(F.col("mentor_id").alias("recipient_id"), "question_id", "answered_date").distinct()
    listed = email_questions(email).where(F.col("question_id").isNotNull())
    after = F.when(F.col("answered_date") >= F.col("date_sent"), F.col("answered_date"))
    first = (listed.join(answers, ["recipient_id", "question_id"], "left")
             .groupBy("email_id", "question_id", "date_sent").agg(F.min(after).alias("first")))
    latency = first.join(sent.withColumnRenamed("id", "email_id"), "email_id").select(
        "frequency_level", "email_id", "question_id",
        (F.timestamp_diff("MICROSECOND", F.col("date_sent"), F.col("first")) / 3.6e9).alias("hours"))
    placed = with_place(latency, F.col("frequency_level").asc(), F.col("hours").asc_nulls_last(),
                        F.col("email_id").asc(), F.col("question_id").asc())
    levels = placed.groupBy("frequency_level").agg(
        F.count(F.lit(1)).alias("listings"), F.count("hours").alias("answered"), F.avg("hours").alias("mean_hours"),
        F.min("place").alias("start"))
    middle = (F.col("start") + F.floor((F.col("answered") - 1) / 2), F.col("start") + F.floor(F.col("answered") / 2))
    medians = (placed.join(levels.select("frequency_level", "start", "answered"), "frequency_level")
               .where((F.col("answered") > 0) & F.col("place").between(*middle))
               .groupBy("frequency_level").agg(F.avg("hours").alias("median_hours")))
    return (sent.select("frequency_level").distinct().join(levels, "frequency_level", "left")
            .join(medians, "frequency_level", "left").na.fill(0, ["listings", "answered"])
            .select("frequency_level", "listings", "answered",
                    F.when(F.col("listings") > 0, F.col("answered") / F.col("listings")).alias("conversion"),
                    "mean_hours", "median_hours"))


# ---------------------------------------------------------------- jobs on a tables folder

def run_plan_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next digest of every mentor to a new table and return it."""
    t = read_tables(spark, tables_dir, ["mentor", "tag_mentor", "tag_question", "question", "answer", "email"])
    path = new_run_folder(spark, "digests") + "/digest"
    plan_digests(**t).write.parquet(path)
    return spark.read.parquet(path)


def run_answer_latency_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_latency_by_frequency(**read_tables(spark, tables_dir, ["email", "answer"]))
