"""Operational reports over the site's raw tables.

Answer and email rows that repeat an id are re-sent copies and count once.
Every report aggregates the large child table by its join key before
joining (map-side partial aggregation first), so a question with thousands
of answers or a mentor with a tenth of all answers becomes one row before
any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.scalars import avg_decimal, hours_between
from tagwise.operators.topk import top_k
from tagwise.plans.features import insert_ignore, path_exists
from tagwise.session import new_run_folder
from tagwise.sources.tables import read_tables, table_path

TOP_MENTORS = 100


def distinct_answers(answer: DataFrame, *cols: str) -> DataFrame:
    return answer.select("id", *cols).dropDuplicates(["id"])


def question_first_answer(question: DataFrame, answer: DataFrame) -> DataFrame:
    per_q = (distinct_answers(answer, "question_id", "answered_date")
             .groupBy("question_id")
             .agg(F.count(F.lit(1)).alias("answers"),
                  F.min("answered_date").alias("first_answered_date")))
    q = question.select(F.col("id").alias("question_id"), "posted_date")
    return q.join(per_q, "question_id").select(
        "question_id", "answers", "first_answered_date",
        hours_between(F.col("posted_date"), F.col("first_answered_date")).cast("bigint")
        .alias("hours_to_first"))


def unanswered_questions(question: DataFrame, answer: DataFrame) -> DataFrame:
    referenced = answer.select(F.col("question_id").alias("id")).where(F.col("id").isNotNull())
    return question.select("id", "mentee_id", "posted_date").join(referenced, "id", "left_anti")


def top_mentors_by_answers(mentor: DataFrame, answer: DataFrame, k: int = TOP_MENTORS) -> DataFrame:
    per_mentor = (distinct_answers(answer, "mentor_id", "score").groupBy("mentor_id")
                  .agg(F.count(F.lit(1)).alias("answers"), F.avg("score").alias("avg_score")))
    known = per_mentor.join(mentor.select(F.col("id").alias("mentor_id")), "mentor_id", "left_semi")
    ranked = top_k(known, [F.col("answers").desc(), F.col("mentor_id").asc()], k)
    return ranked.select("rank", "mentor_id", "answers", "avg_score")


def email_questions(email: DataFrame) -> DataFrame:
    """(email_id, recipient_id, date_sent, question_id): one row per listed question."""
    return (email.select("id", "recipient_id", "date_sent", "question_ids").dropDuplicates(["id"])
            .select(F.col("id").alias("email_id"), "recipient_id", "date_sent",
                    F.explode(F.array_distinct("question_ids")).alias("question_id")))


def email_answer_conversion(email: DataFrame, answer: DataFrame) -> DataFrame:
    latest = (distinct_answers(answer, "mentor_id", "question_id", "answered_date")
              .groupBy(F.col("mentor_id").alias("recipient_id"), "question_id")
              .agg(F.max("answered_date").alias("_last")))
    listed = email_questions(email)
    return (listed.join(latest, ["recipient_id", "question_id"], "left")
            .select("email_id", "question_id",
                    F.coalesce(F.col("_last") >= F.col("date_sent"), F.lit(False)).alias("answered")))


def group_sizes(mentoring_group: DataFrame, group_membership: DataFrame) -> DataFrame:
    members = (group_membership.select("group_id", "mentee_id").distinct()
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("members")))
    groups = (mentoring_group.select(F.col("id").alias("group_id"), "mentor")
              .join(members, "group_id", "left").na.fill(0, ["members"]))
    per_mentor = groups.groupBy("mentor").agg(avg_decimal(F.col("members")).alias("mentor_avg_members"))
    return groups.join(per_mentor, "mentor", "left").select(
        "group_id", "mentor", "members", "mentor_avg_members")


def mentor_retention(answer: DataFrame) -> DataFrame:
    """How many mentors of each starting month answer again in every later month.

    Answers shrink to one row per mentor and month first.  Months without
    activity have rows up to the latest month of any answer.
    """
    months = answer.select("mentor_id", F.trunc(F.col("answered_date").cast("date"), "MM").alias("month")).distinct()
    latest = months.agg(F.max("month")).first()[0]
    starts = months.groupBy("mentor_id").agg(F.min("month").alias("cohort"))
    active = (months.join(starts, "mentor_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    every = starts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")).select(
        "cohort", "cohort_size", F.explode(F.sequence("cohort", F.lit(latest).cast("date"), F.expr("interval 1 month"))).alias("month"))
    return (every.join(active, ["cohort", "month"], "left").na.fill(0, ["active"])
            .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


# ---------------------------------------------------------------- keyed loads in arrival order

def with_arrival(df: DataFrame) -> DataFrame:
    """Add the arrival position of each row: file name, then row index in the file."""
    return df.select("*", F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def pick_per_key(rows: DataFrame, key: str, last: bool) -> DataFrame:
    """One row per key: the last (or first) by arrival position."""
    cols = [c for c in rows.columns if c not in (key, "_file", "_row")]
    order = F.struct("_file", "_row")
    pick = F.max_by if last else F.min_by
    return (rows.groupBy(key).agg(pick(F.struct(*cols), order).alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame | None]:
    """(version, rows) of the newest committed snapshot of a versioned table."""
    version = 0
    while path_exists(spark, f"{table_dir}/version={version + 1:06d}"):
        version += 1
    if version == 0:
        return 0, None
    return version, spark.read.parquet(f"{table_dir}/version={version:06d}")


def merge_latest(spark: SparkSession, table_dir: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` (with arrival columns) into a versioned keyed table.

    The stored rows count as arriving before the batch; the last arrival per
    key wins.  The merge writes a new snapshot, so readers never see a half
    written table and merging the same batch again yields the same rows.
    """
    version, stored = latest_snapshot(spark, table_dir)
    rows = batch
    if stored is not None:
        rows = stored.select("*", F.lit("").alias("_file"), F.lit(-1).cast("bigint").alias("_row")) \
            .unionByName(batch)
    merged = pick_per_key(rows, key, last=True)
    merged.write.parquet(f"{table_dir}/version={version + 1:06d}")
    return spark.read.parquet(f"{table_dir}/version={version + 1:06d}")


# ---------------------------------------------------------------- jobs on a tables folder

def run_question_first_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["question", "answer"])
    return question_first_answer(t["question"], t["answer"])


def run_unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["question", "answer"])
    return unanswered_questions(t["question"], t["answer"])


def run_top_mentors_by_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["mentor", "answer"])
    return top_mentors_by_answers(t["mentor"], t["answer"])


def run_email_answer_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["email", "answer"])
    return email_answer_conversion(t["email"], t["answer"])


def run_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["mentoring_group", "group_membership"])
    return group_sizes(t["mentoring_group"], t["group_membership"])


def run_mentor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentor_retention(read_tables(spark, tables_dir, ["answer"])["answer"])


def _mentee_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "mentee"))
    return with_arrival(raw).select("id", "district", "joined_date", "_file", "_row")


def run_upsert_mentees(spark: SparkSession, tables_dir: str) -> DataFrame:
    table_dir = new_run_folder(spark, "mentee-upsert") + "/mentee"
    batch = _mentee_batch(spark, tables_dir)
    merge_latest(spark, table_dir, batch, "id")
    return merge_latest(spark, table_dir, batch, "id")


def run_insert_ignore_mentees(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_folder(spark, "mentee-insert") + "/mentee"
    first = pick_per_key(_mentee_batch(spark, tables_dir), "id", last=False)
    insert_ignore(spark, path, first, ["id"])
    return insert_ignore(spark, path, first, ["id"])
