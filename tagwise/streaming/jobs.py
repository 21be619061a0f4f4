"""Structured Streaming jobs over the site's tables arriving as file streams.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into folders keyed by the micro-batch id, overwriting on
replay: after a stop, Spark re-runs the unfinished batch with the same id,
so no row is lost or written twice.  Final tables are read from those
folders with the newest value per key.

* ``stream_answer_ingest``: validates answers against the loaded questions
  and mentors (joined to every micro-batch), drops re-sent copies by id in state,
  and splits rows into the answer table and a quarantine with reasons.
* ``stream_tag_score``: distinct (tag, kind, member) links kept in state,
  counts per tag upserted as they change.
* ``stream_daily_answer_counts``: a 60-day event-time watermark bounds the
  de-duplication state; per-batch (day, mentor) partial counts are summed
  at read time.
* ``stream_user_tag_rating``: inputs are appended to a log; each batch
  re-derives the ratings from the log and upserts only the changed ones
  into a keyed table (the re-derivation reads the whole log, so its cost
  grows with the log, not with the batch).
* ``stream_overdue_questions``: keeps each question's time of posting and
  first answer in state and adds it to, or takes it off, the list of
  questions that wait for an answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.plans import tags as tagplans
from tagwise.plans.features import path_exists
from tagwise.session import new_run_folder
from tagwise.sources.tables import SPECS, read_table, table_path

WATERMARK = "60 days"
#: Size of the files in one micro-batch; each batch has fixed costs, whatever its size.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    """A file stream over one table, read with its declared schema.

    A table stored as a folder is streamed as is; a single file is streamed
    from the tables folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SPECS[name].schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", path.split("/")[-1]).parquet(tables_dir)
    return reader.parquet(path)


def run_to_end(df: DataFrame, out_dir: str, name: str, handle, mode: str = "append") -> None:
    """Process everything available now through ``handle(batch_df, batch_id)``, then stop."""
    query = (df.writeStream.outputMode(mode).foreachBatch(handle)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batch_writer(out_dir: str, table: str):
    """A foreachBatch handler writing each batch to ``<table>/batch=<id>``, replacing a replay."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch={batch_id:08d}")
    return handle


def read_batches(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All batch folders of a table (with a ``batch`` column), or no rows before the first."""
    if path_exists(spark, f"{out_dir}/{table}"):
        return spark.read.parquet(f"{out_dir}/{table}")
    return spark.createDataFrame([], schema + ", batch int")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]))


# ---------------------------------------------------------------- answer ingest

ANSWER_SCHEMA = ("id string, mentor_id string, question_id string, answered_date timestamp_ntz, "
                 "body int, score int")


def validate_answers(answers: DataFrame, question: DataFrame, mentor: DataFrame) -> DataFrame:
    """Answers plus ``reason`` (NULL when the row passes)."""
    qids = question.select(F.col("id").alias("question_id")).distinct().withColumn("_q", F.lit(True))
    mids = mentor.select(F.col("id").alias("mentor_id")).distinct().withColumn("_m", F.lit(True))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in SPECS["answer"].columns])
    too_long = reduce(lambda a, b: a | b, [F.char_length(c) > 255 for c in ("id", "mentor_id", "question_id")])
    checked = answers.join(qids, "question_id", "left").join(mids, "mentor_id", "left")
    reason = (F.when(any_null, F.lit("null_required"))
              .when(too_long, F.lit("too_long"))
              .when(F.col("_q").isNull(), F.lit("missing_question"))
              .when(F.col("_m").isNull(), F.lit("missing_mentor")))
    return checked.withColumn("reason", reason).drop("_q", "_m")


def stream_answer_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    question = read_table(spark, tables_dir, "question")
    mentor = read_table(spark, tables_dir, "mentor")
    answers = stream_table(spark, tables_dir, "answer", maxBytesPerTrigger=BATCH_BYTES).dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parents are joined to each batch, not to the stream: joins of a batch can be sorted and adapted whatever the parents' size.
        checked = validate_answers(batch, question, mentor).persist()
        checked.where(F.col("reason").isNull()).drop("reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/answer/batch={batch_id:08d}")
        checked.where(F.col("reason").isNotNull()) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id:08d}")
        checked.unpersist()

    run_to_end(answers, out_dir, "answer", handle)
    stored = read_batches(spark, out_dir, "answer", ANSWER_SCHEMA)
    return stored.select("id", "mentor_id", "question_id", "answered_date", "body", "score")


# ---------------------------------------------------------------- tag score

def stream_tag_score(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    tag = read_table(spark, tables_dir, "tag")
    known = tag.select(F.col("id").alias("tag_id")).distinct()
    links = (stream_table(spark, tables_dir, "tag_mentor")
             .select("tag_id", F.lit("mentor").alias("kind"), F.col("mentor_id").alias("member"))
             .unionByName(stream_table(spark, tables_dir, "tag_mentee")
                          .select("tag_id", F.lit("mentee").alias("kind"), F.col("mentee_id").alias("member")))
             .unionByName(stream_table(spark, tables_dir, "tag_question")
                          .select("tag_id", F.lit("question").alias("kind"),
                                  F.col("question_id").alias("member")))
             .where(F.col("member").isNotNull())
             .join(known, "tag_id", "left_semi")
             .dropDuplicates(["tag_id", "kind", "member"]))
    counts = links.groupBy("tag_id", "kind").agg(F.count(F.lit(1)).alias("n"))
    run_to_end(counts, out_dir, "tag_counts", batch_writer(out_dir, "tag_counts"), mode="update")
    latest = latest_per_key(read_batches(spark, out_dir, "tag_counts", "tag_id bigint, kind string, n bigint"),
                            ["tag_id", "kind"])
    wide = latest.groupBy("tag_id").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"num_{k}")
          for k in ("mentor", "mentee", "question")])
    out = known.join(wide, "tag_id", "left").na.fill(0, ["num_mentor", "num_mentee", "num_question"])
    return out.select("tag_id", "num_mentor", "num_mentee", "num_question",
                      (F.col("num_mentor") + F.col("num_mentee") + F.col("num_question")).alias("score"))


# ---------------------------------------------------------------- daily answer counts

def stream_daily_answer_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    # Watermarks need a zoned timestamp; the event time is answered_date read in the
    # session zone, while days are taken from answered_date itself (no zone).
    answers = (stream_table(spark, tables_dir, "answer", maxBytesPerTrigger=BATCH_BYTES)
               .withColumn("event_time", F.col("answered_date").cast("timestamp"))
               .withWatermark("event_time", WATERMARK)
               .dropDuplicates(["id", "event_time"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.to_date("answered_date").alias("day"), "mentor_id")
         .agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out_dir}/day_mentor/batch={batch_id:08d}"))

    run_to_end(answers, out_dir, "daily", handle)
    partial = read_batches(spark, out_dir, "day_mentor", "day date, mentor_id string, n bigint")
    return (partial.groupBy("day")
            .agg(F.sum("n").cast("bigint").alias("answers"),
                 F.countDistinct("mentor_id").alias("mentors")))


# ---------------------------------------------------------------- user-tag ratings

LOG_SCHEMA = "src string, k1 string, k2 string, k3 string"


def _log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rating inputs as one stream of (src, k1, k2, k3) text rows."""
    def part(name, src, k1, k2, k3=None):
        return stream_table(spark, tables_dir, name).select(
            F.lit(src).alias("src"), F.col(k1).cast("string").alias("k1"),
            F.col(k2).cast("string").alias("k2"),
            (F.col(k3) if k3 else F.lit(None)).cast("string").alias("k3"))
    return reduce(lambda a, b: a.unionByName(b), [
        part("tag_mentor", "tag_mentor", "tag_id", "mentor_id"),
        part("tag_mentee", "tag_mentee", "tag_id", "mentee_id"),
        part("tag_question", "tag_question", "tag_id", "question_id"),
        part("question", "question", "id", "mentee_id"),
        part("answer", "answer", "id", "mentor_id", "question_id")])


def ratings_from_log(log: DataFrame) -> DataFrame:
    """(user, tag_id, rating) over every tag from the logged input rows."""
    part = lambda src: log.where(F.col("src") == src)
    tm = part("tag_mentor").select(F.col("k1").cast("bigint").alias("tag_id"), F.col("k2").alias("mentor_id"))
    te = part("tag_mentee").select(F.col("k1").cast("bigint").alias("tag_id"), F.col("k2").alias("mentee_id"))
    tq = part("tag_question").select(F.col("k1").cast("bigint").alias("tag_id"), F.col("k2").alias("question_id"))
    q = part("question").select(F.col("k1").alias("id"), F.col("k2").alias("mentee_id")).distinct()
    a = part("answer").select(F.col("k1").alias("id"), F.col("k2").alias("mentor_id"), F.col("k3").alias("question_id"))
    return tagplans.tag_ratings(tm, te, tq, q, a)


def stream_user_tag_rating(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/log/batch={batch_id:08d}")
        log = spark.read.parquet(f"{out_dir}/log").where(F.col("batch") <= batch_id).drop("batch")
        fresh = ratings_from_log(log)
        previous = read_batches(spark, out_dir, "ratings", "user string, tag_id bigint, rating int")
        previous = latest_per_key(previous.where(F.col("batch") < batch_id), ["user", "tag_id"])
        changed = fresh.join(previous.withColumnRenamed("rating", "_old"), ["user", "tag_id"], "left") \
            .where(F.col("_old").isNull() | (F.col("_old") != F.col("rating"))).drop("_old")
        changed.write.mode("overwrite").parquet(f"{out_dir}/ratings/batch={batch_id:08d}")

    run_to_end(_log_rows(spark, tables_dir), out_dir, "ratings", handle)
    stored = read_batches(spark, out_dir, "ratings", "user string, tag_id bigint, rating int")
    return latest_per_key(stored, ["user", "tag_id"]).select("user", "tag_id", "rating")


# ---------------------------------------------------------------- overdue questions

def stream_overdue_questions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """(question_id, mentee_id, deadline) of questions without an answer within seven days of posting.

    Questions and answers may arrive in any order.  State holds, per question,
    its newest posting and the time of its first answer.  Every batch writes
    the questions that it changed to a keyed table: ``waiting`` puts one on the
    list, its absence takes it off, so an answer that arrives late but was given in
    time withdraws its question.  A deadline has passed once any question was
    posted at or after it.  Rows without a question id or a posting time are
    never listed; of several questions with one id the one posted last counts.
    """
    posted = stream_table(spark, tables_dir, "question").select(
        F.col("id").alias("question_id"), "posted_date", "mentee_id", F.lit(None).cast("timestamp_ntz").alias("answered_date"))
    answered = stream_table(spark, tables_dir, "answer").select(
        "question_id", F.lit(None).cast("timestamp_ntz").alias("posted_date"), F.lit(None).cast("string").alias("mentee_id"),
        "answered_date")
    state = posted.unionByName(answered).groupBy("question_id").agg(
        F.max(F.when(F.col("posted_date").isNotNull(), F.struct("posted_date", "mentee_id"))).alias("question"),
        F.min("answered_date").alias("first_answer"))
    deadline = F.col("question.posted_date") + F.expr("INTERVAL 7 DAYS")
    changes = state.where(F.col("question").isNotNull()).select(
        "question_id", F.col("question.mentee_id").alias("mentee_id"), deadline.alias("deadline"),
        (F.col("first_answer").isNull() | (F.col("first_answer") > deadline)).alias("waiting"))
    run_to_end(changes, out_dir, "overdue", batch_writer(out_dir, "overdue"), mode="update")
    stored = read_batches(spark, out_dir, "overdue",
                          "question_id string, mentee_id string, deadline timestamp_ntz, waiting boolean")
    newest_posting = stored.agg(F.max("deadline") - F.expr("INTERVAL 7 DAYS"))
    return (latest_per_key(stored, ["question_id"])
            .where(F.col("waiting") & F.col("question_id").isNotNull() & (F.col("deadline") <= newest_posting.scalar()))
            .select("question_id", "mentee_id", "deadline"))


# ---------------------------------------------------------------- jobs on a tables folder

def run_stream_answer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_answer_ingest(spark, tables_dir, new_run_folder(spark, "stream-answers"))


def run_stream_tag_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_tag_score(spark, tables_dir, new_run_folder(spark, "stream-tags"))


def run_stream_daily_answer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_daily_answer_counts(spark, tables_dir, new_run_folder(spark, "stream-daily"))


def run_stream_user_tag_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_user_tag_rating(spark, tables_dir, new_run_folder(spark, "stream-ratings"))


def run_stream_overdue_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_overdue_questions(spark, tables_dir, new_run_folder(spark, "stream-overdue"))
