"""Mentor labels and per-mentor feature tables for classification.

The "pro" label list is a raw text export with stray blanks, carriage
returns, repeats and empty lines; it is cleaned into distinct ids, stored in
a keyed label table with insert-ignore semantics, and joined onto mentors as
``pro_mentor``.  Features describe each mentor's activity as of a fixed
date: account age in hours, profile completeness, answers and their mean
score and length, groups led and their mean size, digest emails received and
tags followed.

Plan shape.  Each child table is aggregated by mentor id *before* it is
joined, so the four left joins meet one row per mentor; the joins share the
mentor-key partitioning and need no shuffle between them.  Means are
``decimal(14,4)`` rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.functions.scalars import avg_decimal, hours_between, trim_blank
from tagwise.session import new_run_folder
from tagwise.sources.files import write_new_file
from tagwise.sources.tables import read_table, read_tables

AS_OF = dt.datetime(2020, 1, 1, 0, 0, 0)

#: Feature columns in model order.
FEATURES = ["age", "have_introduction", "have_field", "num_of_answers", "avg_of_answer_score",
            "avg_of_answer_body", "num_of_groups", "avg_of_group_members", "num_of_emails",
            "num_of_tags"]

FEATURE_TABLES = ["mentor", "pro_list", "answer", "mentoring_group", "group_membership",
                  "email", "tag_mentor"]


def clean_id_list(lines: DataFrame, column: str = "id") -> DataFrame:
    """Distinct ids from raw lines: trimmed of outer white space, empty lines dropped."""
    ids = lines.select(trim_blank(F.col(column)).alias("id"))
    return ids.where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def insert_ignore(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Append to the keyed Parquet table at ``path`` the rows whose key is new.

    Within ``rows`` the first row per key wins (by ``dropDuplicates``); keys
    already stored are skipped, so a rerun with the same rows adds nothing.
    Returns the table as stored afterwards.
    """
    fresh = rows.dropDuplicates(key)
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        fresh = fresh.join(stored.select(*key), key, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def add_column_default(df: DataFrame, name: str, value, dtype: str) -> DataFrame:
    """Add ``name`` with a default value, keeping the column if it already exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value).cast(dtype))


def set_where_in(df: DataFrame, keys: DataFrame, on: str, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows whose ``on`` value is in ``keys``; keep the rest.

    Planned as a left join to the distinct keys (an existence join), so the
    number of rows never changes.
    """
    marks = keys.select(F.col(keys.columns[0]).alias(on)).distinct().withColumn("_hit", F.lit(True))
    out = df.join(marks, on, "left")
    dtype = df.schema[column].dataType
    return (out.withColumn(column, F.when(F.col("_hit"), F.lit(value).cast(dtype))
                           .otherwise(F.col(column)))
            .drop("_hit").select(*df.columns))


def flag_pro_mentors(mentor: DataFrame, labels: DataFrame) -> DataFrame:
    """Mentor rows plus ``pro_mentor`` (tinyint): 1 when the id is a cleaned label."""
    with_col = add_column_default(mentor, "pro_mentor", 0, "tinyint")
    return set_where_in(with_col, labels, "id", "pro_mentor", 1)


def mentor_features(mentor: DataFrame, labels: DataFrame, answer: DataFrame,
                    mentoring_group: DataFrame, group_membership: DataFrame, email: DataFrame,
                    tag_mentor: DataFrame, as_of: dt.datetime = AS_OF,
                    binary_flags: bool = False) -> DataFrame:
    """One row per mentor: id, pro_mentor and the ten features."""
    base = flag_pro_mentors(mentor.select("id", "field", "introduction", "joined_date"), labels)

    answers = (answer.select("id", "mentor_id", "score", "body").dropDuplicates(["id"])
               .groupBy("mentor_id")
               .agg(F.count(F.lit(1)).alias("num_of_answers"),
                    avg_decimal(F.col("score")).alias("avg_of_answer_score"),
                    avg_decimal(F.col("body")).alias("avg_of_answer_body"))
               .withColumnRenamed("mentor_id", "id"))

    members = (group_membership.select("group_id", "mentee_id").distinct()
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("members")))
    groups = (mentoring_group.select(F.col("id").alias("group_id"), "mentor")
              .join(members, "group_id", "left")
              .groupBy("mentor")
              .agg(F.count(F.lit(1)).alias("num_of_groups"),
                   avg_decimal(F.coalesce(F.col("members"), F.lit(0))).alias("avg_of_group_members"))
              .withColumnRenamed("mentor", "id"))

    emails = (email.select("id", "recipient_id").distinct()
              .groupBy("recipient_id").agg(F.count(F.lit(1)).alias("num_of_emails"))
              .withColumnRenamed("recipient_id", "id"))

    tags = (tag_mentor.select("mentor_id", "tag_id").distinct()
            .groupBy("mentor_id").agg(F.count(F.lit(1)).alias("num_of_tags"))
            .withColumnRenamed("mentor_id", "id"))

    joined = (base.join(answers, "id", "left").join(groups, "id", "left")
              .join(emails, "id", "left").join(tags, "id", "left")
              .na.fill(0, ["num_of_answers", "num_of_groups", "num_of_emails", "num_of_tags"]))

    def presence(c: str):
        if binary_flags:
            return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
        return (F.when(F.col(c).isNull(), F.lit(0))
                .otherwise(F.greatest(F.lit(1), F.col("num_of_groups"))).cast("bigint"))

    age = hours_between(F.col("joined_date"), F.lit(as_of).cast("timestamp_ntz")).cast("bigint")
    return joined.select(
        "id", "pro_mentor", age.alias("age"),
        presence("introduction").alias("have_introduction"), presence("field").alias("have_field"),
        "num_of_answers", "avg_of_answer_score", "avg_of_answer_body", "num_of_groups",
        "avg_of_group_members", "num_of_emails", "num_of_tags")


def feature_vectors(features: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """(id, label, features array<double>): NULL features become 0.0."""
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])
    return features.select("id", F.col("pro_mentor").cast("double").alias("label"),
                           arr.alias("features"))


def node_impurity(labelled: DataFrame, group_col: str = "field",
                  label_col: str = "pro_mentor") -> DataFrame:
    """Gini and base-2 entropy of a 0/1 label within each group (NULL is a group)."""
    counts = labelled.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label_col) == 1).alias("pro_rows"))
    p1 = F.col("pro_rows") / F.col("rows")
    p0 = F.lit(1.0) - p1

    def plogp(p):
        return F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))

    return counts.select(group_col, "rows", "pro_rows",
                         (F.lit(1.0) - p1 * p1 - p0 * p0).alias("gini"),
                         (-(plogp(p1) + plogp(p0)) + F.lit(0.0)).alias("entropy"))


def write_csv(df: DataFrame, path: str) -> str:
    """Write a folder of UTF-8 CSV with one header line in all; NULL as an empty field.

    The header is a file of its own, which sorts before the data files, so the
    files joined in order of their names are one CSV file.
    """
    (df.write.mode("errorifexists").option("nullValue", "").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    write_new_file(df.sparkSession, f"{path}/header.csv", ",".join(df.columns) + "\n")
    return path


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a folder written by :func:`write_csv`."""
    return spark.read.text(f"{path}/header.csv").first()[0].split(",")


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a folder written by :func:`write_csv`, as text."""
    return spark.read.text(f"{path}/part-*")


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_csv`, with types inferred from the values."""
    data = spark.read.option("inferSchema", True).option("escape", '"').csv(f"{path}/part-*")
    names = csv_header(spark, path)
    if not data.columns:  # no rows
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in names]))
    return data.toDF(*names)


# ---------------------------------------------------------------- jobs on a tables folder

def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_id_list(read_table(spark, tables_dir, "pro_list"))


def _features(spark: SparkSession, tables_dir: str, binary_flags: bool = False) -> DataFrame:
    t = read_tables(spark, tables_dir, FEATURE_TABLES)
    return mentor_features(t["mentor"], clean_id_list(t["pro_list"]), t["answer"],
                           t["mentoring_group"], t["group_membership"], t["email"],
                           t["tag_mentor"], binary_flags=binary_flags)


def run_scan_id_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels(spark, tables_dir)


def run_insert_ignore_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_folder(spark, "labels") + "/pro"
    labels = _labels(spark, tables_dir)
    insert_ignore(spark, path, labels, ["id"])
    return insert_ignore(spark, path, labels, ["id"])


def run_flag_pro_mentors(spark: SparkSession, tables_dir: str) -> DataFrame:
    mentor = read_table(spark, tables_dir, "mentor")
    labels = _labels(spark, tables_dir)
    flagged = flag_pro_mentors(flag_pro_mentors(mentor, labels), labels)
    path = new_run_folder(spark, "mentor") + "/mentor"
    flagged.write.parquet(path)
    return spark.read.parquet(path)


def run_mentor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def run_mentor_features_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir, binary_flags=True)


def run_mentor_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(_features(spark, tables_dir))


def run_node_impurity(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = flag_pro_mentors(read_table(spark, tables_dir, "mentor"), _labels(spark, tables_dir))
    return node_impurity(flagged)


def export_features(spark: SparkSession, tables_dir: str) -> str:
    return write_csv(_features(spark, tables_dir), new_run_folder(spark, "features") + "/mentor_features.csv")


def run_export_mentor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = export_features(spark, tables_dir)
    parts = F.split(F.col("value"), ",", -1)
    return read_csv_lines(spark, path).select(
        *[parts.getItem(i).alias(c) for i, c in enumerate(csv_header(spark, path))])


def run_scan_features_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = scan_csv_inferred(spark, export_features(spark, tables_dir))
    out = []
    for f in df.schema.fields:
        if f.name == "id":
            out.append(F.col("id").cast("string"))
        elif f.name.startswith("avg_"):
            out.append(F.col(f.name).cast("double").alias(f.name))
        else:
            out.append(F.col(f.name).cast("bigint").alias(f.name))
    return df.select(*out)
