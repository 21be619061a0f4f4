"""Declared schemas, keys and references of the site's tables, and readers.

Every table is one Parquet dataset named after the table inside a tables
folder.  The specs below are the site's declared model: column types,
required (non-NULL) columns, primary keys and foreign keys.  Validation jobs
in :mod:`tagwise.operators.constraints` read them; nothing here touches data
until a reader is called.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    # column -> (parent table, parent column)
    references: dict = field(default_factory=dict)
    # string columns exempt from the 255-character limit
    long_text: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


def _s(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.ByteType(), T.TimestampNTZType()

SPECS: dict[str, TableSpec] = {
    "mentor": TableSpec(
        "mentor",
        _s(("id", S), ("district", S), ("field", S), ("introduction", S), ("joined_date", TS)),
        key=("id",), optional=("district", "field", "introduction"),
        long_text=("introduction",)),
    "mentee": TableSpec(
        "mentee", _s(("id", S), ("district", S), ("joined_date", TS)),
        key=("id",), optional=("district",)),
    "tag": TableSpec("tag", _s(("id", L), ("name", S)), key=("id",), optional=("name",)),
    "question": TableSpec(
        "question",
        _s(("id", S), ("mentee_id", S), ("posted_date", TS), ("title", S), ("body", I), ("score", I)),
        key=("id",), references={"mentee_id": ("mentee", "id")}),
    "answer": TableSpec(
        "answer",
        _s(("id", S), ("mentor_id", S), ("question_id", S), ("answered_date", TS),
           ("body", I), ("score", I)),
        key=("id",),
        references={"mentor_id": ("mentor", "id"), "question_id": ("question", "id")}),
    "mentoring_group": TableSpec(
        "mentoring_group",
        _s(("id", S), ("group_type", I), ("need_allow", B), ("openness", B), ("mentor", S),
           ("created_date", TS)),
        key=("id",), references={"mentor": ("mentor", "id")}),
    "group_membership": TableSpec(
        "group_membership", _s(("group_id", S), ("mentee_id", S), ("group_joined_date", TS)),
        key=("group_id", "mentee_id"),
        references={"group_id": ("mentoring_group", "id"), "mentee_id": ("mentee", "id")}),
    "email": TableSpec(
        "email",
        _s(("id", L), ("recipient_id", S), ("date_sent", TS), ("frequency_level", S),
           ("question_ids", T.ArrayType(S))),
        key=("id",), optional=("question_ids",),
        references={"recipient_id": ("mentor", "id")}),
    "email_question": TableSpec(
        "email_question", _s(("email_id", L), ("question_id", S)),
        key=("email_id", "question_id"),
        references={"email_id": ("email", "id"), "question_id": ("question", "id")}),
    "comment": TableSpec(
        "comment", _s(("question_id", S), ("comment_order", I), ("comment_date", TS), ("body", I)),
        key=("question_id", "comment_order"), references={"question_id": ("question", "id")}),
    "tag_question": TableSpec(
        "tag_question", _s(("tag_id", L), ("question_id", S)), key=("tag_id", "question_id"),
        references={"tag_id": ("tag", "id"), "question_id": ("question", "id")}),
    "tag_mentee": TableSpec(
        "tag_mentee", _s(("tag_id", L), ("mentee_id", S)), key=("tag_id", "mentee_id"),
        references={"tag_id": ("tag", "id"), "mentee_id": ("mentee", "id")}),
    "tag_mentor": TableSpec(
        "tag_mentor", _s(("tag_id", L), ("mentor_id", S)), key=("tag_id", "mentor_id"),
        references={"tag_id": ("tag", "id"), "mentor_id": ("mentor", "id")}),
    "pro_list": TableSpec("pro_list", _s(("id", S))),
}

#: The raw tables as exported by the site (the email bridge is derived).
RAW_TABLES = ["mentor", "mentee", "tag", "question", "answer", "mentoring_group",
              "group_membership", "email", "tag_question", "tag_mentee", "tag_mentor"]

#: The thirteen tables that the site's database holds, each exported as one CSV file.
SITE_TABLES = RAW_TABLES + ["email_question", "comment"]

#: Load order: parents before children, so references can be judged in turn.
LOAD_LEVELS = [["mentor", "mentee", "tag"], ["question"],
               ["answer", "mentoring_group", "email", "comment"],
               ["group_membership", "email_question", "tag_question", "tag_mentee", "tag_mentor"]]


def site_schema(name: str) -> T.StructType:
    """The declared columns of one of the site's tables; the questions of an email have a table of their own."""
    return T.StructType([f for f in SPECS[name].schema.fields if not isinstance(f.dataType, T.ArrayType)])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, casting to its declared column types and order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    spec = SPECS.get(name)
    if spec is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}
