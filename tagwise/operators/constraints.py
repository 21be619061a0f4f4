"""Constraint checks as validation jobs that return their violations.

Parquet tables do not enforce NOT NULL, keys or references, so each rule is
a query: one aggregation pass per table for missing values and lengths, a
grouped count for repeated keys, and an anti-join against the distinct
parent keys for dangling references.  The per-row forms (``null_required``,
``too_long``, ``mark_missing_parents``) mark each row with the rules it
breaks, for loads that must decide row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.functions.scalars import key_text
from tagwise.session import checkpoint
from tagwise.sources.tables import SPECS, TableSpec

MAX_TEXT = 255
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
#: Most values without a parent that are sent to every task.
MOST_SENT = 1_000_000
TS_MIN, TS_MAX = "1000-01-01 00:00:00", "9999-12-31 23:59:59.999999"

#: Columns declared as 32-bit integers although stored as 64-bit.
INT32_COLUMNS = {("tag", "id"), ("tag_question", "tag_id"), ("tag_mentee", "tag_id"),
                 ("tag_mentor", "tag_id"), ("email", "id"), ("email_question", "email_id")}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every required column."""
    frames = []
    for name, df in tables.items():
        req = SPECS[name].required
        pairs = [F.struct(F.lit(c).alias("column_name"),
                          F.count_if(F.col(c).isNull()).alias("null_count")) for c in req]
        frames.append(df.agg(F.array(*pairs).alias("_a"))
                      .select(F.lit(name).alias("table_name"), F.explode("_a").alias("_s"))
                      .select("table_name", "_s.column_name", "_s.null_count"))
    return _union_all(frames)


def check_primary_key(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences) for key values held by two or more rows."""
    frames = []
    for name, df in tables.items():
        key = SPECS[name].key
        if not key:
            continue
        not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        frames.append(df.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("occurrences") > 1)
                      .select(F.lit(name).alias("table_name"),
                              key_text(*[F.col(k) for k in key]).alias("key_value"), "occurrences"))
    return _union_all(frames)


def foreign_keys(names) -> list[tuple[str, str, str, str]]:
    """(child, column, parent, parent column) for every declared reference among ``names``."""
    out = []
    for n in names:
        for col, (parent, pcol) in SPECS[n].references.items():
            if parent in names:
                out.append((n, col, parent, pcol))
    return out


def check_foreign_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(foreign_key, missing_value, child_rows) for child values with no parent row.

    ``email.question_ids`` is checked element by element.
    """
    frames = []
    refs = foreign_keys(tables)
    if "email" in tables and "question" in tables:
        refs.append(("email", "question_ids", "question", "id"))
    for child, col, parent, pcol in refs:
        values = tables[child].select(F.col(col).alias("v"))
        if isinstance(tables[child].schema[col].dataType, T.ArrayType):
            values = values.select(F.explode("v").alias("v"))
        parents = tables[parent].select(F.col(pcol).alias("v")).where(F.col("v").isNotNull()).distinct()
        frames.append(values.where(F.col("v").isNotNull()).join(parents, "v", "left_anti")
                      .groupBy("v").agg(F.count(F.lit(1)).alias("child_rows"))
                      .select(F.lit(f"{child}.{col}").alias("foreign_key"),
                              F.col("v").cast("string").alias("missing_value"), "child_rows"))
    return _union_all(frames)


def _type_rules(name: str, spec: TableSpec, df: DataFrame):
    """(column, violation predicate, length expression or None) per checked column."""
    rules = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            if f.name in spec.long_text:
                continue
            rules.append((f.name, F.char_length(c) > MAX_TEXT, F.char_length(c)))
        elif isinstance(f.dataType, T.ByteType):
            rules.append((f.name, ~c.isin(0, 1), None))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            if isinstance(f.dataType, T.LongType) and (name, f.name) not in INT32_COLUMNS:
                continue
            rules.append((f.name, (c < INT_MIN) | (c > INT_MAX), None))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            lo = F.lit(TS_MIN).cast(f.dataType)
            hi = F.lit(TS_MAX).cast(f.dataType)
            rules.append((f.name, (c < lo) | (c > hi), None))
    return rules


def coerce_types(spark: SparkSession, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations, max_length) for columns with violating values.

    ``raw_tables`` are the tables as stored (not yet cast), so out-of-range
    integers are still visible.
    """
    frames = []
    for name, df in raw_tables.items():
        rules = _type_rules(name, SPECS[name], df)
        if not rules:
            continue
        stats = [F.struct(F.lit(c).alias("column_name"), F.count_if(bad).alias("violations"),
                          (F.max(F.when(bad, length)) if length is not None
                           else F.lit(None).cast("int")).cast("int").alias("max_length"))
                 for c, bad, length in rules]
        frames.append(df.agg(F.array(*stats).alias("_a"))
                      .select(F.lit(name).alias("table_name"), F.explode("_a").alias("_s"))
                      .select("table_name", "_s.column_name", "_s.violations", "_s.max_length")
                      .where(F.col("violations") > 0))
    return _union_all(frames)


def null_required(name: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in SPECS[name].required],
                  F.lit(False))


def too_long(name: str, df: DataFrame) -> Column:
    spec = SPECS[name]
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in spec.long_text]
    return reduce(lambda a, b: a | b, [F.coalesce(F.char_length(F.col(c)) > MAX_TEXT, F.lit(False))
                                       for c in cols], F.lit(False))


def missing_parents(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each reference of table ``name``, the distinct non-NULL values in ``df`` that have no row in the parent.

    Only the referring column is moved to find them.  They are computed at once, so that their number is known:
    unless there are very many, they are sent to every task that joins them.
    """
    out = {}
    for col, (parent, pcol) in SPECS[name].references.items():
        if parent not in parents:
            continue
        missing = checkpoint(df.select(col).where(F.col(col).isNotNull()).distinct()
                             .join(parents[parent].select(F.col(pcol).alias(col)), col, "left_anti"))
        out[col] = F.broadcast(missing) if missing.count() <= MOST_SENT else missing
    return out


def mark_missing_parents(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan``: true when any non-NULL reference has no row in its parent."""
    out = df.withColumn("_orphan", F.lit(False))
    for col, missing in missing_parents(df, name, parents).items():
        out = (out.join(missing.withColumn("_missing", F.lit(True)), col, "left")
               .withColumn("_orphan", F.col("_orphan") | F.col("_missing").isNotNull()).drop("_missing"))
    return out
