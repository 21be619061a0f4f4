"""Ingest: validate the raw site tables and write the typed tables.

Two load policies are offered:

* ``load_tables`` -- all or nothing.  Every row of every table is checked
  (required values, text length, repeated keys, dangling references against
  the raw parents); the tables are written only when no row fails anywhere.
* ``quarantine_bad_rows`` -- load what is valid.  Exact repeated rows are
  kept once, failing rows go to a quarantine table with their reasons, and
  references are judged against the parents' *clean* rows, parents first.

``load_csv_exports`` reads a folder of CSV exports under the second policy.
It and ``load_tables`` publish all tables in one step when the last one is
written (see :mod:`tagwise.sources.snapshots`), so readers see the tables of
one load or of the other, also when a load stops halfway.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.functions.scalars import key_text
from tagwise.operators import constraints as C
from tagwise.session import new_run_folder, side_by_side
from tagwise.sources import catalog
from tagwise.sources.csv import scan_csv_texts
from tagwise.sources.snapshots import new_snapshot, publish
from tagwise.sources.tables import LOAD_LEVELS, RAW_TABLES, SITE_TABLES, SPECS, read_tables, site_schema, table_path

LOAD_TABLES = RAW_TABLES[:8] + ["email_question"] + RAW_TABLES[8:]


def email_bridge(email: DataFrame) -> DataFrame:
    """(email_id, question_id): one row per listed question of every email row."""
    return email.select(F.col("id").alias("email_id"), F.explode("question_ids").alias("question_id"))


def with_bridge(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = dict(tables)
    out["email_question"] = email_bridge(tables["email"])
    return out


def _key_repeats(df: DataFrame, name: str) -> F.Column:
    key = list(SPECS[name].key)
    return F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1


def row_status(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with a boolean ``_fail`` column under the all-or-nothing rules."""
    out = {}
    for name in LOAD_TABLES:
        df = tables[name]
        marked = C.mark_missing_parents(df, name, tables)
        out[name] = marked.withColumn(
            "_fail", C.null_required(name) | C.too_long(name, df) | _key_repeats(df, name)
            | F.col("_orphan"))
    return out


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Validate everything; write all tables and publish them under ``root`` only if no row fails.

    Returns (table_name, rows_read, rows_failing, written), one row per table.
    """
    full = with_bridge(tables)
    status = row_status(full)
    counts = {name: df.agg(F.count(F.lit(1)), F.count_if("_fail")).collect()[0]
              for name, df in status.items()}
    ok = all(c[1] == 0 for c in counts.values())
    if ok:
        snapshot = new_snapshot(root)
        side_by_side(lambda name: full[name].write.parquet(snapshot.path(name)), LOAD_TABLES)
        publish(spark, snapshot)
    rows = [(n, int(c[0]), int(c[1]), ok) for n, c in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_failing bigint, "
                                       "written boolean")


def mark_repeated_keys(name: str, df: DataFrame) -> DataFrame:
    """Add ``_dup``: true when another row of the table has the same key and no part of it is NULL.

    Malformed lines, if ``df`` has them, have no key and lie apart by their text.
    """
    key = list(SPECS[name].key)
    key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    same_key = Window.partitionBy(*key, *[c for c in df.columns if c == "_malformed"])
    return df.withColumn("_dup", key_present & (F.count(F.lit(1)).over(same_key) > 1))


def judge_table(name: str, df: DataFrame, clean_parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with ``_reasons``: the quarantine rules each row breaks.

    Repeated keys are marked here unless ``df`` has the marks, as when it was cached with them.
    """
    counted = df if "_dup" in df.columns else mark_repeated_keys(name, df)
    marked = C.mark_missing_parents(counted, name, clean_parents)
    reasons = F.filter(F.array(
        F.when(C.null_required(name), F.lit("null_required")),
        F.when(C.too_long(name, df), F.lit("too_long")),
        F.when(F.col("_dup"), F.lit("duplicate_key")),
        F.when(F.col("_orphan"), F.lit("missing_parent"))), lambda r: r.isNotNull())
    return marked.withColumn("_reasons", reasons)


def settle_rows(spark: SparkSession, distinct: dict[str, DataFrame], path_of, aside_path_of, count=None) -> None:
    """Write the valid rows of every table to ``path_of(name)``, keys and reasons of the others to ``aside_path_of(name)``.

    Tables are judged level by level, parents first, the tables of a level
    side by side.  Each level's clean tables are written and read back before
    the next level joins them, so no parent is recomputed for each child and
    lineage stays short.  Rows are cached where they lie by key, before their references are
    looked up, so whole rows are moved once.  Lines with a text in ``_malformed`` are not judged.
    ``count(name, judged, cached)`` is called with the judged rows and all rows of each table while they are cached.
    """
    clean: dict[str, DataFrame] = {}

    def settle(name: str) -> None:
        df = distinct[name]
        columns = [c for c in df.columns if not c.startswith("_")]
        counted = mark_repeated_keys(name, df).cache()
        judged = judge_table(name, counted.where("_malformed is null") if "_malformed" in df.columns else counted, clean)
        judged.where(F.size("_reasons") == 0).select(*columns).write.parquet(path_of(name))
        key = key_text(*[F.col(k) for k in SPECS[name].key])
        (judged.where(F.size("_reasons") > 0)
         .select(F.lit(name).alias("table_name"), key.alias("row_key"), F.explode("_reasons").alias("reason")).distinct()
         .write.parquet(aside_path_of(name)))
        if count is not None:
            count(name, judged, counted)
        counted.unpersist()

    for level in LOAD_LEVELS:
        present = [name for name in level if name in distinct]
        side_by_side(settle, present)
        clean |= {name: spark.read.parquet(path_of(name)) for name in present}


def quarantine_bad_rows(spark: SparkSession, tables: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Write clean rows and quarantined (table_name, row_key, reason) rows into the new folder ``run_dir``."""
    # Equal rows have equal keys, so rows dealt out by key once serve both for finding copies and for counting keys.
    distinct = {n: df.repartition(*SPECS[n].key).distinct() for n, df in with_bridge(tables).items()}
    settle_rows(spark, distinct, lambda name: table_path(run_dir, name), lambda name: f"{run_dir}/_quarantine/table={name}")
    return spark.read.parquet(f"{run_dir}/_quarantine").select("table_name", "row_key", "reason")


def load_csv_exports(spark: SparkSession, csv_dir: str, namespace: str, root: str, multi_line: bool = True) -> DataFrame:
    """Load ``<table>.csv`` of every site table from ``csv_dir`` into typed tables, and publish them under ``root``.

    Creates and selects ``namespace``, whose tables show the current version.  Rows
    that are not well formed (a wrong number of fields, or a value not of
    its type) or break a rule are set aside with their reasons
    under ``set_aside``.  A rerun replaces the tables by a new version.  ``multi_line`` is needed
    if fields hold line breaks; without it, large files are read in parallel.

    Returns one row per table: ``rows_read``, ``repeats`` (further exact copies of a row),
    ``rows_set_aside``, ``rows_loaded`` and ``characters`` (of all strings loaded).
    """
    snapshot = new_snapshot(root)
    catalog.use_namespace(spark, namespace)
    catalog.declare_site_tables(spark, namespace, root)
    distinct = {}
    for name in SITE_TABLES:
        rows = scan_csv_texts(spark, f"{csv_dir.rstrip('/')}/{name}.csv", site_schema(name), multi_line)
        distinct[name] = rows.repartition(*SPECS[name].key, "_malformed").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counts = []

    def count(name: str, judged: DataFrame, cached: DataFrame) -> None:
        valid = F.size("_reasons") == 0
        texts = [F.coalesce(F.char_length(f.name), F.lit(0)) for f in site_schema(name) if f.dataType == T.StringType()]
        good = judged.agg(F.sum("_copies"), F.count(F.lit(1)), F.count_if(valid),
                          F.sum(F.when(valid, reduce(lambda a, b: a + b, texts, F.lit(0)).cast("long")))).first()
        malformed = cached.where("_malformed is not null").select(
            F.lit(name).alias("table_name"), F.col("_malformed").alias("row_key"), F.lit("malformed").alias("reason"), "_copies")
        malformed.write.parquet(snapshot.path("set_aside") + f"/kind=malformed/table={name}")
        bad = spark.read.parquet(snapshot.path("set_aside") + f"/kind=malformed/table={name}").agg(
            F.sum("_copies"), F.count(F.lit(1))).first()
        read, kept = (good[0] or 0) + (bad[0] or 0), good[1] + bad[1]
        counts.append((name, read, read - kept, kept - good[2], good[2], good[3] or 0))

    settle_rows(spark, distinct, snapshot.path, lambda name: snapshot.path("set_aside") + f"/kind=rule/table={name}", count)
    publish(spark, snapshot)
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, repeats bigint, rows_set_aside bigint, "
                                         "rows_loaded bigint, characters bigint")


# ---------------------------------------------------------------- jobs on a tables folder

CHECK_TABLES = RAW_TABLES + ["pro_list"]


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_not_null(spark, read_tables(spark, tables_dir, CHECK_TABLES))


def run_check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_primary_key(spark, read_tables(spark, tables_dir, RAW_TABLES))


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_foreign_keys(spark, read_tables(spark, tables_dir, RAW_TABLES))


def run_coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = {n: spark.read.parquet(f"{tables_dir.rstrip('/')}/{n}.parquet") for n in CHECK_TABLES}
    return C.coerce_types(spark, raw)


def run_load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tables(spark, read_tables(spark, tables_dir, RAW_TABLES),
                       new_run_folder(spark, "load"))


def run_quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_bad_rows(spark, read_tables(spark, tables_dir, RAW_TABLES),
                               new_run_folder(spark, "quarantine"))
