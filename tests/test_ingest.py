import os

import pytest
from pyspark.sql import functions as F

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import ingest, ingest_sql
from tagwise.session import new_run_folder
from tagwise.sources import snapshots
from tagwise.sources.csv import write_csv_export
from tagwise.sources.tables import SITE_TABLES, SPECS, site_schema

CASES = [
    ("check_not_null", ingest.run_check_not_null, ingest_sql.CHECK_NOT_NULL_SQL),
    ("check_primary_key", ingest.run_check_primary_key, ingest_sql.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_keys", ingest.run_check_foreign_keys, ingest_sql.CHECK_FOREIGN_KEYS_SQL),
    ("coerce_types", ingest.run_coerce_types, ingest_sql.COERCE_TYPES_SQL),
    ("load_tables", ingest.run_load_tables, ingest_sql.LOAD_TABLES_SQL),
    ("quarantine_bad_rows", ingest.run_quarantine_bad_rows, ingest_sql.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def exports(spark, mentors, mentees):
    """A folder of made-up CSV exports: raw lines of mentors, rows of mentees, and no rows in the other tables."""
    folder = new_run_folder(spark, "exports")
    for name in SITE_TABLES:
        rows = mentees if name == "mentee" else []
        if name == "mentor":
            os.makedirs(f"{folder}/mentor.csv".removeprefix("file:"))
            with open(f"{folder}/mentor.csv/part.csv".removeprefix("file:"), "w", encoding="utf-8") as out:
                out.write("\n".join(["id,district,field,introduction,joined_date", *mentors]) + "\n")
        else:
            write_csv_export(spark.createDataFrame(rows, site_schema(name)), f"{folder}/{name}.csv")
    return folder


@pytest.mark.parametrize("multi_line", [True, False])
def test_malformed_lines_are_set_aside(spark, multi_line):
    mentors = ['m1,None, x ,"says ""hi"", twice",2019-01-02 03:04:05', "m2,,,,2019-01-02 03:04:05", "m2,,,,2019-01-02 03:04:05",
               "m3,,,,yesterday", "m4,,", "m5,a,b,c,2019-01-02 03:04:05,more", ",,,,2019-01-02 03:04:05"]
    root = new_run_folder(spark, "site")
    found = {r[0]: tuple(r)[1:] for r in ingest.load_csv_exports(
        spark, exports(spark, mentors, []), "from_csv", root, multi_line).collect()}
    assert found["mentor"] == (7, 1, 4, 2, len("m1") + len(" x ") + len('says "hi", twice') + len("m2"))
    assert {r.id: r.field for r in spark.table("from_csv.mentor").collect()} == {"m1": " x ", "m2": None}
    aside = snapshots.current_snapshot(spark, root).read(spark, "set_aside").where("table_name = 'mentor'")
    assert sorted(r.reason for r in aside.collect()) == ["malformed"] * 3 + ["null_required"]


def test_exports_are_read_once(spark, monkeypatch):
    # Made-up lines, two of them malformed, counted as they are read.
    read, scan = spark.sparkContext.accumulator(0), ingest.scan_csv_texts

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    def counted_scan(*args):
        rows = scan(*args)
        return rows.withColumn("_malformed", counted("_malformed"))
    monkeypatch.setattr(ingest, "scan_csv_texts", counted_scan)
    lines = ["m1,,,,2019-01-02 03:04:05", "m2,,,,yesterday", "m2,,,,yesterday", ",,,,2019-01-02 03:04:05"]
    found = ingest.load_csv_exports(spark, exports(spark, lines, []), "read_once", new_run_folder(spark, "site")).where("table_name = 'mentor'")
    assert [tuple(r) for r in found.collect()] == [("mentor", 4, 1, 2, 1, 2)]
    assert read.value == 4
    spark.catalog.setCurrentDatabase("default")


def test_a_load_that_stops_leaves_the_tables_before_it(spark, monkeypatch):
    root, mentor = new_run_folder(spark, "site"), ["m1,,,,2019-01-02 03:04:05"]
    ingest.load_csv_exports(spark, exports(spark, mentor, []), "stopped", root)
    settle, before = ingest.judge_table, snapshots.current_snapshot(spark, root)

    def stop_late(name, *args):
        if name == "question":
            raise RuntimeError("stopped")
        return settle(name, *args)
    later = exports(spark, [], [])
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(ingest, "judge_table", stop_late)
        ingest.load_csv_exports(spark, later, "stopped", root)
    assert snapshots.current_snapshot(spark, root) == before and spark.table("stopped.mentor").count() == 1
    ingest.load_csv_exports(spark, later, "stopped", root)
    assert spark.table("stopped.mentor").count() == 0
    spark.catalog.setCurrentDatabase("default")


def test_valid_tables_are_published_together(spark):
    # Made-up tables without any bad row.
    from tagwise.sources.tables import RAW_TABLES, SPECS
    tables = {n: spark.createDataFrame([], SPECS[n].schema) for n in RAW_TABLES}
    tables["tag"] = spark.createDataFrame([(1, "python")], SPECS["tag"].schema)
    root = new_run_folder(spark, "valid")
    assert all(r.written for r in ingest.load_tables(spark, tables, root).collect())
    loaded = snapshots.current_snapshot(spark, root)
    assert {n: loaded.read(spark, n).count() for n in ingest.LOAD_TABLES} == {n: int(n == "tag") for n in ingest.LOAD_TABLES}
    tables["tag"] = spark.createDataFrame([(2, "a"), (2, "b")], SPECS["tag"].schema)
    assert not any(r.written for r in ingest.load_tables(spark, tables, root).collect())
    assert snapshots.current_snapshot(spark, root) == loaded


def test_rows_are_dealt_out_by_key_once(spark):
    question, mentee = (spark.createDataFrame([], SPECS[name].schema) for name in ("question", "mentee"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = ingest.judge_table("question", question.repartition("id").distinct(), {"mentee": mentee})
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(id#") == 1


def test_whole_rows_are_not_moved_to_find_missing_parents(spark):
    # Made-up rows: the second answer's question and the third answer's mentor are missing.
    answer = spark.createDataFrame([("a1", "m1", "q1"), ("a2", "m1", "q2"), ("a3", "m2", "q1"), ("a4", None, "q1")],
                                   "id string, mentor_id string, question_id string").selectExpr(
        "*", "timestamp_ntz'2019-01-02' answered_date", "1 body", "1 score")
    mentor, question = (spark.createDataFrame([(key,)], "id string") for key in ("m1", "q1"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = ingest.judge_table("answer", answer.repartition("id").distinct(), {"mentor": mentor, "question": question})
        plan = judged._jdf.queryExecution().executedPlan().toString()
        found = {r.id: r._reasons for r in judged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {"a1": [], "a2": ["missing_parent"], "a3": ["missing_parent"], "a4": ["null_required"]}
    assert plan.count("Exchange hashpartitioning(") == 1
