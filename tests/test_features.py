import datetime as dt

import pytest

from site_helpers import assert_same_rows, duck, tables_dir
from tagwise.plans import features, features_sql
from tagwise.session import new_run_folder

CASES = [
    ("scan_id_list", features.run_scan_id_list, features_sql.SCAN_ID_LIST_SQL),
    ("insert_ignore_labels", features.run_insert_ignore_labels, features_sql.SCAN_ID_LIST_SQL),
    ("flag_pro_mentors", features.run_flag_pro_mentors, features_sql.FLAG_PRO_MENTORS_SQL),
    ("mentor_features", features.run_mentor_features, features_sql.MENTOR_FEATURES_SQL),
    ("mentor_features_binary", features.run_mentor_features_binary,
     features_sql.MENTOR_FEATURES_BINARY_SQL),
    ("mentor_feature_vectors", features.run_mentor_feature_vectors,
     features_sql.MENTOR_FEATURE_VECTORS_SQL),
    ("export_mentor_features", features.run_export_mentor_features,
     features_sql.EXPORT_MENTOR_FEATURES_SQL),
    ("scan_features_inferred", features.run_scan_features_inferred,
     features_sql.SCAN_FEATURES_INFERRED_SQL),
    ("node_impurity", features.run_node_impurity, features_sql.NODE_IMPURITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_hand_worked_mentors(spark):
    # Made-up mentors m1..m3 with known feature values.
    ts = dt.datetime
    mentor = spark.createDataFrame(
        [("m1", None, "f", "hi", ts(2019, 12, 31, 22, 30)), ("m2", None, "f", None, ts(2019, 12, 30)),
         ("m3", None, None, None, ts(2020, 1, 1, 1, 30))],
        "id string, district string, field string, introduction string, joined_date timestamp_ntz")
    labels = features.clean_id_list(spark.createDataFrame(
        [("m1",), (" m1\r",), ("zz",), ("",)], "id string"))
    answer = spark.createDataFrame(
        [("a1", "m1", "q", None, 10, 1), ("a2", "m1", "q", None, 20, 2),
         ("a3", "m1", "q", None, 30, 2), ("a3", "m1", "q", None, 30, 2)],
        "id string, mentor_id string, question_id string, answered_date timestamp_ntz, "
        "body int, score int")
    groups = spark.createDataFrame([("g1", 0, 0, 0, "m1", None), ("g2", 0, 0, 0, "m1", None)],
                                   "id string, group_type int, need_allow tinyint, openness tinyint, "
                                   "mentor string, created_date timestamp_ntz")
    members = spark.createDataFrame([("g1", "e1", None), ("g1", "e2", None), ("g1", "e3", None),
                                     ("g1", "e3", None), ("gx", "e9", None)],
                                    "group_id string, mentee_id string, group_joined_date timestamp_ntz")
    email = spark.createDataFrame([(1, "m1", None, "d", None), (2, "m1", None, "d", []),
                                   (2, "m1", None, "d", [])],
                                  "id bigint, recipient_id string, date_sent timestamp_ntz, "
                                  "frequency_level string, question_ids array<string>")
    tm = spark.createDataFrame([(5, "m1"), (5, "m1")], "tag_id bigint, mentor_id string")
    rows = {r["id"]: tuple(r)[1:] for r in features.mentor_features(
        mentor, labels, answer, groups, members, email, tm).collect()}
    f = lambda v: None if v is None else float(v)
    got = {k: tuple(f(x) if hasattr(x, "is_finite") else x for x in v) for k, v in rows.items()}
    assert got["m1"] == (1, 1, 2, 2, 3, 1.6667, 20.0, 2, 1.5, 2, 1)
    assert got["m2"] == (0, 48, 0, 1, 0, None, None, 0, None, 0, 0)
    assert got["m3"] == (0, -1, 0, 0, 0, None, None, 0, None, 0, 0)


def test_impurity_hand_case(spark):
    df = spark.createDataFrame([("x", 1), ("x", 0), ("x", 0), ("x", 0)], "field string, pro_mentor int")
    r = features.node_impurity(df).collect()[0]
    assert abs(r["gini"] - 0.375) < 1e-12 and abs(r["entropy"] - 0.811278) < 1e-6


def test_csv_folder_holds_one_header_line(spark):
    # Made-up rows with separators, quotes, blanks and missing values, over four files.
    rows = [(i, f' "{i}", x', None if i % 2 else i / 4) for i in range(40)]
    path = features.write_csv(spark.createDataFrame(rows, "id int, name string, share double").repartition(4),
                              new_run_folder(spark, "csv") + "/rows.csv")
    lines = [line.value for line in spark.read.text(path).collect()]
    assert len(lines) == 41 and lines.count("id,name,share") == 1
    assert len(spark.read.text(path).inputFiles()) == 5
    read = features.scan_csv_inferred(spark, path)
    assert read.dtypes == [("id", "int"), ("name", "string"), ("share", "double")]
    assert sorted(map(tuple, read.collect())) == rows
