import os
import tempfile

from tagwise.sources import csv
from tagwise.sources.tables import SPECS


def _write(lines):
    folder = tempfile.mkdtemp(prefix="csv-source-test-")
    path = os.path.join(folder, "question.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_scan_flags_malformed_lines_and_reads_nulls(spark):
    # Made-up export lines: a good row, a quoted comma, None and empty fields,
    # a non-number in an int column, and a line with too few fields.
    folder = _write([
        "id,mentee_id,posted_date,title,body,score",
        "q1,e1,2019-01-02 03:04:05,plain title,10,1",
        'q2,e2,2019-01-02 03:04:05,"a, quoted title",20,2',
        "q3,None,2019-01-02 03:04:05,,30,",
        "q4,e4,2019-01-02 03:04:05,bad body,abc,4",
        "q5,e5,2019-01-02 03:04:05",
    ])
    rows = {r["id"]: r for r in csv.scan_csv(spark, folder, SPECS["question"].schema).collect()
            if r["id"] is not None}
    bad = [r for r in csv.scan_csv(spark, folder, SPECS["question"].schema).collect() if r["malformed"]]
    assert rows["q1"]["title"] == "plain title" and rows["q1"]["body"] == 10 and not rows["q1"]["malformed"]
    assert rows["q2"]["title"] == "a, quoted title"
    assert rows["q3"]["mentee_id"] is None and rows["q3"]["title"] is None and rows["q3"]["score"] is None
    assert not rows["q3"]["malformed"]
    assert len(bad) == 2 and all(r["id"] is None and r["body"] is None for r in bad)
    assert "q4" not in rows and "q5" not in rows


def test_split_raw_lines_counts_fields(spark):
    # Made-up lines: one with a comma inside a quoted title gives seven fields.
    folder = _write(["id,mentee_id,posted_date,title,body,score",
                     "q1,e1,2019-01-02,t,1,1",
                     'q2,e2,2019-01-02,"a, b",2,2\r'])
    rows = sorted(csv.split_raw_lines(spark, folder, 6, "id,mentee_id,posted_date,title,body,score").collect())
    assert [r["line_no"] for r in rows] == [1, 2]
    assert [r["field_count"] for r in rows] == [6, 7]
    assert [r["malformed"] for r in rows] == [False, True]
    assert rows[1]["fields"][-1] == "2"


def test_scan_ratings_rejects_out_of_scale(spark):
    # Made-up ratings, two outside the 1-10 scale and one not a number.
    folder = _write(["user,item,rating", "u1,5,3", "u2,5,11", "u3,7,0", "u4,7,x", "u5,9,10"])
    got = sorted((r["user"], r["item"], r["rating"]) for r in csv.scan_ratings(spark, folder).collect())
    assert got == [("u1", "5", 3.0), ("u5", "9", 10.0)]
