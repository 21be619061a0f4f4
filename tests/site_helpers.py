"""Helpers shared by the tests: table folders, DuckDB over the same tables, row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["mentor", "mentee", "tag", "question", "answer", "mentoring_group",
          "group_membership", "email", "tag_question", "tag_mentee", "tag_mentor", "pro_list"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_finite"):  # Decimal
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql):
    got = normalized_rows([tuple(r) for r in spark_df.collect()])
    res = con.sql(sql)
    want = normalized_rows(res.fetchall())
    assert list(spark_df.columns) == list(res.columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
