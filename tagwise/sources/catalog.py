"""Namespaces of the catalog, and the site's tables in them.

Registration is idempotent and external: the catalog points at the Parquet
folders and never owns or deletes the data.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.sources.snapshots import CURRENT_VERSION, current_snapshot, new_snapshot, publish, published_folder
from tagwise.sources.tables import RAW_TABLES, SITE_TABLES, site_schema, table_path


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def use_namespace(spark: SparkSession, name: str) -> None:
    """Create the namespace if it is absent, and select it."""
    ensure_namespace(spark, name)
    spark.catalog.setCurrentDatabase(name)


def reset_namespace(spark: SparkSession, name: str) -> None:
    """Select the namespace with no tables in it.

    Views and external tables are taken out of the catalog; their files stay.  A
    namespace that holds managed tables is refused, as dropping these would delete data.
    """
    use_namespace(spark, name)
    tables = spark.catalog.listTables(name)
    managed = [t.name for t in tables if t.tableType == "MANAGED"]
    if managed:
        raise ValueError(f"namespace {name} owns the data of {', '.join(sorted(managed))}")
    for table in tables:
        if not table.isTemporary:
            kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {quoted(name)}.{quoted(table.name)}")


def quoted(name: str) -> str:
    """``name`` as an identifier in SQL."""
    return "`" + name.replace("`", "``") + "`"


def declare_site_tables(spark: SparkSession, namespace: str, root: str) -> list[str]:
    """Declare the thirteen site tables in ``namespace``, with their types, over the current version under ``root``.

    Before the first load, a version of empty tables is published.  The tables find the version
    published last on every query, so they need no change after a load.  Returns their names.
    """
    if current_snapshot(spark, root) is None:
        empty = new_snapshot(root)
        for name in SITE_TABLES:
            spark.createDataFrame([], site_schema(name)).write.parquet(empty.path(name))
        publish(spark, empty)
    folder = root.rstrip("/")
    for name in SITE_TABLES:
        columns = ", ".join(quoted(column) for column in site_schema(name).names)
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(namespace)}.{quoted(name)} AS SELECT {columns} "
                  f"FROM parquet.{quoted(f'{folder}/{name}')} "
                  f"WHERE version = (SELECT {CURRENT_VERSION} FROM text.{quoted(published_folder(root))})")
    return SITE_TABLES


def register_tables(spark: SparkSession, namespace: str, tables_dir: str,
                    names: list[str] = RAW_TABLES) -> list[str]:
    """Register every table of ``tables_dir`` as ``namespace.table``; returns the names."""
    ensure_namespace(spark, namespace)
    for name in names:
        location = table_path(tables_dir, name).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` USING parquet LOCATION '{location}'")
    return [f"{namespace}.{n}" for n in names]


def catalog_row_counts(spark: SparkSession, qualified: list[str]) -> DataFrame:
    """(table_name, row_count) read through the catalog by name."""
    counts = [spark.table(q).select(F.lit(q.split(".")[-1]).alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count")) for q in qualified]
    return reduce(lambda a, b: a.unionByName(b), counts)


def namespace_for(tables_dir: str, prefix: str = "site") -> str:
    """A namespace named after the folder, so each tables folder gets its own names."""
    return f"{prefix}_{hashlib.sha1(tables_dir.rstrip('/').encode('utf-8')).hexdigest()[:10]}"


def run_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_row_counts(spark, register_tables(spark, namespace_for(tables_dir), tables_dir))
