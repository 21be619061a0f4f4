import pytest

from site_helpers import duck, tables_dir
from tagwise.sources import catalog
from tagwise.session import new_run_folder
from tagwise.sources.tables import RAW_TABLES, SITE_TABLES, site_schema


def test_registered_tables_read_by_name(spark):
    d = tables_dir("sf0.01")
    names = catalog.register_tables(spark, "site_test", d)
    again = catalog.register_tables(spark, "site_test", d)
    assert names == again
    got = {r["table_name"]: r["row_count"] for r in catalog.catalog_row_counts(spark, names).collect()}
    con = duck(d)
    want = {t: con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in RAW_TABLES}
    assert got == want


def test_catalog_job_matches_sql(spark):
    from site_helpers import assert_same_rows
    from tagwise.sources import catalog_sql
    d = tables_dir("odd")
    assert_same_rows(catalog.run_catalog_tables(spark, d), duck(d), catalog_sql.CATALOG_ROW_COUNTS_SQL)


def test_site_tables_are_declared_with_their_types(spark):
    root = new_run_folder(spark, "declared")
    catalog.use_namespace(spark, "declared")
    for _ in range(2):
        assert catalog.declare_site_tables(spark, "declared", root) == SITE_TABLES
        assert {t.name for t in spark.catalog.listTables("declared") if not t.isTemporary} == set(SITE_TABLES)
    for name in SITE_TABLES:
        assert spark.table(name).schema == site_schema(name) and spark.table(name).count() == 0
    spark.catalog.setCurrentDatabase("default")


def test_reset_namespace_keeps_files_and_refuses_owned_data(spark):
    folder = new_run_folder(spark, "external")
    spark.range(3).write.parquet(folder)
    catalog.reset_namespace(spark, "fresh")
    assert spark.catalog.currentDatabase() == "fresh"
    spark.sql(f"CREATE TABLE fresh.linked USING parquet LOCATION '{folder}'")
    spark.sql("CREATE VIEW fresh.seen AS SELECT * FROM fresh.linked")
    catalog.reset_namespace(spark, "fresh")
    assert spark.sql("SHOW TABLES IN fresh").where("not isTemporary").count() == 0
    assert spark.read.parquet(folder).count() == 3
    spark.sql("CREATE TABLE fresh.owned (id INT) USING parquet")
    with pytest.raises(ValueError, match="owned"):
        catalog.reset_namespace(spark, "fresh")
    spark.catalog.setCurrentDatabase("default")
