"""Expected-result SQL (DuckDB dialect) for catalog registration: row counts per table."""

from tagwise.sources.tables import RAW_TABLES

CATALOG_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES)
