"""Register the curated tables in Spark's catalog. No data is copied."""

from starmere.analytics.curated import CuratedTable
from starmere.lake import Lake
from starmere.storage import files
from starmere.storage.export import to_report_title


def register_external_table(lake: Lake, table: CuratedTable) -> str:
    """Register an external table over the current version of a curated table, and return its name."""
    spark = lake.spark
    table_name = _qualified_table_name(lake.database, table)
    location_clause = _location(lake, lake.curated(table.name).current_folder())
    _create_database(lake, lake.database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING PARQUET {location_clause}"
    )
    spark.sql(f"ALTER TABLE {table_name} SET {location_clause}")
    spark.catalog.refreshTable(table_name)
    return table_name


def register_report_view(lake: Lake, table: CuratedTable) -> None:
    """Create a permanent view of a curated table in the report database, aliasing columns to their report titles."""
    select_list = ", ".join(
        f"{column} AS {to_report_title(column)}" for column in table.column_types
    )
    source_table = register_external_table(lake, table)
    _create_database(lake, lake.report_database)
    lake.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {_qualified_table_name(lake.report_database, table)} AS SELECT {select_list} FROM {source_table}"
    )


def update_table_location(lake: Lake, table: CuratedTable) -> None:
    """Point the external table, if it exists, at the current version."""
    if (
        lake.spark.catalog.tableExists(_qualified_table_name(lake.database, table))
        and lake.curated(table.name).exists()
    ):
        register_external_table(lake, table)


def _qualified_table_name(database: str, table: CuratedTable) -> str:
    return f"`{database}`.`{table.name}`"


def _create_database(lake: Lake, database: str) -> None:
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` {_location(lake, f'{lake.root}/catalog/{database}')}"
    )


def _location(lake: Lake, folder: str) -> str:
    escaped_path = (
        files.qualify_path(lake.spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
