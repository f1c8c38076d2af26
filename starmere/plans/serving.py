"""Serve the curated tables as external SQL tables, report views and CSV exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.analytics.curated import (
    CURATED_TABLES,
    HELPFULNESS_BY_BAND,
    YEARLY_TRENDS,
    CuratedTable,
)
from starmere.lake import Lake
from starmere.operators.ordered import add_row_numbers
from starmere.plans.catalog import register_external_table, register_report_view
from starmere.plans.curation import read_curated
from starmere.storage.export import export_csv, to_report_title
from starmere.storage.tables import run_concurrently

# These tables are bounded by the number of years and score values, so each fits in a single file.
REPORT_TABLES = (YEARLY_TRENDS, HELPFULNESS_BY_BAND)


def serve(lake: Lake, table: CuratedTable) -> DataFrame:
    """Register a curated table as an external table and query it in its declared sort order."""
    table_name = register_external_table(lake, table)
    return lake.spark.sql(
        f"SELECT {', '.join(table.column_types)} FROM {table_name} ORDER BY {', '.join(table.order_by)}"
    )


def register_all(lake: Lake) -> None:
    """Register the curated tables and their report views in the catalog. Both reflect later publishes automatically."""
    for table in CURATED_TABLES:
        register_report_view(lake, table)


def query_report_view(
    spark: SparkSession, report_database: str, table: CuratedTable
) -> DataFrame:
    """Query a report view from any session that shares the catalog, without needing the lake's location."""
    sort_terms = (term.partition(" ") for term in table.order_by)
    order_by = ", ".join(
        f"{to_report_title(column)} {direction}" for column, _, direction in sort_terms
    )
    columns = ", ".join(map(to_report_title, table.column_types))
    return spark.sql(
        f"SELECT {columns} FROM `{report_database}`.{table.name} ORDER BY {order_by}"
    )


def unpivot_reports(spark: SparkSession, report_database: str) -> DataFrame:
    """Unpivot all report views into one table with a row per cell, for comparing two lakes or releases."""

    def unpivot_report(table: CuratedTable) -> DataFrame:
        report_df = query_report_view(spark, report_database, table)
        cell_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                (F.col(name) if data_type == "string" else F.lit(None))
                .cast("string")
                .alias("text_value"),
                (F.lit(None) if data_type == "string" else F.col(name))
                .cast("double")
                .alias("number_value"),
            )
            for name, data_type in report_df.dtypes
        ]
        numbered_df = add_row_numbers(report_df, "row_no")
        return numbered_df.select(
            F.lit(table.name).alias("table_name"),
            "row_no",
            F.inline(F.array(*cell_structs)),
        )

    return reduce(DataFrame.unionByName, map(unpivot_report, CURATED_TABLES))


def export_reports(lake: Lake, output_dir: str) -> None:
    """Write each report table as a single sorted CSV file in `output_dir`."""
    export_tasks = [
        partial(
            export_csv,
            read_curated(lake, table),
            f"{output_dir}/{table.name}.csv",
            table.order_by,
        )
        for table in REPORT_TABLES
    ]
    run_concurrently(lake.spark, *export_tasks)
