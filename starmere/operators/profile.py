"""Dataset profiling: size, types, nulls, duplicate keys, score distribution, time range and PII columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import quoted_col
from starmere.functions.dates import iso_utc
from starmere.functions.numbers import (
    cell_type_index,
    cell_type_name,
    parse_strict_integer,
)
from starmere.operators.quality import count_duplicates, null_counts
from starmere.sources.csv_records import explode_records
from starmere.sources.json_lines import json_type, parse_untyped_objects
from starmere.storage.scratch import ScratchDirectory

# Words in a column name that suggest personal data.
PII_KEYWORDS = ("user", "name", "email", "address", "phone")


@dataclass(frozen=True)
class ColumnRoles:
    """The columns used for the duplicate count, the score distribution and the time range."""

    key: str
    score: str
    time: str


SOURCE_ROLES = ColumnRoles(key="Id", score="Score", time="Time")
LAKE_ROLES = ColumnRoles(key="id", score="score", time="review_time")


@dataclass(frozen=True)
class DatasetSummary:
    """Format-independent input for profiling a dataset.

    `columns` has one row per column: `column_name`, `data_type` and `null_count`. `records` has one row per
    record, with whichever of `key`, `score` and `epoch` the dataset provides.
    """

    columns: DataFrame
    records: DataFrame
    other_counts: Mapping[str, int] = field(default_factory=dict)
    files_left_out: DataFrame | None = None


def summarise_table(df: DataFrame, roles: ColumnRoles = LAKE_ROLES) -> DatasetSummary:
    """Summarise a table with a known schema."""
    columns_by_name = {name: quoted_col(name) for name in df.columns}
    return DatasetSummary(
        _summarise_typed_columns(df),
        df.select(*_build_role_columns(columns_by_name, roles, "bigint")),
    )


def summarise_csv(
    chunks: DataFrame,
    header: Sequence[str],
    roles: ColumnRoles,
    scratch: ScratchDirectory,
) -> DatasetSummary:
    """Summarise the CSV files with exactly this header. Types are inferred from every cell."""
    matching_chunks = chunks.filter(F.col("header") == F.lit(list(header)))
    raw_records = explode_records(matching_chunks).filter(F.col("record").isNotNull())
    raw_records = raw_records.select(
        *(F.get("cells", i).alias(f"cell_{i}") for i in range(len(header)))
    )
    column_aliases = list(zip(header, raw_records.columns, strict=True))
    role_columns = _build_role_columns(
        {name: F.col(cell_col) for name, cell_col in column_aliases}, roles, "int"
    )
    parsed = scratch.keep(
        raw_records.select(
            *role_columns,
            *(
                cell_type_index(F.trim(cell_col)).alias(cell_col)
                for _, cell_col in column_aliases
            ),
        )
    )
    column_stats = [
        F.struct(
            F.lit(name),
            cell_type_name(F.max(cell_col)),
            F.count("*") - F.count(cell_col),
        )
        for name, cell_col in column_aliases
    ]
    stats_array = F.array(*column_stats).cast(
        "array<struct<column_name: string, data_type: string, null_count: bigint>>"
    )
    return DatasetSummary(
        parsed.agg(stats_array.alias("columns")).select(F.inline("columns")), parsed
    )


def summarise_json(
    lines: DataFrame, roles: ColumnRoles, scratch: ScratchDirectory
) -> DatasetSummary:
    """Summarise JSON Lines. The columns are the union of top-level keys across lines that parse as a single object."""
    document = F.col("object")

    def parse_integer_field(name: str, data_type: str) -> Column:
        value = document[name]
        return F.when(
            json_type(value).isin("bigint", "string"),
            parse_strict_integer(value.cast("string"), data_type),
        )

    key = document[roles.key]
    parsed, metrics = scratch.keep_measured(
        parse_untyped_objects(lines).select(
            F.concat(json_type(key), F.lit(":"), F.to_json(key)).alias("key"),
            parse_integer_field(roles.score, "decimal(38,0)").alias("score"),
            parse_integer_field(roles.time, "bigint").alias("epoch"),
            F.transform_values(document, lambda _, value: json_type(value)).alias(
                "types"
            ),
        ),
        objects=F.count("types"),
    )
    observed_types = F.col("seen")
    data_type = F.when(F.size(observed_types) == 1, observed_types[0]).when(
        observed_types == F.lit(["bigint", "double"]), "double"
    )
    column_stats = (
        parsed.select(F.explode("types").alias("column_name", "type"))
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_set("type")).alias("seen"),
            F.count("type").alias("filled"),
        )
        .select(
            "column_name",
            data_type.otherwise("string").alias("data_type"),
            (metrics["objects"] - F.col("filled")).alias("null_count"),
        )
    )
    other_counts = {"corrupt_count": metrics["rows"] - metrics["objects"]}
    return DatasetSummary(
        column_stats, parsed.filter(F.col("types").isNotNull()), other_counts
    )


def compute_profile_metrics(summary: DatasetSummary) -> DataFrame:
    """Return the profile as rows of `metric`, `item` (a column name, a score or '') and `metric_value`."""
    records = summary.records
    column_name = F.col("column_name")
    dataset_metrics = {
        "row_count": F.count("*"),
        **{metric: F.lit(n) for metric, n in summary.other_counts.items()},
    }
    if "key" in records.columns:
        dataset_metrics["duplicate_id_count"] = count_duplicates(F.col("key"))
    if "epoch" in records.columns:
        min_epoch = F.min("epoch")
        max_epoch = F.max("epoch")
        dataset_metrics |= {
            "min_epoch": min_epoch,
            "max_epoch": max_epoch,
            "min_date": iso_utc(min_epoch),
            "max_date": iso_utc(max_epoch),
        }

    empty_item = F.lit("").alias("item")
    metric_dfs = [
        records.agg(
            empty_item,
            *(value.alias(metric) for metric, value in dataset_metrics.items()),
        ),
        summary.columns.agg(empty_item, F.count("*").alias("column_count")),
        summary.columns.select(
            column_name.alias("item"),
            F.col("data_type").alias("type"),
            "null_count",
            F.when(is_likely_pii(column_name), "true").alias("pii_candidate"),
        ),
    ]
    if "score" in records.columns:
        scored_records = records.filter(F.col("score").isNotNull())
        metric_dfs.append(
            scored_records.groupBy(F.col("score").alias("item")).agg(
                F.count("*").alias("score_count")
            )
        )
    return reduce(DataFrame.unionByName, map(_unpivot_metrics, metric_dfs))


def build_column_catalogue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table. The first column of a table is treated as its key."""

    def describe_table(table_name: str, df: DataFrame) -> DataFrame:
        column_name = F.col("column_name")
        duplicate_count = df.agg(count_duplicates(quoted_col(df.columns[0]))).scalar()
        return _summarise_typed_columns(df).select(
            F.lit(table_name).alias("table_name"),
            column_name,
            "column_position",
            "data_type",
            "row_count",
            "null_count",
            F.when(F.col("column_position") == 1, duplicate_count).alias(
                "duplicate_key_count"
            ),
            is_likely_pii(column_name).alias("pii_candidate"),
        )

    return reduce(
        DataFrame.unionByName, (describe_table(name, df) for name, df in tables.items())
    )


def is_likely_pii(column_name: Column) -> Column:
    return column_name.rlike("(?i)" + "|".join(PII_KEYWORDS))


def _summarise_typed_columns(df: DataFrame) -> DataFrame:
    position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    data_types = F.lit([data_type for _, data_type in df.dtypes])
    return null_counts(df).withColumns(
        {"column_position": position, "data_type": F.get(data_types, position - 1)}
    )


def _build_role_columns(
    columns_by_name: Mapping[str, Column], roles: ColumnRoles, score_type: str
) -> list[Column]:
    """Build the `key`, `score` and `epoch` columns, skipping roles whose column is not in `columns_by_name`."""
    role_columns = (
        [columns_by_name[roles.key].alias("key")]
        if roles.key in columns_by_name
        else []
    )
    for alias, name, data_type in (
        ("score", roles.score, score_type),
        ("epoch", roles.time, "bigint"),
    ):
        if name in columns_by_name:
            role_columns.append(
                parse_strict_integer(
                    F.trim(columns_by_name[name].cast("string")), data_type
                ).alias(alias)
            )
    return role_columns


def _unpivot_metrics(wide: DataFrame) -> DataFrame:
    """Unpivot a table of `item` and one column per metric into long format, dropping null values."""
    string_df = wide.select(*(F.col(name).cast("string") for name in wide.columns))
    long_df = string_df.unpivot("item", None, "metric", "metric_value")
    return long_df.filter(F.col("metric_value").isNotNull()).select(
        "metric", "item", "metric_value"
    )
