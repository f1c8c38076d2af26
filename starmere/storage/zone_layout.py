"""Supported processed zone layouts: the default layout and the legacy layout written by earlier tools."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmere.schema import PROCESSED_SCHEMA, REVIEWS
from starmere.sources.landing import HIDDEN_PATH, list_files, with_parquet_columns
from starmere.storage import files
from starmere.storage.export import to_report_title

YEAR_COLUMN = "review_year"
Year = int | None

# Spark's placeholder for a null value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnknownLayout(ValueError):
    """Raised when a directory is not a processed zone, or its layout does not support the operation."""


@dataclass(frozen=True)
class ZoneLayout:
    """Parquet files in one folder per year. `names` has the stored name of each column of the processed form."""

    names: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(self.names[field.name], field.dataType)
                for field in PROCESSED_SCHEMA
            ]
        )

    @property
    def folder_pattern(self) -> str:
        return rf"{self.names[YEAR_COLUMN]}=(?:(0|-?[1-9][0-9]*)|{_HIVE_DEFAULT_PARTITION})"

    def folder(self, year: Year) -> str:
        return f"{self.names[YEAR_COLUMN]}={_HIVE_DEFAULT_PARTITION if year is None else year}"

    def check_files(self, spark: SparkSession, path: str) -> None:
        """Raise unless every file is in a year partition and has all columns. Reads only Parquet footers."""
        required_columns = F.lit(
            [
                stored_name
                for name, stored_name in self.names.items()
                if name != YEAR_COLUMN
            ]
        )
        is_in_partition = F.col("file_path").rlike(rf"\A{self.folder_pattern}/[^/]+\z")
        invalid_file = (
            with_parquet_columns(
                list_files(spark, path).filter(~F.col("file_path").rlike(HIDDEN_PATH)),
                path,
            )
            .select(
                "file_path",
                F.array_except(required_columns, "columns").alias("missing"),
            )
            .filter(~is_in_partition | (F.size("missing") > 0))
            .agg(F.min(F.struct("file_path", "missing")))
            .first()[0]
        )
        if invalid_file:
            reason = (
                f"lacks {', '.join(invalid_file['missing'])}"
                if invalid_file["missing"]
                else "is not in the folder of a year"
            )
            raise UnknownLayout(f"{path}/{invalid_file['file_path']} {reason}")


DEFAULT_LAYOUT = ZoneLayout({name: name for name in PROCESSED_SCHEMA.names})
# Legacy tools kept the source column names and used the same casing for derived columns: `ReviewYear=2020`.
TITLED_LAYOUT = ZoneLayout(
    {name: to_report_title(name) for name in PROCESSED_SCHEMA.names}
    | {
        field.name: field.delivered_as
        for field in REVIEWS.fields
        if field.name in PROCESSED_SCHEMA.names
    }
)


def detect_layout(spark: SparkSession, path: str) -> tuple[ZoneLayout, set[Year]]:
    """Infer a zone's layout and years from its top-level entries. An empty directory uses `DEFAULT_LAYOUT`."""
    entries = [
        name
        for name in files.list_names(spark, path)
        if not re.search(HIDDEN_PATH, name)
    ]
    for layout in (DEFAULT_LAYOUT, TITLED_LAYOUT):
        matches = [re.fullmatch(layout.folder_pattern, name) for name in entries]
        if all(matches):
            return layout, {match[1] and int(match[1]) for match in matches}
    raise UnknownLayout(
        f"{path} is not a processed zone with one folder per year: it holds {sorted(entries)[:5]}"
    )
