"""Review schemas for source files, the feed and the processed zone."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition: its name in the lake, its name in source files, and its type (string or integer)."""

    name: str
    delivered_as: str
    data_type: DataType

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


@dataclass(frozen=True)
class Layout:
    """The ordered columns expected in a source file."""

    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> list[str]:
        return [field.delivered_as for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


# The ten review columns and their header names in source files.
REVIEWS = Layout(
    (
        Field("id", "Id", LongType()),
        Field("product_id", "ProductId", StringType()),
        Field("user_id", "UserId", StringType()),
        Field("profile_name", "ProfileName", StringType()),
        Field("helpfulness_numerator", "HelpfulnessNumerator", IntegerType()),
        Field("helpfulness_denominator", "HelpfulnessDenominator", IntegerType()),
        Field("score", "Score", IntegerType()),
        Field("review_time", "Time", IntegerType()),
        Field("summary", "Summary", StringType()),
        Field("review_text", "Text", StringType()),
    )
)

# Columns that identify a reviewer, and columns that contain their free text.
IDENTIFIER_COLUMNS = ("user_id", "profile_name")
FREE_TEXT_COLUMNS = ("summary", "review_text")

PROCESSED_SCHEMA = StructType(
    [
        *(field for field in REVIEWS.schema if field.name != "review_time"),
        StructField("review_date", DateType()),
        StructField("review_month", IntegerType()),
        StructField("helpfulness_ratio", DoubleType()),
        StructField("sentiment_band", StringType()),
        StructField("review_year", IntegerType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *REVIEWS.schema,
    ]
)

# Sentinel `feed_id` for reviews that are already stored. It sorts before every feed record.
BASELINE_FEED_ID = -(2**63)


class SchemaMismatchError(ValueError):
    """Raised when a table does not match the schema that a job expects."""

    def __init__(self, missing: list[str], extra: list[str], mistyped: list[str]):
        super().__init__(
            f"Unexpected schema. Missing: {missing}, extra: {extra}, mistyped: {mistyped}"
        )
        self.missing = missing
        self.extra = extra
        self.mistyped = mistyped


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatchError` if column names or types differ, ignoring order and nullability."""
    actual_types = {field.name: field.dataType for field in actual}
    expected_types = {field.name: field.dataType for field in expected}
    if actual_types != expected_types:
        raise SchemaMismatchError(
            missing=[name for name in expected_types if name not in actual_types],
            extra=[name for name in actual_types if name not in expected_types],
            mistyped=[
                name
                for name in expected_types
                if name in actual_types and actual_types[name] != expected_types[name]
            ],
        )
