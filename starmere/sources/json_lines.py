"""Strict JSON Lines parsing that flags malformed lines instead of dropping them."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starmere.functions.columns import any_of
from starmere.schema import REVIEWS, Layout

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Random suffixes keep these sentinel keys from colliding with keys in the input.
_ITEMS_KEY, _END_KEY = (f"{name}_{uuid.uuid4().hex}" for name in ("items", "end"))

# Without this setting, a duplicate key in a nested object fails the whole line. Spark reads it at task execution.
_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under `path` into the column `json_line`."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
        "json_line"
    )


def parse_typed_objects(lines: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Replace `json_line` with the layout's columns and `is_corrupt`. Blank lines are dropped.

    Numeric columns accept only in-range JSON integers. Any other value, such as "5" or 4.5, becomes null
    and flags the row as corrupt. A line that is not exactly one JSON object is corrupt, with all fields null.
    """
    fields = [
        StructField(f.delivered_as, StringType() if f.is_text else VariantType())
        for f in layout.fields
    ]
    parsed_df = _parse_json_object(
        lines, StructType(fields).add(_END_KEY, StringType())
    )
    columns, type_errors = {}, []
    for field in layout.fields:
        value = F.col("object").getField(field.delivered_as)
        if not field.is_text:
            is_present = value.isNotNull() & ~F.is_variant_null(value)
            value = F.when(
                F.schema_of_variant(value) == "BIGINT", value.try_cast(field.data_type)
            )
            type_errors.append(is_present & value.isNull())
        columns[field.name] = value
    return parsed_df.withColumns(
        {**columns, "is_corrupt": F.col("object").isNull() | any_of(type_errors)}
    ).drop("object")


def parse_untyped_objects(lines: DataFrame) -> DataFrame:
    """Replace `json_line` with `object`, a map of its top-level keys to variants, or null for a malformed line."""
    parsed_df = _parse_json_object(lines, MapType(StringType(), VariantType()))
    keys = F.reverse(F.map_keys("object"))
    deduplicated_entries = F.filter(
        F.reverse(F.map_entries("object")),
        lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
    )
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size("object")
    return parsed_df.withColumn(
        "object",
        F.when(has_duplicate_keys, F.map_from_entries(deduplicated_entries)).otherwise(
            F.col("object")
        ),
    )


def json_type(value: Column) -> Column:
    """Return a JSON value's type: 'bigint', 'double', 'boolean', 'string', 'struct' or 'array'; null for null."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(
            (variant_type == "BIGINT")
            | variant_type.rlike(r"^DECIMAL\((19|[23][0-9]),0\)"),
            "bigint",
        )
        .when((variant_type == "DOUBLE") | variant_type.startswith("DECIMAL"), "double")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type.startswith("ARRAY"), "array")
    )


def _parse_json_object(lines: DataFrame, object_schema: DataType) -> DataFrame:
    """Parse each non-blank line into the column `object`, which is null unless the line is exactly one object.

    `from_json` stops after the first value and ignores any trailing text. Wrapping the line in an array,
    followed by a sentinel object with `_END_KEY`, turns that text into a syntax error or an extra
    element. `object_schema` must be able to hold that key.
    """
    lines.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS, "true")
    items = F.col("envelope")[_ITEMS_KEY]
    envelope_schema = (
        StructType()
        .add(_ITEMS_KEY, ArrayType(object_schema))
        .add("damage", StringType())
    )
    wrapped_json = F.concat(
        F.lit('{"' + _ITEMS_KEY + '":['),
        "json_line",
        F.lit(',{"' + _END_KEY + '":""}]}'),
    )
    is_single_object = (
        F.col("envelope.damage").isNull() & F.get(items, 1)[_END_KEY].isNotNull()
    )
    return (
        lines.filter(F.col("json_line").rlike(r"(?U)\S"))
        .withColumn(
            "envelope", F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("object", F.when(is_single_object, F.get(items, 0)))
        .drop("json_line", "envelope")
    )
