"""Column expressions for parsing, rounding and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Types that can be inferred for a text cell, ordered from narrowest to widest.
CELL_TYPES = ("int", "bigint", "double", "string")


def is_integer_text(text: Column) -> Column:
    """Return true for an optional sign followed by ASCII digits, with no surrounding whitespace."""
    return text.rlike(_INTEGER_PATTERN)


def parse_strict_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse `text` as an integer, returning null if it is whitespace-padded, not an integer or out of range.

    A plain cast would trim ' 5', and would either raise on '4.7' or truncate it to 4, depending on ANSI mode.
    """
    return F.when(is_integer_text(text), text.try_cast(data_type))


def cell_type_index(text: Column) -> Column:
    """Return the index in `CELL_TYPES` of the narrowest type that can represent `text`, preserving nulls.

    A column's inferred type is the maximum over its cells, which Spark can aggregate in any order.
    """
    parsed = text.try_cast("bigint")
    integer_index = (
        F.when(parsed.between(-(2**31), 2**31 - 1), 0)
        .when(parsed.isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(is_integer_text(text), integer_index)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def cell_type_name(index: Column) -> Column:
    """Return the type name for a `cell_type_index`. A column with no values defaults to string."""
    return F.coalesce(F.get(F.lit(list(CELL_TYPES)), index), F.lit("string"))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, including values just short of a half due to floating-point error."""
    return F.round(F.round(value, 12), decimals)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two integers without overflow, for comparing fractions by cross-multiplication."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def format_plain_decimal(value: Column) -> Column:
    """Format a number without scientific notation or trailing zeros: 5, 4.3, 0.0005."""
    return F.regexp_replace(value.cast("decimal(38,6)").cast("string"), r"\.?0+\z", "")
