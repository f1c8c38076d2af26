"""Parse the records in CSV chunks against the expected layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import any_of
from starmere.functions.csv_text import split_cells
from starmere.functions.numbers import parse_strict_integer
from starmere.schema import REVIEWS, Layout

HEADER_OK = "ok"


def classify_header(layout: Layout = REVIEWS) -> Column:
    """Classify a chunk's header against the layout as 'not_opened', 'empty', 'ok', 'reordered' or 'mismatch'."""
    header = F.col("header")
    return (
        F.when(header.isNull(), "not_opened")
        .when(F.size(header) == 0, "empty")
        .when(header == F.lit(layout.header), HEADER_OK)
        .when(F.sort_array(header) == F.sort_array(F.lit(layout.header)), "reordered")
        .otherwise("mismatch")
    )


def is_header_mappable(layout: Layout = REVIEWS) -> Column:
    """Check that a chunk's header has each expected column exactly once, in any order. Extra columns are allowed."""
    known_columns = F.filter("header", lambda name: name.isin(layout.header))
    return F.sort_array(known_columns).eqNullSafe(F.sort_array(F.lit(layout.header)))


def explode_records(chunks: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Explode chunks into one row per data `record`, with its `cells` and its `record_index` within the chunk.

    A chunk that is empty or fails `only_if` yields one placeholder row with a null record, so that the
    same scan can also report on those files.
    """
    records = F.col("records") if only_if is None else F.when(only_if, F.col("records"))
    exploded_df = chunks.select(
        "*", F.posexplode_outer(records).alias("record_index", "record")
    ).drop("records")
    return exploded_df.withColumn("cells", split_cells(F.col("record")))


def parse_typed_records(chunks: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Parse files whose header matches exactly, mapping cells by position and casting to the layout's types.

    An invalid numeric cell becomes null without affecting other cells. `is_corrupt` flags such records
    and those with too few or too many cells. It is null on file-level placeholder rows:
    see `filter_accepted_records` and `refused_files`.
    """
    classified_df = chunks.withColumn("verdict", classify_header(layout))
    raw_df = explode_records(
        classified_df, only_if=F.col("verdict") == HEADER_OK
    ).select(
        "file_path",
        "verdict",
        F.col("record").isNotNull().alias("is_record"),
        F.array_size("cells").alias("cell_count"),
        *(
            F.get("cells", index).alias(name)
            for index, name in enumerate(layout.columns)
        ),
    )
    numeric_columns = {
        field.name: parse_strict_integer(F.col(field.name), field.data_type)
        for field in layout.fields
        if not field.is_text
    }
    has_parse_error = any_of(
        F.col(name).isNotNull() & parsed.isNull()
        for name, parsed in numeric_columns.items()
    )
    is_corrupt = (F.col("cell_count") != len(layout.fields)) | has_parse_error
    return raw_df.withColumns({**numeric_columns, "is_corrupt": is_corrupt}).drop(
        "cell_count"
    )


def filter_accepted_records(typed_df: DataFrame) -> DataFrame:
    """Return the data records from `parse_typed_records`: `file_path`, the layout's columns and `is_corrupt`."""
    return typed_df.filter("is_record").drop("verdict", "is_record")


def refused_files(typed_df: DataFrame) -> DataFrame:
    """Return the files that `parse_typed_records` rejected, with their header status in `verdict`."""
    return (
        typed_df.filter(F.col("verdict") != HEADER_OK)
        .select("file_path", "verdict")
        .distinct()
    )
