"""Export reports as spreadsheet-compatible CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.functions.csv_text import (
    BYTE_ORDER_MARK,
    split_records,
    strip_byte_order_mark,
)
from starmere.functions.numbers import format_plain_decimal
from starmere.storage.files import copy_single_part
from starmere.storage.scratch import ScratchDirectory

# Options that make Spark read and write the source files' CSV dialect without altering any text.
VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_report_title(column: str) -> str:
    """Convert a column name to its PascalCase report header: `review_year` becomes `ReviewYear`."""
    return column.title().replace("_", "")


def export_csv(rows: DataFrame, target: str, order: Sequence[Column | str]) -> None:
    """Write a small result, sorted by `order`, to the single UTF-8 file `target` with a byte-order mark and header.

    Column names are converted to report headers, and numbers are plain decimals without trailing zeros.
    """
    headers = [to_report_title(name) for name in rows.columns]
    headers[0] = BYTE_ORDER_MARK + headers[0]
    columns = [
        format_plain_decimal(F.col(name)) if data_type == "double" else name
        for name, data_type in rows.dtypes
    ]
    report_df = (
        rows.coalesce(1).sortWithinPartitions(*order).select(*columns).toDF(*headers)
    )
    with ScratchDirectory(rows.sparkSession) as scratch:
        staging_dir = scratch.new_path()
        report_df.write.csv(staging_dir, emptyValue="", **VERBATIM_CSV_OPTIONS)
        copy_single_part(rows.sparkSession, staging_dir, target)


def read_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the report files in `folder`, numbered from 1 within each file."""
    lines = split_records(strip_byte_order_mark(F.col("value")))
    return (
        spark.read.text(folder, wholetext=True)
        .select(
            "_metadata.file_name", F.posexplode(lines).alias("line_no", "line_text")
        )
        .withColumn("line_no", F.col("line_no") + 1)
    )
