"""Column expressions for parsing the CSV dialect of delivered files.

Cells are comma-delimited and records end with LF or CRLF. A double-quoted cell may contain commas, line breaks
and doubled quotes. Backslash is not an escape character, nothing is trimmed, and empty lines are ignored.

Spark's CSV reader is unsuitable for a landing zone: it applies one header to all files, does not report
per-record cell counts, rewrites line breaks inside quotes, and reads a multi-line file in a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# These patterns never backtrack, so they run in linear time with constant stack depth regardless of cell size.
_QUOTED_PATTERN = r'"(?>[^"]*)(?:""(?>[^"]*))*+"'
_UNQUOTED_PATTERN = r"(?>[^,\r\n]*)(?:\r(?!\n|\z)(?>[^,\r\n]*))*+"
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CELL_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+(?>[^,]*)),"
_CLOSED_CELL_PATTERN = rf'(?>{_QUOTED_PATTERN}|(?!"))(?>[^,]*)'
_CLOSED_LINE_PATTERN = rf"\A{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+\z"


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split text into records without line terminators. The text must start at a record boundary."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def parse_header_names(text: Column) -> Column:
    """Return the cells of the first record ('' for an empty cell), or an empty array if there are no records."""
    header = F.nullif(F.regexp_extract(text, _RECORD_PATTERN, 0), F.lit(""))
    return F.coalesce(
        F.transform(_extract_raw_cells(header), _unquote),
        F.array().cast("array<string>"),
    )


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values. Empty cells, quoted or not, become null."""
    return F.transform(
        _extract_raw_cells(record),
        lambda cell: F.when(~cell.isin("", '""'), _unquote(cell)),
    )


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Return true if a quoted cell is still open at the end of a physical line."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(line.contains('"'), ~text.rlike(_CLOSED_LINE_PATTERN)).otherwise(
        starts_inside
    )


def _extract_raw_cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN), 1
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"') & cell.endswith('"') & (cell != '"'), unquoted
    ).otherwise(cell)
