"""Queries that read, validate and ingest landing files."""

from pyspark.sql import DataFrame, SparkSession

from starmere.analytics import deliveries
from starmere.plans import landing, processing, tracing
from starmere.queries import sql_parts as sql
from starmere.queries.sandbox import create_empty_lake, restore_landing_folder
from starmere.schema import REVIEWS, Field
from starmere.sources.csv_passages import chunk_archive
from starmere.sources.json_lines import parse_typed_objects
from starmere.sources.landing import build_manifest
from starmere.sources.snapshot import Snapshot
from starmere.storage.scratch import ScratchDirectory

_NUMERIC_FIELDS = [field for field in REVIEWS.fields if not field.is_text]


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of the landing folder, with its folder, size and arrival time."""
    snapshot = Snapshot(spark, data_dir)
    return build_manifest(
        spark, restore_landing_folder(snapshot), arrival_log=snapshot.landing_archive
    )


LANDING_MANIFEST_SQL = """
    SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS folder,
        split_part(file_path, '/', -1) AS file_name, strlen(file_text) AS size_bytes, modified_at
    FROM landing_files"""


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the landing files into the raw zone, mapping columns by name, and return the zone's contents."""
    lake = create_empty_lake(spark)
    landing.land_files(lake, restore_landing_folder(Snapshot(spark, data_dir)))
    return landing.read_raw_zone(lake)


LAND_RAW_FILES_SQL = f"""
    WITH {sql.CSV_CTES}
    SELECT {sql.select_cells_by_name(typed=False)}
    FROM csv_records WHERE {sql.MAPPABLE_HEADER} AND len(cells) = len(header)"""


def read_csv_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files that have the expected header, enforcing the schema and flagging corrupt records."""
    landing_folder = restore_landing_folder(Snapshot(spark, data_dir))
    return processing.load_csv_files(
        create_empty_lake(spark), landing_folder, ScratchDirectory(spark)
    )


_HAS_CAST_FAILURE = " OR ".join(
    f"(coalesce(cells[{REVIEWS.fields.index(field) + 1}], '') <> '' AND {field.name} IS NULL)"
    for field in _NUMERIC_FIELDS
)
READ_CSV_ENFORCED_SQL = f"""
    WITH {sql.CSV_CTES}
    SELECT file_path, {sql.select_cells_by_name(typed=True)}, len(cells) <> 10 OR {_HAS_CAST_FAILURE} AS is_corrupt
    FROM csv_records WHERE header = {sql.EXPECTED_HEADER}"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected header."""
    return deliveries.build_header_report(_read_archive_chunks(spark, data_dir))


CSV_HEADER_CHECK_SQL = f"""
    WITH {sql.CSV_CTES}
    SELECT file_path,
        CASE WHEN len(header) = 0 THEN 'empty' WHEN header = expected THEN 'ok'
            WHEN list_sort(header) = list_sort(expected) THEN 'reordered' ELSE 'mismatch' END AS verdict,
        len(header)::INT AS column_count,
        coalesce(array_to_string([n FOR n IN expected IF n NOT IN header], ','), '') AS missing_columns,
        coalesce(array_to_string([n FOR n IN header IF n NOT IN expected], ','), '') AS extra_columns
    FROM (SELECT *, {sql.EXPECTED_HEADER} AS expected FROM csv_files)"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to detect schema drift."""
    return deliveries.infer_column_types(_read_archive_chunks(spark, data_dir))


INFER_CSV_SCHEMA_SQL = f"""
    WITH {sql.CSV_CTES},
    names AS (
        SELECT file_path, generate_subscripts(header, 1)::INT AS column_position, unnest(header) AS column_name
        FROM csv_files)
    SELECT file_path, column_position, column_name, {sql.infer_narrowest_type("cell")} AS inferred_type,
        count(cell) AS filled_cells
    FROM (SELECT names.*, nullif(cells[column_position], '') AS cell
          FROM names LEFT JOIN csv_records USING (file_path))
    GROUP BY file_path, column_position, column_name"""


def csv_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CSV values that fail to cast and silently become null on load."""
    return deliveries.find_cast_failures(_read_archive_chunks(spark, data_dir))


CSV_CAST_FAILURES_SQL = f"""
    WITH {sql.CSV_CTES}
    SELECT column_name, cell_text,
        if(regexp_full_match(cell_text, '[+-]?[0-9]+'), 'out_of_range', 'not_integer') AS reason,
        count(*) AS occurrences, count(DISTINCT file_path) AS file_count
    FROM (SELECT file_path, unnest(header) AS column_name, unnest(cells) AS cell_text
          FROM csv_records WHERE header = {sql.EXPECTED_HEADER})
    WHERE cell_text <> '' AND column_name IN {[field.delivered_as for field in _NUMERIC_FIELDS]}
        AND if(column_name = 'Id', {sql.parse_integer("cell_text", "bigint")},
               {sql.parse_integer("cell_text", "int")}) IS NULL
    GROUP BY column_name, cell_text"""


def landing_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record count with the number of records the landing step copies."""
    return deliveries.count_records_per_file(_read_archive_chunks(spark, data_dir))


LANDING_ROW_COUNT_CHECK_SQL = f"""
    WITH {sql.CSV_CTES}
    SELECT file_path, refused, count(cells) AS record_count,
        count(*) FILTER (len(cells) < width) AS short_records,
        count(*) FILTER (len(cells) > width) AS long_records,
        count(*) FILTER (len(cells) = width AND NOT refused) AS copied_records
    FROM (SELECT file_path, len(header) AS width, NOT {sql.MAPPABLE_HEADER} AS refused FROM csv_files)
        LEFT JOIN csv_records USING (file_path)
    GROUP BY file_path, refused"""


def trace_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the load outcome of every source record, linking each duplicate to the record published instead."""
    return tracing.trace_records(
        create_empty_lake(spark), restore_landing_folder(Snapshot(spark, data_dir))
    )


TRACE_DELIVERED_RECORDS_SQL = f"""
    WITH {sql.CSV_CTES},
    typed AS (
        SELECT file_path, record_no - 1 AS record_no, {sql.select_cells_by_name(typed=True)},
            CASE WHEN NOT {sql.MAPPABLE_HEADER} THEN 'refused_file' WHEN len(cells) <> len(header) THEN 'skipped'
                WHEN NOT {sql.IS_VALID} THEN 'quarantined' END AS fate
        FROM csv_files JOIN csv_cells USING (file_path) WHERE csv_cells.record_no > 1)
    SELECT file_path, record_no, if(row_number() OVER best = 1, 'published', 'duplicate') AS fate, id,
        first(file_path) OVER best AS kept_file_path, first(record_no) OVER best AS kept_record_no
    FROM typed WHERE typed.fate IS NULL
    WINDOW best AS (PARTITION BY id ORDER BY {sql.LATEST_FIRST}, file_path, record_no)
    UNION ALL SELECT file_path, record_no, fate, if(fate = 'quarantined', id, NULL), NULL, NULL
    FROM typed WHERE fate IS NOT NULL"""


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files whose content is identical to that of an earlier file."""
    return deliveries.find_duplicate_files(Snapshot(spark, data_dir).landing_archive)


RESENT_LANDING_FILES_SQL = """
    SELECT file_path, modified_at, strlen(file_text) AS size_bytes,
        first_value(file_path) OVER (PARTITION BY file_text ORDER BY modified_at, file_path) AS first_path
    FROM landing_files WHERE file_text <> '' QUALIFY file_path <> first_path"""


def read_json_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse reviews from the JSON Lines export, flagging malformed lines and values as corrupt."""
    return parse_typed_objects(Snapshot(spark, data_dir).json_lines)


def _json_column_sql(field: Field) -> str:
    text_expr = f"(doc ->> '{field.delivered_as}')"
    if field.is_text:
        return f"{text_expr} AS {field.name}"
    is_integer = f"json_type(doc, '{field.delivered_as}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({text_expr} AS {field.data_type.simpleString()}), NULL) AS {field.name}"


READ_JSON_REVIEWS_SQL = rf"""
    SELECT line_id, {", ".join(map(_json_column_sql, REVIEWS.fields))},
        coalesce(json_type(doc), '') <> 'OBJECT'
        OR {" OR ".join(f"((doc ->> '{f.delivered_as}') IS NOT NULL AND {f.name} IS NULL)" for f in _NUMERIC_FIELDS)}
        AS is_corrupt
    FROM (SELECT line_id, try_cast(json_line AS JSON) AS doc FROM review_json
          WHERE regexp_matches(json_line, '\S'))"""


def _read_archive_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_archive(Snapshot(spark, data_dir).landing_archive)
