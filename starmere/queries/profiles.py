"""Exact and approximate dataset profiling, and sampling for test runs."""

from pyspark.sql import DataFrame, SparkSession

from starmere.operators import profile, sampling, sketches
from starmere.plans.profiling import profile_dataset
from starmere.queries import sql_parts as sql
from starmere.queries.sandbox import create_empty_lake, restore_landing_folder
from starmere.schema import REVIEWS
from starmere.sources.snapshot import Snapshot

OTHER_TABLES = ("customer", "supplier", "orders", "lineitem", "events")

_IS_PII_COLUMN = "regexp_matches(lower(column_name), 'user|name|email|address|phone')"

# Profile metrics. Requires the CTEs `described` (column_name, data_type, null_count) and `records` (id, score, epoch).
_METRICS_SQL = f"""
    SELECT * FROM (
        SELECT 'row_count' AS metric, '' AS item, count(*)::VARCHAR AS metric_value FROM records
        UNION ALL SELECT 'column_count', '', count(*)::VARCHAR FROM described
        UNION ALL SELECT 'duplicate_id_count', '', (count(*) - count(DISTINCT [id]))::VARCHAR FROM records
        UNION ALL SELECT 'type', column_name, data_type FROM described
        UNION ALL SELECT 'null_count', column_name, null_count::VARCHAR FROM described
        UNION ALL SELECT 'pii_candidate', column_name, 'true' FROM described WHERE {_IS_PII_COLUMN}
        UNION ALL SELECT 'score_count', score::VARCHAR, count(*)::VARCHAR FROM records GROUP BY score
        UNION ALL SELECT unnest(['min_epoch', 'max_epoch']), '', unnest([min(epoch), max(epoch)])::VARCHAR
            FROM records
        UNION ALL SELECT unnest(['min_date', 'max_date']), '',
            strftime(make_timestamp(unnest([min(epoch), max(epoch)])::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S')
            FROM records)
    WHERE item IS NOT NULL AND metric_value IS NOT NULL"""


def profile_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landing CSV files that have the expected header."""
    landing_dir = restore_landing_folder(Snapshot(spark, data_dir))
    return profile_dataset(
        spark,
        landing_dir,
        "csv",
        create_empty_lake(spark).report("profile"),
        csv_header=REVIEWS.header,
    )


PROFILE_CSV_DATASET_SQL = f"""
    WITH {sql.CSV_CTES},
    records AS (
        SELECT cells, nullif(cells[1], '') AS id, {sql.parse_integer("trim(cells[7], ' ')", "int")} AS score,
            {sql.parse_integer("trim(cells[8], ' ')", "bigint")} AS epoch
        FROM csv_records WHERE header = {sql.EXPECTED_HEADER}),
    described AS (
        SELECT column_name, {sql.infer_narrowest_type("cell")} AS data_type, count(cells) - count(cell) AS null_count
        FROM (SELECT cells, unnest({sql.EXPECTED_HEADER}) AS column_name,
                  trim(nullif(unnest(cells[:10]), ''), ' ') AS cell
              FROM (SELECT cells FROM records UNION ALL SELECT NULL))
        GROUP BY column_name)
    {_METRICS_SQL}"""


def profile_json_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON Lines export, inferring its schema from a full scan."""
    lake = create_empty_lake(spark)
    Snapshot(spark, data_dir).json_lines.select("json_line").write.text(lake.raw)
    return profile_dataset(spark, lake.raw, "json", lake.report("profile"))


PROFILE_JSON_DATASET_SQL = rf"""
    WITH lines AS (
        SELECT try_cast(json_line AS JSON) AS doc, coalesce(json_type(doc) = 'OBJECT', false) AS is_object
        FROM review_json WHERE regexp_matches(json_line, '\S')),
    records AS (
        SELECT doc, nullif((doc -> 'Id')::VARCHAR, 'null') AS id,
            {sql.parse_integer("(doc ->> 'Score')", "hugeint")} AS score,
            {sql.parse_integer("(doc ->> 'Time')", "bigint")} AS epoch
        FROM lines WHERE is_object),
    described AS (
        SELECT column_name,
            CASE WHEN bool_and(regexp_full_match(text, '-?\d+')) THEN 'bigint'
                WHEN bool_and(regexp_matches(text, '^-?\d')) THEN 'double'
                WHEN bool_and(text IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(text[1] = '{{') THEN 'struct'
                WHEN bool_and(text[1] = '[') THEN 'array' ELSE 'string' END AS data_type,
            (SELECT count(*) FROM records) - count(text) AS null_count
        FROM (SELECT column_name, nullif((doc -> ('$."' || column_name || '"'))::VARCHAR, 'null') AS text
              FROM (SELECT doc, unnest(json_keys(doc)) AS column_name FROM records))
        GROUP BY column_name)
    {_METRICS_SQL}
    UNION ALL SELECT 'corrupt_count', '', count(*)::VARCHAR FROM lines WHERE NOT is_object"""


def profile_parquet_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw Parquet export."""
    path = Snapshot(spark, data_dir).path("reviews_raw")
    return profile_dataset(
        spark, path, "parquet", create_empty_lake(spark).report("profile")
    )


_RAW_DESCRIBED = " UNION ALL ".join(
    f"SELECT '{field.name}' AS column_name, '{field.data_type.simpleString()}' AS data_type,"
    f" count(*) - count({field.name}) AS null_count FROM reviews_raw"
    for field in REVIEWS.fields
)
PROFILE_PARQUET_DATASET_SQL = f"""
    WITH records AS (SELECT id, score, review_time AS epoch FROM reviews_raw), described AS ({_RAW_DESCRIBED})
    {_METRICS_SQL}"""


def profile_other_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single column catalogue for the snapshot's non-review tables."""
    snapshot = Snapshot(spark, data_dir)
    return profile.build_column_catalogue(
        {name: snapshot.table(name) for name in OTHER_TABLES}
    )


PROFILE_OTHER_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
        (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count,
        if(ordinal_position = 1, (SELECT count(*) - count(DISTINCT [#1]) FROM {table}), NULL)
            AS duplicate_key_count,
        {_IS_PII_COLUMN} AS pii_candidate
    FROM information_schema.columns
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
        USING (column_name)
    WHERE table_name = '{table}'""" for table in OTHER_TABLES)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the raw export."""
    return sketches.column_cardinality(Snapshot(spark, data_dir).raw)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: product and user IDs that account for at least 0.5% of reviews."""
    return sketches.heavy_keys(
        Snapshot(spark, data_dir).processed, ["product_id", "user_id"]
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample stratified by year and score, with every stratum represented."""
    return sampling.stratified_sample(
        Snapshot(spark, data_dir).processed, ["review_year", "score"], "id", 100
    )


STRATIFIED_REVIEW_SAMPLE_SQL = """
    SELECT *, count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS sample_weight
    FROM reviews_processed WINDOW stratum AS (PARTITION BY review_year, score)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(id::VARCHAR)) <= ceil(count(*) OVER stratum / 100)"""
