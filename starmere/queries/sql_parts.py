"""DuckDB SQL fragments shared across queries."""

from starmere.schema import REVIEWS
from starmere.sources.snapshot import SAMPLE_SALT

RAW_COLUMNS = ", ".join(REVIEWS.columns)
EXPECTED_HEADER = str(REVIEWS.header)
IS_VALID = "(id IS NOT NULL AND score IS NOT NULL)"
HELPFULNESS_RATIO = "(helpfulness_numerator / nullif(helpfulness_denominator, 0))"
SENTIMENT_BAND = "(CASE WHEN score >= 4 THEN 'Positive' WHEN score = 3 THEN 'Neutral' ELSE 'Negative' END)"
LATEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST" for column in ["review_time", *REVIEWS.columns]
)

# CTEs that parse each landing file into records and cells. Record 1 is the header.
CSV_CTES = r"""
    csv_lines AS (
        SELECT file_path, generate_subscripts(lines, 1) AS record_no, unnest(lines) AS line
        FROM (SELECT file_path, regexp_extract_all(
                  regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
              FROM landing_files)),
    csv_cells AS (
        SELECT file_path, record_no, [
            CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
        FROM csv_lines),
    csv_files AS (
        SELECT file_path, modified_at, coalesce(cells, []) AS header
        FROM landing_files LEFT JOIN (FROM csv_cells WHERE record_no = 1) USING (file_path)),
    csv_records AS (
        SELECT file_path, modified_at, header, cells
        FROM csv_files JOIN csv_cells USING (file_path) WHERE record_no > 1)"""

MAPPABLE_HEADER = f"(list_sort([name FOR name IN header IF name IN {EXPECTED_HEADER}]) = list_sort({EXPECTED_HEADER}))"


def parse_integer(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def infer_narrowest_type(expr: str) -> str:
    """Build an aggregate expression that infers the narrowest type for the non-null values of `expr`."""
    not_null_filter = f"FILTER ({expr} IS NOT NULL)"
    return rf"""CASE
        WHEN bool_and({parse_integer(expr, "int")} IS NOT NULL) {not_null_filter} THEN 'int'
        WHEN bool_and({parse_integer(expr, "bigint")} IS NOT NULL) {not_null_filter} THEN 'bigint'
        WHEN bool_and(regexp_full_match({expr}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END"""


def select_cells_by_name(*, typed: bool) -> str:
    """Build a select list that extracts the ten raw columns from `csv_records` by header name."""
    columns = []
    for field in REVIEWS.fields:
        cell_expr = f"nullif(cells[list_position(header, '{field.delivered_as}')], '')"
        value_expr = (
            parse_integer(cell_expr, field.data_type.simpleString())
            if typed and not field.is_text
            else cell_expr
        )
        columns.append(f"{value_expr} AS {field.name}")
    return ", ".join(columns)


def round_half_up(expr: str, decimals: int) -> str:
    """Build a rounding expression that casts to decimal first so that ties round away from zero."""
    return f"round(({expr})::DECIMAL(38, 12), {decimals})::DOUBLE"


def salted_hash(column: str, salt: str = SAMPLE_SALT) -> str:
    return f"sha256({column} || '{salt}')"


def deduplicate_valid_rows(source: str, order_by: str) -> str:
    return f"(FROM {source} WHERE {IS_VALID} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"


def derive_features(source: str) -> str:
    return f"""(
        SELECT * EXCLUDE (review_time),
            make_timestamp(review_time::BIGINT * 1000000)::DATE AS review_date,
            month(review_date)::INT AS review_month,
            {HELPFULNESS_RATIO} AS helpfulness_ratio,
            {SENTIMENT_BAND} AS sentiment_band,
            year(review_date)::INT AS review_year
        FROM {source})"""


def pseudonymise(source: str) -> str:
    return f"(SELECT * REPLACE ({salted_hash('user_id')} AS user_id, 'REDACTED' AS profile_name) FROM {source})"


def transform_raw_reviews(source: str) -> str:
    return derive_features(pseudonymise(source))


def yearly_trends(source: str) -> str:
    return f"""
        SELECT review_year, count(*) AS total_reviews, {round_half_up("avg(score)", 2)} AS avg_score,
            count(user_id) AS unique_reviewers
        FROM {source} GROUP BY review_year"""


def helpfulness_by_band(source: str) -> str:
    return f"""
        SELECT sentiment_band, score, count(*) AS total_reviews,
            {round_half_up("avg(helpfulness_ratio)", 4)} AS avg_helpfulness_ratio
        FROM {source} WHERE helpfulness_ratio IS NOT NULL GROUP BY sentiment_band, score"""


def reviewer_cohort(source: str) -> str:
    return f"""
        SELECT *, {round_half_up(f"avg_score - (SELECT avg(score) FROM {source})", 2)} AS vs_overall_avg
        FROM (SELECT user_id, count(*) AS review_count, {round_half_up("avg(score)", 2)} AS avg_score
              FROM {source} GROUP BY user_id HAVING count(*) >= 10)"""


def upsert_feed(feed: str) -> str:
    """Build a subquery of the stored reviews, upserted with the latest valid row per ID from `feed`."""
    latest_sql = (
        f"(SELECT {RAW_COLUMNS} FROM {deduplicate_valid_rows(feed, 'feed_id DESC')})"
    )
    return f"(FROM reviews_processed ANTI JOIN {latest_sql} USING (id) UNION ALL FROM {transform_raw_reviews(latest_sql)})"


# The first valid feed record of each review not yet stored, with the processed and feed metadata columns.
NEW_REVIEWS = transform_raw_reviews(
    f"(FROM {deduplicate_valid_rows('review_feed', 'feed_id')} ANTI JOIN reviews_processed USING (id))"
)
