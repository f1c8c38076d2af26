"""Helpers for building small test tables and files. All accounts, names, texts and salts are synthetic."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmere.schema import FEED_SCHEMA, PROCESSED_SCHEMA, REVIEWS

SALT = "made-up-salt"
HEADER = ",".join(REVIEWS.header)
ARRIVAL_TIME = datetime(2024, 6, 2)


def epoch(year: int, month: int = 6, day: int = 1) -> int:
    return int(datetime(year, month, day, tzinfo=UTC).timestamp())


def hash_account(account: str | None, salt: str = SALT) -> str | None:
    return (
        None
        if account is None
        else hashlib.sha256((account + salt).encode()).hexdigest()
    )


def make_review(review_id: int | None, **changes: object) -> dict:
    """Build a raw review with default values, overridden by `changes`."""
    values = [review_id, "tea", "ann", "Ann", 1, 2, 5, epoch(2024), "Good", "Good tea"]
    return dict(zip(REVIEWS.columns, values, strict=True)) | changes


def make_delivery(feed_id: int, review_id: int | None, **changes: object) -> dict:
    return {
        "feed_id": feed_id,
        "batch_id": 1,
        "arrived_at": ARRIVAL_TIME,
    } | make_review(review_id, **changes)


def to_processed_review(raw: dict, salt: str = SALT) -> dict:
    """Compute the expected processed-zone record for a raw review without using Spark."""
    review_time = raw["review_time"]
    score = raw["score"]
    helpful_votes = raw["helpfulness_numerator"]
    total_votes = raw["helpfulness_denominator"]
    review_date = (
        None if review_time is None else datetime.fromtimestamp(review_time, UTC).date()
    )
    processed = raw | {
        "user_id": hash_account(raw["user_id"], salt),
        "profile_name": "REDACTED",
        "review_date": review_date,
        "review_month": review_date and review_date.month,
        "helpfulness_ratio": (
            helpful_votes / total_votes
            if total_votes and helpful_votes is not None
            else None
        ),
        "sentiment_band": (
            "Positive" if score >= 4 else "Neutral" if score == 3 else "Negative"
        ),
        "review_year": review_date and review_date.year,
    }
    return {name: processed[name] for name in PROCESSED_SCHEMA.names}


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, *reviews: dict) -> DataFrame:
    return table(spark, reviews, REVIEWS.schema)


def make_feed_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return table(spark, deliveries, FEED_SCHEMA)


def make_processed_df(spark: SparkSession, *reviews: dict) -> DataFrame:
    return table(spark, map(to_processed_review, reviews), PROCESSED_SCHEMA)


def format_csv_line(cells: Iterable[object], *, quote_all: bool = False) -> str:
    fields = ["" if cell is None else str(cell) for cell in cells]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\r\n')
            else field
        )
        for field in fields
    )


def format_csv_file(*reviews: dict) -> str:
    return "\n".join([HEADER, *(format_csv_line(row.values()) for row in reviews), ""])


def write_files(output_dir: Path, contents_by_path: Mapping[str, str]) -> str:
    for path, text in contents_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(text.encode())
    return str(output_dir)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))
