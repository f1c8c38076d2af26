"""Synthetic texts and helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, get_sql_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "x",
    "Ünïcödé ÄÖ 😀 中文 text",
    "a\x00b \x1c c",
    "same " * 40,
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """row document hash line runs leaks scores scan host rule count kept member digest stream size rank
    slice start block position section tokens end is_new value first set a.b""".split()


def generate_text(seed: object, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus a map column."""
    extra_cols = [F.lit("mine").alias(name) for name in _INTERNAL_COLUMN_NAMES]
    return df.select(
        "*", *extra_cols, F.create_map(F.lit("key"), F.lit(0.5)).alias("tags")
    )


def assert_matches_sql_on_selected_columns(
    result: DataFrame, query: str, data_dir: str
) -> None:
    """Assert that `result` matches the DuckDB query, comparing only the columns the query selects."""
    assert_matches_sql(
        result.select(*(name for name, _ in get_sql_columns(query, data_dir))),
        query,
        data_dir,
    )
