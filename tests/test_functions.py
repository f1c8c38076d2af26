"""Edge-case tests for column expressions."""

from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmere.functions import dates, numbers
from starmere.functions.reviews import helpfulness_ratio, sentiment_band
from tests.rows import table


def assert_maps(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    expected: dict,
) -> None:
    input_df = table(spark, [(value,) for value in expected], f"value {data_type}")
    assert [
        result for (result,) in input_df.select(function(F.col("value"))).collect()
    ] == list(expected.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_plain_integers_in_range(spark, set_setting, ansi):
    set_setting("spark.sql.ansi.enabled", ansi)
    expected = {"+4": 4, "05": 5, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["4.7", " 5", "5\n", "five", "", "-", "1e3", "2147483648", "٥", None]
    )
    assert_maps(
        spark,
        lambda text: numbers.parse_strict_integer(text, "int"),
        "string",
        expected,
    )


def test_infers_narrowest_cell_type(spark):
    expected = {
        "-2147483648": "int",
        "2147483648": "bigint",
        "9" * 19: "double",
        "4.5e-3": "double",
    }
    expected |= dict.fromkeys([" 5", "NaN", "1d", None], "string")
    assert_maps(
        spark,
        lambda text: numbers.cell_type_name(numbers.cell_type_index(text)),
        "string",
        expected,
    )


def test_rounds_half_away_from_zero(spark):
    expected = {1.005: 1.01, -1.005: -1.01, 4.13 - 4.125: 0.01, 2.3449: 2.34}
    assert_maps(
        spark, lambda value: numbers.round_half_away(value, 2), "double", expected
    )


def test_formats_numbers_without_exponent_or_trailing_zeros(spark):
    assert_maps(
        spark,
        numbers.format_plain_decimal,
        "double",
        {5.0: "5", 100.0: "100", 0.0: "0", 5e-4: "0.0005", None: None},
    )


def test_dates_use_utc_regardless_of_session_time_zone(spark, set_setting):
    set_setting("spark.sql.session.timeZone", "America/New_York")
    assert_maps(
        spark,
        dates.utc_date,
        "int",
        {-1: date(1969, 12, 31), 1230768000: date(2009, 1, 1), None: None},
    )
    assert_maps(spark, dates.iso_utc, "bigint", {1710037800: "2024-03-10T02:30:00"})
    assert_maps(
        spark,
        dates.epoch_seconds,
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30, 0, 999): 1710037800},
    )


def test_formats_epoch_seconds_beyond_timestamp_range(spark):
    expected = {
        -1: "1969-12-31T23:59:59",
        2**63 - 1: "292277026596-12-04T15:30:07",
        None: None,
    }
    assert_maps(spark, dates.iso_utc, "bigint", expected)


def test_sentiment_band_handles_out_of_range_and_null_scores(spark):
    expected = {
        44: "Positive",
        4: "Positive",
        3: "Neutral",
        2: "Negative",
        0: "Negative",
        None: "Negative",
    }
    assert_maps(spark, sentiment_band, "int", expected)


def test_helpfulness_ratio_is_unclamped_and_null_without_votes(spark):
    assert_maps(
        spark,
        lambda votes: helpfulness_ratio(F.lit(3), votes),
        "int",
        {2: 1.5, -3: -1.0, 0: None, None: None},
    )
