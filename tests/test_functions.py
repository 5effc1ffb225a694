"""Tests for column functions, including number and timestamp parsing."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from strainline.functions.numbers import (
    compare_with_tolerance,
    finite,
    parse_number,
    whole_number,
)
from strainline.functions.statistics import pearson_correlation
from strainline.functions.times import parse_instant, utc_quarter, written_date


def evaluate_column_function(spark, function, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(
        zip(inputs, (row[0] for row in df.select(function(F.col("x"))).collect()))
    )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {" 64 ": 64, "+57": 57, "49.": 49, "-.5": -0.5, "052": 52, "6.2E+1": 62}
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "57,5",
        "1d",
        "0x1p3",
        "６３",
        "6\n",
    ]
    expected = valid | dict.fromkeys([*invalid, None])
    assert evaluate_column_function(spark, parse_number, expected) == expected


def test_whole_number_is_null_for_fractional_or_out_of_range_values(spark):
    expected = {1.0: 1, -0.0: 0, 0.5: None, 1e12: None, None: None}
    assert evaluate_column_function(spark, whole_number, expected, "double") == expected


def test_nan_and_infinities_become_null(spark):
    actual = evaluate_column_function(
        spark, finite, [1e308, math.nan, math.inf, -math.inf], "double"
    )
    assert list(actual.values()) == [1e308, None, None, None]


def test_comparison_tolerates_floating_point_error(spark):
    values = [5 - 1e-6, 5 - 1e-12, 5 + 1e-12, 5 + 1e-6]
    greater_than = evaluate_column_function(
        spark, lambda x: compare_with_tolerance(x, ">", 5), values, "double"
    )
    greater_or_equal = evaluate_column_function(
        spark, lambda x: compare_with_tolerance(x, ">=", 5), values, "double"
    )
    assert list(greater_than.values()) == [False, False, False, True]
    assert list(greater_or_equal.values()) == [False, True, True, True]


def test_timestamp_parsing_preserves_local_date(spark):
    texts = [
        "2024-03-01 00:30:00 +0100",
        "2024-02-29 23:59:59 -0330",
        "1582-10-10 00:00:00 +1800",
    ]
    timestamps = {
        text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S %z") for text in texts
    }
    epoch_seconds = evaluate_column_function(
        spark, lambda text: F.unix_seconds(parse_instant(text)), texts
    )
    epoch_days = evaluate_column_function(
        spark, lambda text: F.unix_date(written_date(text)), texts
    )
    assert epoch_seconds == {text: ts.timestamp() for text, ts in timestamps.items()}
    assert epoch_days == {
        text: (ts.date() - date(1970, 1, 1)).days for text, ts in timestamps.items()
    }


def test_invalid_and_malformed_timestamps_become_null(spark):
    texts = [
        "2023-02-29 08:00:00 +0100",
        "2024-03-01 24:00:00 +0100",
        "2024-03-01 08:00:60 +0100",
        "2024-03-01 08:00:00 +0160",
        "2024-03-01 08:00:00 +2500",
        "2024-03-01 08:00:00 +01:00",
        "2024-03-01T08:00:00 +0100",
        "2024-03-01 08:00:00 +0100\n",
        "2024-03-01 08:00:00",
        None,
    ]
    assert evaluate_column_function(spark, parse_instant, texts) == dict.fromkeys(texts)
    assert evaluate_column_function(spark, written_date, texts) == dict.fromkeys(texts)


def test_quarter_boundary_is_midnight_utc(spark):
    expected = {
        datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC): "2023Q4",
        datetime(2024, 1, 1, tzinfo=UTC): "2024Q1",
    }
    assert (
        evaluate_column_function(spark, utc_quarter, expected, "timestamp") == expected
    )


def test_correlation_skips_nulls_and_is_null_for_constant_column(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, None, 0.1),
        (None, 99.0, 7.0),
        (3.0, 6.0, 0.1),
        (4.0, 8.0, 0.1),
    ]
    df = spark.createDataFrame(rows, "x double, y double, flat double")
    assert df.agg(
        pearson_correlation(df.x, df.y), pearson_correlation(df.x, df.flat)
    ).first() == (1.0, None)
