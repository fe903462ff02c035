"""Tests for the column expressions. Malformed values are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimstar.functions import dates, numbers, parsing, rules
from claimstar.schema import CLAIM_STATUSES, MONEY
from claimstar.sources.tables import create_arrow_dataframe
from tests import support


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over column `x` and return a dict mapping each input to its result."""
    df = create_arrow_dataframe(
        spark, [(value,) for value in inputs], f"x {data_type}"
    ).select("x", expression)
    return dict(support.collect_sorted_rows(df))


def test_parse_integer_requires_ascii_digits_within_long_range(spark):
    valid_cases = {
        "7000000001": 7000000001,
        "+3": 3,
        "-03": -3,
        "9223372036854775807": 2**63 - 1,
    }
    expected = valid_cases | dict.fromkeys(
        ["", "3.0", "1e3", "3\t", "3\n", "٣", "+", "9223372036854775808", None]
    )
    assert evaluate_expression(spark, parsing.parse_integer("x"), expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2024",
        "2024-03",
        "2024-3-5",
        "2024/03/05",
        "2023-02-29",
        "2024-03-05 x",
        "2024-03-05\r",
        "0000-01-01",
        "",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(invalid_dates)
    assert evaluate_expression(spark, parsing.parse_date("x"), expected) == expected


def test_parse_date_supports_additional_formats(spark):
    expected = {
        "03/05/2024": date(2024, 3, 5),
        "2024-03-05": date(2024, 3, 5),
        "13/05/2024": None,
    }
    assert (
        evaluate_expression(spark, parsing.parse_date("x", ["MM/dd/yyyy"]), expected)
        == expected
    )


def test_parse_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004": "0",
        ".5": "0.5",
        "+5.": "5",
        "99999999.994": "99999999.99",
    }
    expected = {text: Decimal(amount) for text, amount in valid_cases.items()}
    expected |= dict.fromkeys(
        ["99999999.995", "1e3", "$5", "1,000.00", "NaN", ".", "", "1.2.3", "5\r"]
    )
    assert (
        evaluate_expression(spark, parsing.parse_decimal("x", MONEY), expected)
        == expected
    )


def test_normalize_to_vocabulary_corrects_only_ascii_case(spark):
    expected = {"Paid": "Paid", "dENIED": "Denied"} | dict.fromkeys(
        ["Paıd", "PAİD", "Paid\t", "Paid\n", "Lost", None]
    )
    assert (
        evaluate_expression(
            spark, parsing.normalize_to_vocabulary("x", CLAIM_STATUSES), expected
        )
        == expected
    )


def test_rule_labels_allow_special_characters_and_null_conditions_do_not_match(spark):
    conditions = {"it's \\ large": "x > 10", "positive": "x > 0"}
    first_matches = {11: "it's \\ large", 1: "positive", None: None}
    assert (
        evaluate_expression(spark, rules.first_match(conditions), first_matches, "int")
        == first_matches
    )
    assert evaluate_expression(
        spark, rules.all_matches(conditions), [11, None], "int"
    ) == {11: list(conditions), None: []}


def test_percent_avoids_double_rounding(spark):
    expected = {
        (23, 4000): Decimal("0.58"),
        (201, 20_000): Decimal("1.01"),
        (49_999_999_999_999, 10**18): Decimal("0.00"),
        (1, 0): None,
        (10, 1): None,
    }
    df = create_arrow_dataframe(spark, expected, "part long, whole long").select(
        "*", numbers.percent("part", "whole")
    )
    assert {
        (part, whole): percentage for part, whole, percentage in df.collect()
    } == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**14), 10**14), st.integers(-(10**9), 10**9).filter(bool)
        ),
        min_size=30,
    )
)
def test_rounded_quotient_matches_exact_arithmetic(spark, cents):
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = create_arrow_dataframe(spark, pairs, "top decimal(38,2), bottom decimal(38,2)")
    for numerator, denominator, quotient in df.select(
        "*", numbers.rounded_quotient("top", "bottom", precision=18)
    ).collect():
        exact = Fraction(numerator) / Fraction(denominator)
        assert quotient * 100 == math.floor(abs(exact) * 100 + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_rate_comparison_is_exact_beyond_double_precision(spark):
    large_count = 10**18
    exceeds = numbers.rate_exceeds("x", f"{3 * large_count}", "1", "3")
    assert evaluate_expression(
        spark, exceeds, [large_count, large_count + 1], "long"
    ) == {large_count: False, large_count + 1: True}


def test_aging_bucket_bounds_are_inclusive(spark):
    expected = {
        -2: "0-14 days",
        14: "0-14 days",
        15: "15-30 days",
        45: "31-45 days",
        46: "46+ days",
        None: "46+ days",
    }
    assert (
        evaluate_expression(
            spark,
            dates.aging_bucket_label(dates.aging_bucket_index(col("x"))),
            expected,
            "int",
        )
        == expected
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2022, 3, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    with support.settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        utc_dates = evaluate_expression(
            spark, dates.utc_date("x"), timestamps, "timestamp"
        )
        shifted_timestamps = evaluate_expression(
            spark, dates.add_days("x", 45), timestamps[:1], "timestamp"
        )
    assert utc_dates == {timestamp: timestamp.date() for timestamp in timestamps}
    assert shifted_timestamps == {timestamps[0]: datetime(2022, 4, 15, 1, tzinfo=UTC)}
