"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from salescurve.functions import dates
from salescurve.functions.polynomials import evaluate_polynomial
from tests.awkward import INVALID_DATES
from tests.support import make_df, settings, to_sorted_tuples


def parse_texts(spark, parser, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(to_sorted_tuples(df.select("text", parser(col("text")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_year_first_dates(spark, ansi):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2024-3-7": date(2024, 3, 7),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    expected = valid_dates | dict.fromkeys(
        [*INVALID_DATES, "2024", "2024-03", "+2024-03-01"]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_texts(spark, dates.year_first_date, expected) == expected


def test_parses_day_first_dates(spark):
    valid_dates = {"1/3/2025": date(2025, 3, 1), "29/02/2024": date(2024, 2, 29)}
    invalid_dates = [
        "29/02/2025",
        "1/13/2025",
        "1/3/25",
        "1/3/0000",
        "1/3/2025\n",
        "2025-03-01",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert parse_texts(spark, dates.day_first_date, expected) == expected


def test_campaign_day_key_concatenates_digits(spark):
    expected = {7: 456477, 107: 45647107, -1: None, 10**14: None, None: None}
    df = make_df(spark, [(campaign_id,) for campaign_id in expected], "id long")
    key = dates.campaign_day_key(lit(date(2024, 12, 21)), col("id"))
    assert dict(to_sorted_tuples(df.select("id", key))) == expected


def test_hour_start_does_not_shift_in_dst_gap(spark):
    df = make_df(
        spark, [(datetime(2024, 3, 10, 2, 59, 59, 999999),)], "moment timestamp_ntz"
    )
    assert to_sorted_tuples(df.select(dates.hour_start(col("moment")))) == [
        (datetime(2024, 3, 10, 2),)
    ]


def test_evaluates_polynomial_inside_and_outside_domain(spark):
    rows = [
        (1, 0.0, 1.0, [0.3]),
        (2, -1.0, 1.0, [0.5, 0.0, 0.5]),
        (3, 0.0, 0.5, [1.0, 1.0]),
    ]
    models_df = make_df(
        spark, rows, "key long, x_low double, x_high double, coefficients array<double>"
    )
    values = to_sorted_tuples(
        models_df.select("key", evaluate_polynomial(lit([0.0, 0.5, 3.0])))
    )
    assert values == [
        (1, [0.3, 0.3, 0.3]),
        (2, [0.0, 0.25, 9.0]),
        (3, [0.0, 2.0, 12.0]),
    ]
