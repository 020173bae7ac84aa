from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, map_from_entries

from feedbackmart.functions.dates import calendar_fields, parse_date, window_start
from feedbackmart.functions.measures import age_group, sentiment_score
from feedbackmart.functions.rules import is_invalid, violations
from feedbackmart.functions.values import clip, fingerprint, valid_email, valid_phone
from feedbackmart.quality.repairs import clip_outliers, fill_defaults
from feedbackmart.schema import AGE_RANGE, FEED
from tests.support import frame, line, values


def assert_maps(spark, expression, dtype, cases):
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {dtype}")
    assert dict(input_df.select("x", expression).collect()) == cases


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2024-02-30",
        "0000-01-01",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    assert_maps(spark, parse_date("x"), "string", {**valid, **dict.fromkeys(invalid)})


def test_calendar_fields_use_iso_week_and_calendar_year(spark):
    cases = {
        date(2024, 12, 30): [2024, 12, 30, 1, 4],
        date(2021, 1, 3): [2021, 1, 3, 53, 1],
    }
    assert_maps(spark, array(*calendar_fields("x").values()), "date", cases)


@pytest.mark.parametrize(
    "as_of, first_day",
    [
        (datetime(2024, 6, 30, 12), date(2023, 7, 1)),
        (datetime(2024, 6, 30), date(2023, 6, 30)),
        (datetime(2024, 2, 29), date(2023, 2, 28)),
        (datetime(2024, 12, 31, 0, 0, 1), date(2024, 1, 1)),
    ],
)
def test_window_includes_boundary_day_only_at_midnight(as_of, first_day):
    assert window_start(as_of, months=12) == first_day


def test_clip_preserves_nulls(spark):
    cases = {-1: 18, 17: 18, 18: 18, 80: 80, 81: 80, None: None}
    assert_maps(spark, clip("x", AGE_RANGE), "int", cases)


def test_email_requires_ascii_at_sign(spark):
    cases = {"a@b": "a@b", "a＠b": None, "": None, None: None}
    assert_maps(spark, valid_email("x"), "string", cases)


def test_phone_must_be_numeric_with_at_least_ten_digits(spark):
    # Synthetic phone numbers.
    invalid = ["055500011", "555-000-1111", "0555000111\n", " 0555000111", None]
    cases = {"0555000111": "0555000111", **dict.fromkeys(invalid)}
    assert_maps(spark, valid_phone("x"), "string", cases)


def test_minors_and_null_ages_default_to_oldest_age_group(spark):
    cases = {
        17: "60+",
        18: "18-25",
        25: "18-25",
        26: "26-35",
        60: "46-60",
        61: "60+",
        None: "60+",
    }
    assert_maps(spark, age_group("x"), "int", cases)


def test_sentiment_score_is_null_for_unknown_labels(spark):
    cases = {"positive": 1, "neutral": 0, "negative": -1, "Positive": None, None: None}
    assert_maps(spark, sentiment_score("x"), "string", cases)


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("abc", ""),
        ("abc", "null"),
    ]
    df = spark.createDataFrame(pairs * 2, "a string, b string")
    assert df.select(fingerprint("a", "b")).distinct().count() == len(pairs)


def test_rules_report_all_invalid_columns_and_accept_boundary_values(spark):
    records = [
        line(
            1,
            rating=None,
            order_date="",
            gender="😀" * 10,
            total_amount=Decimal("-99999999.99"),
        ),
        line(
            2,
            rating=6,
            order_date="soon",
            gender="x" * 11,
            total_amount=Decimal("100000000"),
        ),
    ]
    result_df = frame(spark, FEED, records).select(
        is_invalid(), map_from_entries(violations())
    )
    errors = {
        "rating": "range",
        "total_amount": "range",
        "order_date": "date",
        "gender": "length",
    }
    assert result_df.collect() == [(False, {}), (True, errors)]


def test_repairs_are_idempotent(spark):
    df = frame(
        spark, FEED, [line(1, rating=9, age=None, phone_number="", total_amount=None)]
    )
    filled = fill_defaults(df)
    assert values(filled, "age", "phone_number", "gender", "total_amount") == [
        (0, "0", "", None)
    ]
    assert values(fill_defaults(filled)) == values(filled)
    clipped_twice = clip_outliers(clip_outliers(df))
    assert values(clipped_twice, "rating", "age", "rating_clipped") == [
        (5, None, False)
    ]
