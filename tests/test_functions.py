"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from tests.support import ts, make_df, collect_tuples
from tillhouse import schemas
from tillhouse.functions import calendar, money, text

REVENUES = st.decimals(
    "-999999999999999999.99", "999999999999999999.99", places=2
) | st.decimals(-2, 2, places=2)


def assert_maps(spark, function, input_type, expected: dict):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(collect_tuples(input_df.withColumn("result", function(col("value")))))
        == expected
    )


def round_half_up(value: Fraction, places: int) -> Fraction:
    return (1 if value > 0 else -1) * Fraction(
        floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )


def test_parse_price_strips_dollar_signs_and_rounds_half_away_from_zero(spark):
    prices = {
        "$4.20": "4.20",
        "4.2$": "4.20",
        " $ 4 ": "4",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.5",
    }
    prices |= {
        "7.": "7",
        "99999999.994": "99999999.99",
        "0" * 60 + "1": "1",
        "0.004" + "9" * 60: "0",
    }
    assert_maps(
        spark,
        money.parse_price,
        "string",
        {price: Decimal(amount) for price, amount in prices.items()},
    )


def test_parse_price_returns_null_for_malformed_or_out_of_range_input(spark):
    invalid = [
        None,
        "",
        "$",
        ".",
        "1,299.00",
        "1e3",
        "1.2.3",
        "4 2",
        "\t4",
        "4\n",
        "٤",
        "99999999.995",
        "9" * 60,
    ]
    assert_maps(spark, money.parse_price, "string", dict.fromkeys(invalid))


def test_parse_integer_requires_ascii_digits_within_type_range(spark):
    valid = {
        "0": 0,
        "+7": 7,
        " -007 ": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = dict.fromkeys(
        ["", "-", "1.0", "1e2", "\t1", "1\n", "1 2", "٤", "2147483648"]
    )
    assert_maps(
        spark,
        lambda value: text.parse_integer(value, schemas.UNITS),
        "string",
        valid | invalid,
    )


def test_parse_timestamp_requires_full_valid_datetime_and_ignores_time_zone(
    unbroadcast,
):
    valid = {
        "2019-4-7 8:5:0": ts("2019-04-07 08:05"),
        "2019-03-10 02:30:00": ts("2019-03-10 02:30"),
    }
    invalid = [
        "2019",
        "2019-01-01 10:00",
        "2019-02-29 0:0:0",
        "2019-1-1 24:0:0",
        "2019-1-1 0:0:60",
        "19-1-1 0:0:0",
    ]
    invalid += [
        "2019/01/01 10:00:00",
        "2019-01-01T10:00:00",
        "2019-01-01 10:00:00.5",
        "0000-01-01 00:00:00",
    ]
    assert_maps(
        unbroadcast, text.parse_timestamp, "string", valid | dict.fromkeys(invalid)
    )


def test_standard_gender_matches_only_full_words(spark):
    unknown = dict.fromkeys(
        [None, "", "M", "F", "male\t", "female\r", "\N{NO-BREAK SPACE}male", "males"],
        "Unknown",
    )
    assert_maps(
        spark,
        text.standard_gender,
        "string",
        {"male": "Male", "  FeMale ": "Female"} | unknown,
    )


def test_name_lengths_count_code_points(spark):
    assert_maps(
        spark,
        text.usable_name,
        "string",
        {"": True, "😀" * 255: True, "x" * 256: False, None: False},
    )


def test_calendar_labels(spark):
    day_types = {
        date(2019, 1, day): "Weekend" if day in (5, 6) else "Weekday"
        for day in range(1, 8)
    }
    assert_maps(spark, calendar.day_type, "date", day_types)
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    assert_maps(
        spark,
        calendar.season,
        "date",
        {date(2019, month, 1): name for month, name in enumerate(seasons, 1)},
    )
    assert_maps(
        spark,
        calendar.half_year,
        "date",
        {date(2019, 6, 30): "H1", date(2019, 7, 1): "H2"},
    )
    assert [
        calendar.shift_month("2019-12", 1),
        calendar.shift_month("0100-01", -1),
    ] == ["2020-01", "0099-12"]


def test_hour_start_does_not_shift_times_in_dst_gap(unbroadcast):
    assert_maps(
        unbroadcast,
        calendar.hour_start,
        "timestamp_ntz",
        {ts("2019-03-10 02:30"): ts("2019-03-10 02:00")},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(REVENUES, REVENUES), min_size=40))
def test_percent_changes_are_rounded_exactly(spark, pairs):
    revenues_df = make_df(spark, "current decimal(20,2), base decimal(20,2)", pairs)
    changes_df = revenues_df.withColumn(
        "change", money.percent_change(col("current"), col("base"), places=4)
    )
    for current, base, change in collect_tuples(changes_df):
        assert change == (
            round_half_up((Fraction(current) / Fraction(base) - 1) * 100, 4)
            if base
            else None
        )


def test_rounded_ratio_avoids_double_rounding(spark):
    def compute_ratio(value):
        return money.rounded_ratio(value, lit(3 * 10**15), DecimalType(30, 2))

    cases = {
        "15000000000000.00": "0.01",
        "14999999999999.99": "0.00",
        "-15000000000000.00": "-0.01",
    }
    assert_maps(
        spark,
        compute_ratio,
        "decimal(20,2)",
        {Decimal(value): Decimal(ratio) for value, ratio in cases.items()},
    )
