"""Test parsing and formatting of scalar values. Malformed values are synthetic."""

import random
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, expr, lit, struct

from starmart.functions import dates, formats, measures
from starmart.functions.text import WHITESPACE, lower_case, trim_cell
from tests.support import create_dataframe, collect_tuples


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        collect_tuples(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_trim_distinguishes_blank_from_missing(spark):
    expected = {
        None: None,
        "": None,
        WHITESPACE: "",
        f"{WHITESPACE}a \t b{WHITESPACE}": "a \t b",
        "à…": "à…",
        "\N{ZERO WIDTH SPACE}NA": "\N{ZERO WIDTH SPACE}NA",
    }
    assert evaluate(spark, trim_cell, expected) == expected


def test_lower_case_follows_unicode(spark):
    values = ["IN RITARDO", "PERCHÉ I", "İ", "ΟΔΟΣ", "ẞ"]
    assert evaluate(spark, lower_case, values) == {
        value: value.lower() for value in values
    }


def test_date_and_timestamp_parsing_is_strict(spark):
    expected_dates = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    expected_dates |= dict.fromkeys(
        ["2026-02-29", "0000-01-01", "2026-1-5", "2026-01-05 x", "2026", ""]
    )
    assert evaluate(spark, formats.read_date, expected_dates) == expected_dates

    expected_timestamps = {"2026-03-29 02:30": datetime(2026, 3, 29, 2, 30)}
    expected_timestamps |= dict.fromkeys(
        ["2026-01-05 24:00", "2026-01-05 08:60", "2026-01-05 08:00\n"]
    )
    expected_timestamps |= dict.fromkeys(
        ["2026-01-05T08:00", "2026-01-05 08:00:00", "2026-01-05"]
    )
    assert (
        evaluate(spark, formats.read_time, expected_timestamps) == expected_timestamps
    )


def test_extreme_amounts(spark):
    expected = {
        "9999999999999999,994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "0.004" + "9" * 60: Decimal(0),
        "0" * 60 + "1.005": Decimal("1.01"),
        "0e50": Decimal(0),
        "1e-999999999": Decimal(0),
        "1e-99999999999999999999": Decimal(0),
        "1e2147483647": None,
        "1.234,56": None,
        "Infinity": None,
        "1d": None,
    }
    assert evaluate(spark, formats.read_amount, expected) == expected


def test_extreme_durations(spark):
    expected = {
        "-2147483648": -(2**31),
        "2147483647.0": 2**31 - 1,
        "2147483648": None,
        "2147483648.0": None,
        "45." + "0" * 60: 45,
        "45." + "0" * 60 + "1": None,
        "0e999": 0,
        "1e-999": None,
        "1e999": None,
    }
    assert evaluate(spark, formats.read_whole_number, expected) == expected


def test_numeric_parsing_matches_python_decimal(spark):
    def parse_decimal(text):
        return (
            Decimal(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text)
            else None
        )

    def parse_amount(text):
        value = parse_decimal(text.replace(",", "."))
        is_valid = value is not None and abs(value) < 10**16
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP) if is_valid else None

    def parse_duration(text):
        value = parse_decimal(text)
        is_valid = (
            value is not None and -(2**31) <= value < 2**31 and value == int(value)
        )
        return int(value) if is_valid else None

    rng = random.Random(0)
    texts = {
        "".join(rng.choices("0001455599..,e-+", k=rng.randint(0, 7)))
        for _ in range(4_000)
    }
    assert evaluate(spark, formats.read_amount, texts) == {
        text: parse_amount(text) for text in texts
    }
    assert evaluate(spark, formats.read_whole_number, texts) == {
        t: parse_duration(t) for t in texts
    }


def test_timestamp_arithmetic_ignores_dst_transitions(spark):
    dst_gap_time = datetime(2026, 3, 29, 2, 30, 59)
    start_time = expr("TIMESTAMP_NTZ '2026-03-29 01:00:00'")

    def derive_time_fields(timestamp):
        return struct(
            formats.format_value(timestamp, "timestamp_ntz").alias("text"),
            dates.truncate_to_hour(timestamp).alias("hour"),
            dates.minutes_between(
                start_time, dates.add_minutes(timestamp, lit(60))
            ).alias("minutes"),
        )

    assert evaluate(spark, derive_time_fields, [dst_gap_time], "timestamp_ntz")[
        dst_gap_time
    ] == {
        "text": "2026-03-29 02:30",
        "hour": datetime(2026, 3, 29, 2),
        "minutes": 150,
    }


def test_safe_divide_rounds_half_away_from_zero(spark):
    quotients = evaluate(
        spark, lambda n: measures.safe_divide(n, lit(200)), [201, -201, 203], "long"
    )
    assert quotients == {
        201: Decimal("1.01"),
        -201: Decimal("-1.01"),
        203: Decimal("1.02"),
    }
    assert evaluate(spark, lambda n: measures.safe_divide(n, n), [0], "long") == {
        0: None
    }
