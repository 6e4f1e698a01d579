import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from swelter.functions.dates import hour_start, local_yesterday, parse_day, utc_day
from swelter.functions.heat import alert_label, to_celsius, to_fahrenheit
from swelter.functions.numbers import (
    format_hundredths,
    parse_measurement,
    round_hundredths,
)
from tests.rows import make_df, parse_utc


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type: str, values) -> list:
        df = make_df(spark, f"x {data_type}", [(value,) for value in values])
        return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()

    return apply


def test_rounding_uses_exact_binary_value(evaluate):
    cases = {
        2.675: 2.67,
        25.125: 25.12,
        25.375: 25.38,
        20.005: 20.0,
        20.045: 20.05,
        -2.675: -2.67,
    }

    assert evaluate(round_hundredths, "double", cases) == list(cases.values())


def test_rounding_matches_python_formatting_for_ties_and_across_magnitudes(evaluate):
    rng = random.Random(1)
    ties = [step / 200 for step in range(-12_000, 12_000)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties[::7]
        for direction in (-math.inf, math.inf)
    ]
    magnitudes = [
        rng.uniform(-1, 1) * 2.0**exponent for exponent in list(range(-30, 70)) * 200
    ]
    values = [*ties, *near_ties, *magnitudes, 5e-324, 1.7e308, math.inf]

    assert evaluate(round_hundredths, "double", values) == [
        float(f"{x:.2f}") for x in values
    ]


def test_formatted_numbers_have_two_decimals_and_no_negative_zero(evaluate):
    cases = {
        -0.001: "0.00",
        0.5: "0.50",
        -0.25: "-0.25",
        1234.565: "1234.57",
        None: None,
    }

    assert evaluate(format_hundredths, "double", cases) == list(cases.values())


def test_parse_measurement_accepts_only_decimal_numbers(evaluate):
    cases = {
        "25": 25,
        " 25.1 ": 25.1,
        "+2.81e+01": 28.1,
        "-.5": -0.5,
        "5.": 5,
        None: None,
    }
    invalid = [
        "",
        " ",
        "25,1",
        "25d",
        "25f",
        "1_0",
        "nan",
        "Infinity",
        "0x1p3",
        "2 5",
        "25\n",
        "٢٥",
    ]

    assert evaluate(parse_measurement, "string", cases) == list(cases.values())
    assert all(map(math.isnan, evaluate(parse_measurement, "string", invalid)))


def test_temperature_conversions_round_trip(evaluate):
    assert evaluate(to_fahrenheit, "double", [-40.0, 0.0, 100.0]) == [-40, 32, 212]
    round_tripped = evaluate(
        lambda x: to_celsius(to_fahrenheit(x)), "double", [37.9, -3.3]
    )
    assert round_tripped == pytest.approx([37.9, -3.3])


def test_alert_labels_at_band_boundaries_and_gaps(evaluate):
    heat_indexes, default_labels, gapless_labels = zip(
        (27.0, "NORMAL", "NORMAL"),
        (27.01, "N/A", "CAUTELA"),
        (27.09, "N/A", "CAUTELA"),
        (27.1, "CAUTELA", "CAUTELA"),
        (32.0, "CAUTELA", "CAUTELA"),
        (32.09, "N/A", "CAUTELA EXTREMA"),
        (32.1, "CAUTELA EXTREMA", "CAUTELA EXTREMA"),
        (41.0, "CAUTELA EXTREMA", "CAUTELA EXTREMA"),
        (41.01, "N/A", "PERIGO"),
        (41.1, "PERIGO", "PERIGO"),
        (54.0, "PERIGO", "PERIGO"),
        (54.01, "PERIGO EXTREMO", "PERIGO EXTREMO"),
        (math.nan, "N/A", "N/A"),
        (None, "N/A", "N/A"),
    )

    assert evaluate(alert_label, "double", heat_indexes) == list(default_labels)
    assert evaluate(
        lambda x: alert_label(x, gapless=True), "double", heat_indexes
    ) == list(gapless_labels)


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-5 ",
        " 2024-01-15",
        "2024-01-15T00",
        "0000-01-01",
    ]

    assert evaluate(parse_day, "string", ["2024-02-29"]) == [date(2024, 2, 29)]
    assert evaluate(parse_day, "string", [*invalid, "", None]) == [None] * 8


def test_local_yesterday_respects_time_zone_and_dst(evaluate):
    cases = {
        parse_utc("2024-01-16 02:59:59.999999"): date(2024, 1, 14),
        parse_utc("2024-01-16 03:00"): date(2024, 1, 15),
        parse_utc("2024-03-01 12:00"): date(2024, 2, 29),
        parse_utc("2018-01-16 02:30"): date(2018, 1, 15),
    }

    assert evaluate(local_yesterday, "timestamp", cases) == list(cases.values())


def test_utc_day_and_hour_start_floor_pre_epoch_timestamps(evaluate):
    timestamps = [parse_utc("1969-12-31 23:59:59.5")]

    assert evaluate(utc_day, "timestamp", timestamps) == [date(1969, 12, 31)]
    assert evaluate(hour_start, "timestamp", timestamps) == [
        parse_utc("1969-12-31 23:00")
    ]
