import math

from swelter.operators.enrich import HeatRules, enrich, uses_bad_number
from swelter.plans.enrichment import enrich_observations
from swelter.sinks.output import read_rejects
from tests.rows import make_df, to_sorted_tuples, write_tables

READINGS_SCHEMA = (
    "id int, temp_mean double, temp_min double, temp_max double, humidity double"
)

# Input (temp_mean, temp_min, temp_max, humidity), then expected (temp_mean, heat_index, alert).
WORKED_EXAMPLES = [
    ((20, None, None, 50), (20, 19.36, "NORMAL")),
    ((0, 10, 20, 0), (0, -3.94, "NORMAL")),
    ((26.7, None, None, 47), (26.7, 26.65, "NORMAL")),
    ((26.7, None, None, 48), (26.7, 27.04, "N/A")),
    ((28, None, None, 60), (28, 29.45, "CAUTELA")),
    ((32, None, None, 60), (32, 37.07, "CAUTELA EXTREMA")),
    ((35, None, None, 60), (35, 45.05, "PERIGO")),
    ((37.9, None, None, 64.8), (37.9, 58.04, "PERIGO EXTREMO")),
    ((35, None, None, 5), (35, 31.21, "CAUTELA")),
    ((35, None, None, 13), (35, 32.45, "CAUTELA EXTREMA")),
    ((30, None, None, 85), (30, 39.14, "CAUTELA EXTREMA")),
    ((30, None, None, 90), (30, 456.39, "PERIGO EXTREMO")),
    ((None, 22, 31, 70), (26.5, 28.04, "CAUTELA")),
    ((None, 20, 30.25, 50), (25.12, 24.99, "NORMAL")),
    ((None, None, 31, 70), (None, None, "N/A")),
    ((None, 22, 31, None), (26.5, None, "N/A")),
    ((20.12345, None, None, None), (20.12345, None, "N/A")),
    ((1e200, None, None, 50), (1e200, None, "N/A")),
]


def make_readings_df(spark, readings):
    return make_df(
        spark, READINGS_SCHEMA, [(row_id, *row) for row_id, row in enumerate(readings)]
    )


def test_enrich_matches_worked_examples(spark):
    readings, expected = zip(*WORKED_EXAMPLES)

    enriched_rows = to_sorted_tuples(
        enrich(make_readings_df(spark, readings)),
        "id",
        "temp_mean",
        "heat_index",
        "alert",
    )

    assert [row[1:] for row in enriched_rows] == list(expected)


def test_corrected_rules_fix_humidity_adjustment_and_alert_band_gaps(spark):
    readings_df = make_readings_df(
        spark, [(30, None, None, 90), (26.7, None, None, 48)]
    )

    enriched_df = enrich(
        readings_df, HeatRules(corrected_formula=True, gapless_bands=True)
    )

    assert to_sorted_tuples(enriched_df, "heat_index", "alert") == [
        (27.04, "CAUTELA"),
        (40.77, "CAUTELA EXTREMA"),
    ]


def test_flags_non_finite_values_only_when_used(spark):
    cases = {
        (math.nan, 20, 30, 50): True,
        (25, None, None, math.inf): True,
        (None, math.nan, 30, None): True,
        (None, 20, 30, math.nan): True,
        (25, math.nan, math.inf, 50): False,
        (math.nan, 20, 30, None): False,
        (None, math.nan, None, 50): False,
        (None, None, None, None): False,
    }

    flags_df = make_readings_df(spark, cases).select("id", uses_bad_number())

    assert [is_invalid for _, is_invalid in to_sorted_tuples(flags_df)] == list(
        cases.values()
    )


def test_invalid_observations_are_written_to_rejects(spark, tmp_path, output):
    rows = [
        {"response_pos": 1, "station_code": "A1", "temp_mean": 25.0, "humidity": 50.0},
        {
            "response_pos": 2,
            "station_code": "A2",
            "temp_mean": math.inf,
            "humidity": 50.0,
        },
    ]

    enriched_df = enrich_observations(
        spark, write_tables(tmp_path, observations=rows), output=output
    )

    assert to_sorted_tuples(enriched_df, "response_pos") == [(1,)]
    rejects = to_sorted_tuples(
        read_rejects(spark, output), "stage", "reason", "source_id", "station_code"
    )
    assert rejects == [("enrich", "bad_number", 2, "A2")]
