"""Check that the approximate jobs stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from swelter import sql
from swelter.operators.frequent import find_hot_keys
from swelter.plans.monitoring import approx_delivery_delay, approx_noisy_senders
from swelter.plans.reports import approx_heat_percentiles, approx_stations_affected
from swelter.plans.reports.sketches import (
    compute_monthly_percentiles,
    estimate_trailing_station_counts,
)
from tests.comparison import run_sql
from tests.rows import to_sorted_tuples

RANK_ERROR = 0.005


def assert_near_percentiles(values, estimates, percentiles) -> None:
    values = np.asarray(values)
    for estimate, percentile in zip(estimates, percentiles, strict=True):
        assert np.mean(values < estimate - 1e-6) <= percentile / 100 + RANK_ERROR
        assert np.mean(values <= estimate + 1e-6) >= percentile / 100 - RANK_ERROR


def assert_frequent_items(
    actual: list[tuple], counts: Counter, min_support: float
) -> None:
    total = counts.total()
    frequent_keys = {
        key for key, count in counts.items() if count >= min_support * total
    }
    assert frequent_keys <= {key for key, _, _ in actual}
    for key, estimate, total_rows in actual:
        assert total_rows == total
        assert counts[key] >= 0.75 * min_support * total
        assert 0 <= counts[key] - estimate <= 0.25 * min_support * total


def station_days(data_dir: str) -> list[dict]:
    return run_sql(sql.load_definition("station_days_with_state"), data_dir).to_pylist()


def large_state(spark):
    """Generate 60,000 stations in one state, each reporting on five consecutive days."""
    daily_df = spark.range(300_000).select(
        F.expr("string(id div 5)").alias("station_code"),
        F.expr("DATE '2024-01-01' + int(id div 5 % 40 + id % 5)").alias("obs_day"),
        (20 + F.exp(F.randn(seed=1))).alias("corrected_index"),
    )
    return (
        daily_df,
        daily_df.select("station_code", F.lit("PE").alias("state")).distinct(),
    )


def test_heat_percentiles(spark, data_dir):
    exact = defaultdict(list)
    for row in station_days(data_dir):
        if row["corrected_index"] is not None:
            exact[row["state"], row["obs_day"].month].append(row["corrected_index"])

    actual = to_sorted_tuples(approx_heat_percentiles(spark, data_dir))

    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in exact.items()
    }
    for state, month, _, *estimates in actual:
        assert_near_percentiles(exact[state, month], estimates, (50, 90, 99))


def test_heat_percentiles_stay_within_rank_error_for_large_state(spark):
    daily_df, stations_df = large_state(spark)

    for _, month, _, *estimates in to_sorted_tuples(
        compute_monthly_percentiles(daily_df, stations_df)
    ):
        values = daily_df.where(F.month("obs_day") == month).toArrow()[
            "corrected_index"
        ]
        assert_near_percentiles(values, estimates, (50, 90, 99))


def test_delivery_delays(spark, data_dir):
    delays = run_sql(
        """
        SELECT arrived_at::DATE AS day, greatest(0, epoch(min(posted_at) - arrived_at)) AS seconds
        FROM stream_records JOIN telemetry_posts USING (sequence_no)
        WHERE http_status BETWEEN 200 AND 299
        GROUP BY sequence_no, arrived_at
        """,
        data_dir,
    )
    exact = delays.to_pandas().groupby("day").seconds

    actual = to_sorted_tuples(approx_delivery_delay(spark, data_dir))

    assert dict(row[:2] for row in actual) == exact.size().to_dict()
    for day, _, *estimates in actual:
        assert_near_percentiles(exact.get_group(day), estimates, (50, 95, 99))


def test_stations_affected(spark, data_dir):
    rows_by_state_day = defaultdict(list)
    for row in station_days(data_dir):
        rows_by_state_day[row["state"], row["obs_day"].toordinal()].append(row)

    actual = to_sorted_tuples(approx_stations_affected(spark, data_dir))

    assert Counter((state, day.toordinal()) for state, day, _, _ in actual) == Counter(
        list(rows_by_state_day)
    )
    for state, day, reporting_count, hot_count in actual:
        window_rows = [
            row
            for lag in range(30)
            for row in rows_by_state_day[state, day.toordinal() - lag]
        ]
        hot_rows = [row for row in window_rows if (row["corrected_index"] or 0) > 32]
        for estimate, rows in ((reporting_count, window_rows), (hot_count, hot_rows)):
            exact = len({row["station_code"] for row in rows})
            assert math.isclose(estimate, exact, rel_tol=0.05)


def test_station_counts_stay_within_tolerance_at_high_cardinality(spark):
    daily_df, stations_df = large_state(spark)

    actual = to_sorted_tuples(
        estimate_trailing_station_counts(daily_df, stations_df, 30),
        "obs_day",
        "reporting_stations",
    )

    assert len(actual) == 44
    for day_offset, (_, estimate) in enumerate(actual):
        start_days = range(max(day_offset - 33, 0), min(day_offset, 39) + 1)
        assert math.isclose(estimate, 1500 * len(start_days), rel_tol=0.05)


def test_noisy_senders(spark, data_dir):
    codes = (
        run_sql("SELECT station_code FROM observations", data_dir).column(0).to_pylist()
    )

    assert_frequent_items(
        to_sorted_tuples(approx_noisy_senders(spark, data_dir)), Counter(codes), 0.001
    )


def test_hot_key_counts_are_exact_on_long_tailed_data(spark):
    key = F.expr("if(id % 3 = 0, 'hot', string(int(pow(100000, rand(7)))))")
    df = spark.range(600_000).select(key.alias("code"))

    actual = to_sorted_tuples(find_hot_keys(df, "code", 0.002))

    counts = Counter(df.toArrow()["code"].to_pylist())
    assert_frequent_items(actual, counts, 0.002)
    assert all(count == counts[code] for code, count, _ in actual)
