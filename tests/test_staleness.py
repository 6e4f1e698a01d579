from swelter import sql
from swelter.plans.monitoring import stale_dashboard_alerts
from tests.comparison import assert_same_rows, run_sql
from tests.rows import envelope, record, to_sorted_tuples, parse_utc, write_tables


def at(time_of_day: str):
    return parse_utc(f"2024-01-16 {time_of_day}")


def test_delayed_failed_and_out_of_order_posts_leave_dashboard_stale(spark, tmp_path):
    records = [
        record(1, envelope(TEMP_MED=20, DT_MEDICAO="2024-01-14"), "2024-01-16 10:00"),
        record(2, envelope(), "2024-01-16 11:00"),
        record(3, envelope(TEMP_MED=20, DT_MEDICAO="2024-01-13"), "2024-01-16 12:00"),
        record(4, envelope("UNROUTED"), "2024-01-16 12:00"),
        record(5, envelope("A2"), "2024-01-16 12:00"),
    ]
    posts = [
        (1, 1, at("10:10"), 200, 5),
        (2, 2, at("11:01"), 500, 5),
        (3, 1, at("11:30"), 200, 5),
        (4, 2, at("11:30"), 200, 5),
        (5, 3, at("12:01"), 200, 5),
    ]
    # Dummy token, used only for this test.
    routes = [("A1", "fake-shared"), ("A2", "fake-shared")]
    data_dir = write_tables(
        tmp_path, stream_records=records, telemetry_posts=posts * 2, routes=routes
    )

    assert to_sorted_tuples(stale_dashboard_alerts(spark, data_dir)) == [
        ("A1", at("11:00"), at("11:30"), "CAUTELA", "NORMAL"),
        ("A1", at("12:01"), None, "CAUTELA", "NORMAL"),
        ("A2", at("12:00"), None, "CAUTELA", None),
    ]


def test_stale_periods_match_sql_when_station_spans_partitions(
    spark, settings, awkward_dir
):
    settings(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

    expected = run_sql(sql.load_definition("stale_dashboard_alerts"), awkward_dir)
    assert_same_rows(stale_dashboard_alerts(spark, awkward_dir), expected)
