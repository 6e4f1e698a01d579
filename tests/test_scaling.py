"""Check that query plans have the structure needed to scale on a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swelter import sql
from swelter.jobs import JOBS
from swelter.models.offsets import estimate_offsets
from swelter.operators.asof import with_value_as_of
from swelter.operators.lookup import join_lookup_table
from swelter.operators.nearest import find_nearest_neighbours
from swelter.operators.neighbourhood import NeighbourGraph
from swelter.operators.records import enrich_records
from swelter.operators.routing import route_records
from swelter.operators.running import with_preceding_max
from swelter.operators.selection import first_per_key
from swelter.plans.history.directory import load_directory
from swelter.plans.history.station_days import load_station_days
from swelter.plans.recovery.redelivery import find_unconfirmed_records
from swelter.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_df, to_sorted_tuples, parse_utc

# Lower Spark's size thresholds so that small inputs get the same plans as large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def flooded(spark):
    """Return 30,000 skewed records, a third of which belong to one station."""
    station_code = F.expr("if(id % 3 = 0, 'HOT', string(id % 1000))")
    return spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("sequence_no"), station_code.alias("station_code")
    )


def test_enrichment_runs_in_one_jvm_stage_and_parses_once(spark, sample_dir, plan_of):
    enriched_df = enrich_records(read_table(spark, sample_dir, "stream_records"))

    plan = plan_of(
        enriched_df.where("alert = 'PERIGO' AND shard_id = 'shard-01'").select(
            "enriched"
        )
    )

    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("parseJson") == 1 and plan.count("-42.379") <= 2
    assert "EqualTo(shard_id,shard-01)" in plan and "partition_key" not in plan


def test_records_are_parsed_without_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(JOBS["encode_enriched"](spark, sample_dir))


@pytest.mark.parametrize("name", ["state_daily_heat", "join_station_observations"])
def test_archive_is_filtered_to_one_state_before_shuffle(
    spark, sample_dir, plan_of, name
):
    plan_tree = plan_of(JOBS[name](spark, sample_dir)).split("\n\n")[0]

    assert re.search(
        r"Exchange.*(Limit|Aggregate).*BroadcastHashJoin LeftSemi", plan_tree, re.DOTALL
    )


def test_noisy_senders_are_counted_in_jvm(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["approx_noisy_senders"](spark, sample_dir))

    assert "partial_count" in plan and not re.search("Python|Arrow", plan)


def test_day_and_state_filters_are_pushed_down(spark, sample_dir, plan_of):
    day_plan = plan_of(JOBS["filter_observation_day"](spark, sample_dir))
    state_plan = plan_of(JOBS["ingest_stored_day"](spark, sample_dir))

    assert (
        "EqualTo(obs_date,2024-01-15)" in day_plan and "EqualTo(state,PE)" in state_plan
    )


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["state_alert_bulletin"](spark, sample_dir))

    assert not re.search("station_name|fetched_at|latitude", plan)


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["hottest_stations"](spark, sample_dir)
    )


@pytest.mark.parametrize("payload", [1.5, "text"])
def test_hot_key_is_reduced_before_shuffle(flooded, plan_of, payload):
    df = flooded.withColumn("payload", F.lit(payload))

    deduplicated_df = first_per_key(df, ["station_code"], ["sequence_no"])

    assert re.search(
        r"partial_min_by|row_number\(\), 1, Partial", plan_of(deduplicated_df)
    )
    assert to_sorted_tuples(deduplicated_df.where("station_code = 'HOT'")) == [
        ("HOT", 0, payload)
    ]


def test_hot_key_joins_use_skew_join_optimization(spark, flooded, settings, plan_of):
    settings(LARGE_SCALE_CONF)
    records_df = flooded.withColumns(
        {"reason": F.lit(None).cast("string"), "alert": F.lit("N/A")}
    )
    routes_df = make_df(spark, "routes", [(code, "made-up") for code in ("HOT", "1")])
    posts_df = make_df(
        spark, "telemetry_posts", [(1, 3, parse_utc("2024-01-01"), 200, 5)]
    )
    coordinate = F.when(
        F.col("station_code") != "HOT", F.col("sequence_no") / 1e3
    ).otherwise(0.0)
    stations_df = flooded.select(
        F.sha2(F.col("sequence_no").cast("string"), 256).alias("station_code"),
        coordinate.alias("latitude"),
        coordinate.alias("longitude"),
    )

    for joined_df in (
        route_records(records_df, routes_df, ""),
        find_unconfirmed_records(records_df, posts_df),
        find_nearest_neighbours(stations_df, 1),
    ):
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_gather_distributes_hub_fan_out_across_partitions(spark, flooded, settings):
    settings(LARGE_SCALE_CONF)
    edges_df = flooded.toDF("station_code", "neighbour_code")
    series_df = make_df(
        spark, "station_code string, day int", [("HOT", 1), ("HOT", 2), ("1", 1)]
    )

    gathered_df = NeighbourGraph(edges_df).gather(series_df)

    expected_df = edges_df.join(
        series_df.toDF("neighbour_code", "day"), "neighbour_code"
    )
    assert to_sorted_tuples(gathered_df, *expected_df.columns) == to_sorted_tuples(
        expected_df
    )
    assert (
        max(
            to_sorted_tuples(
                gathered_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        < 20_000 / 3
    )


def test_lookup_join_is_salted_above_broadcast_limit(spark, flooded, settings, plan_of):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    states_df = make_df(
        spark, "station_code string, state string", [("HOT", "PE"), ("1", "BA")]
    )

    broadcast_df = join_lookup_table(
        flooded, states_df, "station_code", spread_by="sequence_no"
    )
    salted_df = join_lookup_table(
        flooded, states_df, "station_code", spread_by="sequence_no", limit_bytes=10
    )

    assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        salted_df
    )
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(broadcast_df)
    assert (
        salted_df.where("state = 'PE'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_running_max_is_correct_when_hot_key_spans_partitions(flooded, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = flooded.withColumn("value", F.hash("sequence_no"))
    window = Window.partitionBy("station_code").orderBy("sequence_no")
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    result_df = with_preceding_max(
        df, key="station_code", order=["sequence_no"], value="value", name="x"
    )

    expected_df = df.withColumn("x", preceding_max)
    assert to_sorted_tuples(result_df, "sequence_no", "x") == to_sorted_tuples(
        expected_df, "sequence_no", "x"
    )


@pytest.mark.parametrize("slot_seconds", [60, 86_400])
def test_as_of_lookup_is_independent_of_time_bucket_size(spark, slot_seconds):
    def timestamp_at(minute: int):
        return parse_utc("2024-01-01") + timedelta(minutes=minute)

    checks = [(1, 10, "a"), (3, 20, "c"), (2, 20, "b"), (4, 5000, None), (5, 5001, "e")]
    status_df = make_df(
        spark,
        "stream_status",
        [(key, timestamp_at(minute), status) for key, minute, status in checks],
    )
    expected = {9: None, 10: "a", 19: "a", 20: "c", 4999: "c", 5000: None, 99_999: "e"}
    df = make_df(
        spark,
        "n int, at timestamp",
        [(minute, timestamp_at(minute)) for minute in expected],
    )

    result_df = with_value_as_of(
        df,
        "at",
        status_df,
        logged_at="checked_at",
        entry_id="check_id",
        value="status",
        slot_seconds=slot_seconds,
    )

    assert to_sorted_tuples(result_df, "n", "status") == list(expected.items())


def test_offsets_match_sql_without_broadcast(spark, awkward_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    days_df = load_station_days(spark, awkward_dir)
    directory_df = load_directory(spark, awkward_dir)

    offsets_df = estimate_offsets(
        days_df, directory_df, sweeps=10, broadcast_limit_bytes=0
    )

    assert_same_rows(
        offsets_df, run_sql(sql.load_definition("station_heat_offsets"), awkward_dir)
    )
