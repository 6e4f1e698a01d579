import re
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from swelter import sql
from swelter.plans.history import (
    export_dashboard_history,
    station_day_table,
    station_directory,
)
from swelter.plans.history.revisions import upsert_observations
from swelter.plans.history.station_days import read_station_days
from swelter.plans.reports import heat_waves
from swelter.sinks.output import JobOutput, read_rejects
from swelter.sinks.tables import MAX_DELTAS, BatchLog, DeltaTable, VersionedTable
from swelter.sources.tables import read_table
from swelter.storage import Storage
from swelter.workspace import shared_folder
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_df, to_sorted_tuples, parse_utc, write_tables

AMOUNTS_SCHEMA = "part string, key int, amount bigint"


def add_up(rows):
    return rows.groupBy("part", "key").agg(F.sum("amount").alias("amount"))


def inject_write_failure(rows):
    return rows.withColumn("amount", F.raise_error("disk full").cast("bigint"))


def test_batch_log_ignores_replayed_and_failed_batches(spark, output):
    log = BatchLog(spark, output, AMOUNTS_SCHEMA)
    df = make_df(spark, AMOUNTS_SCHEMA, [("a", 1, 10)])
    assert log.read().isEmpty()

    log.append(df, batch_id=9)
    log.append(inject_write_failure(df), batch_id=9)
    with pytest.raises(Exception, match="disk full"):
        log.append(inject_write_failure(df.repartition(2)))
    log.append(df)

    assert to_sorted_tuples(log.read(), "batch_id", "amount") == [(9, 10), (10, 10)]


def test_compacted_log_is_intact_after_deleting_unused_folders(spark, output):
    log = BatchLog(spark, output, AMOUNTS_SCHEMA)
    df = make_df(spark, AMOUNTS_SCHEMA, [("a", 1, 10)])
    for batch_id in (0, 1, 5):
        log.append_if_any(df, batch_id)
    log.append_if_any(df.limit(0), 6)

    log.compact()
    assert len(log.unused_folders()) == log.read().count() == 3
    for folder in log.unused_folders():
        shutil.rmtree(folder)
    assert to_sorted_tuples(
        log.append(inject_write_failure(df), batch_id=5)
    ) == to_sorted_tuples(df)
    log.append(df)

    assert to_sorted_tuples(log.read(), "batch_id") == [(0,), (1,), (5,), (6,)]


def test_small_deltas_are_compacted_without_rewriting_large_delta(
    spark, output, monkeypatch
):
    def open_table() -> DeltaTable:
        return DeltaTable(
            spark, output, AMOUNTS_SCHEMA, combine=add_up, sort_by=["key"]
        )

    open_table().add(
        make_df(spark, AMOUNTS_SCHEMA, [("a", key, key) for key in range(50_000)]),
        batch_id=0,
    )
    large_delta_files = set(open_table().read().inputFiles())
    with monkeypatch.context() as patch:
        patch.delattr(Storage, "_matches")
        for batch_id in (1, *range(1, MAX_DELTAS + 1)):
            open_table().add(make_df(spark, AMOUNTS_SCHEMA, [("a", 0, 1)]), batch_id)

    assert to_sorted_tuples(open_table().read().where("key < 2"), "amount") == [
        (1,),
        (MAX_DELTAS,),
    ]
    assert large_delta_files < set(open_table().read().inputFiles())
    assert len(open_table().unused_folders()) == MAX_DELTAS


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, output):
    table = VersionedTable(spark, output, partition_by="part")
    table.merge(
        make_df(spark, AMOUNTS_SCHEMA, [("a", 1, 10), ("b/=", 1, 20)]),
        add_up,
        batch_id=0,
    )
    snapshot_df = table.read()

    for _ in range(2):
        table.merge(
            make_df(spark, AMOUNTS_SCHEMA, [("a", 1, 1), ("a", 2, 2)]),
            add_up,
            batch_id=1,
        )

    assert to_sorted_tuples(table.read()) == [("a", 1, 11), ("a", 2, 2), ("b/=", 1, 20)]
    assert to_sorted_tuples(snapshot_df) == [("a", 1, 10), ("b/=", 1, 20)]
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 1


def test_merge_preserves_existing_rows_in_null_partition(spark, output):
    table = VersionedTable(spark, output, partition_by="part")

    for key in (1, 2):
        table.merge(make_df(spark, AMOUNTS_SCHEMA, [(None, key, 10)]), add_up)

    assert to_sorted_tuples(table.read()) == [(None, 1, 10), (None, 2, 10)]


def test_merge_failure_before_commit_leaves_table_unchanged(spark, output, monkeypatch):
    table = VersionedTable(spark, output, partition_by="part")
    df = table.replace(make_df(spark, AMOUNTS_SCHEMA, [("a", 1, 10), ("b", 1, 20)]))

    def failing_publish(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Storage, "publish", failing_publish)
        table.merge(df, add_up)

    assert to_sorted_tuples(table.read(), "amount") == [(10,), (20,)]
    assert len(table.unused_folders()) == 1
    table.merge(df, add_up)
    assert to_sorted_tuples(table.read(), "amount") == [(20,), (40,)]


def test_empty_table_preserves_columns(spark, output):
    table = VersionedTable(spark, output, partition_by="part")
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(make_df(spark, AMOUNTS_SCHEMA, [("a", 1, 10)]))
    table.replace(make_df(spark, AMOUNTS_SCHEMA, []))

    assert table.read().isEmpty() and table.read().columns == ["part", "key", "amount"]


def test_publish_does_not_overwrite_existing_path(spark, output):
    storage = Storage(spark)
    storage.publish_text(f"{output}/note", "first")

    with pytest.raises(FileExistsError):
        storage.publish_text(f"{output}/note", "second")
    assert storage.read_text(f"{output}/note") == "first"


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "rejects"])
def test_unsafe_or_reserved_job_names_are_rejected(spark, output, name):
    with pytest.raises(ValueError):
        JobOutput(spark, output, name)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )

    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_station_day_table_is_idempotent_and_read_by_reports(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=generate_edge_case_tables()["observations"]
    )

    for _ in range(2):
        history_df = station_day_table(spark, data_dir, output=data_dir)

    assert_same_rows(
        history_df, run_sql(sql.load_definition("station_day_table"), data_dir)
    )
    assert set(to_sorted_tuples(read_rejects(spark, data_dir), "reason")) == {
        ("bad_date",)
    }
    heat_waves_df = heat_waves(spark, data_dir)
    assert all("/obs_month=" in path for path in heat_waves_df.inputFiles())
    assert_same_rows(
        heat_waves_df, run_sql(sql.load_definition("heat_waves"), data_dir)
    )


def test_reports_include_observations_added_after_history_is_written(spark, tmp_path):
    def make_hot_observations(*days: int) -> list[tuple]:
        return [
            (day, "A1", None, f"2024-01-0{day}", 35.0, None, None, 60.0, None)
            for day in days
        ]

    data_dir = write_tables(tmp_path, observations=make_hot_observations(1, 2))
    station_day_table(spark, data_dir, output=data_dir)
    assert heat_waves(spark, data_dir).isEmpty()

    write_tables(tmp_path, observations=make_hot_observations(3, 4))

    assert heat_waves(spark, data_dir).count() == 1


def test_date_range_read_prunes_month_partitions(spark, awkward_dir, output, capsys):
    first_day = date(2024, 1, 30)
    last_day = date(2024, 2, 2)
    history_df = station_day_table(spark, awkward_dir, output=output)

    days_df = read_station_days(spark, output, first_day, last_day)

    assert (
        to_sorted_tuples(days_df)
        == to_sorted_tuples(
            history_df.where(F.col("obs_day").between(first_day, last_day))
        )
        != []
    )
    days_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .* >= 2024-01-01.* <= 2024-02-02", capsys.readouterr().out
    )


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, output):
    observations_df = read_table(spark, awkward_dir, "observations")
    job_output = JobOutput(spark, output, "merge")

    for load_id in (2, 0, 2, 1):
        merged_df = upsert_observations(
            observations_df.where(F.col("response_pos") % 3 == load_id), job_output
        )

    assert_same_rows(
        merged_df, run_sql(sql.load_definition("merge_observations"), awkward_dir)
    )


def test_upsert_shuffles_once_into_bounded_partitions(
    spark, output, monkeypatch, capsys
):
    def make_observations(first_position: int, temperature: float):
        codes = [f"A{i}" for i in range(300)] + ["A0"] * 2000
        readings = temperature, None, None, 50.0
        rows = [
            (position, code, None, "2024-01-15", *readings, parse_utc("2024-01-16"))
            for position, code in enumerate(codes, first_position)
        ]
        return make_df(spark, "observations", rows)

    def explain_and_write(writer, path, original_write=DataFrameWriter.parquet):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job_output = JobOutput(spark, output, "merge")
    upsert_observations(make_observations(0, 20.0), job_output)
    assert capsys.readouterr().out.count("- Exchange") == 1

    monkeypatch.setattr("swelter.plans.history.revisions.VERSIONS_PER_TASK", 200)
    monkeypatch.setattr("swelter.operators.selection.CROWDED_ROWS", 100)
    merged_df = upsert_observations(make_observations(10_000, 21.0), job_output)

    assert capsys.readouterr().out.count("- Exchange") == 1
    assert len(merged_df.inputFiles()) == 3
    assert to_sorted_tuples(merged_df, "response_pos", "temp_mean") == [
        (position, 21.0) for position in (*range(10_001, 10_300), 12_299)
    ]


def test_entries_without_station_code_are_rejected(spark, awkward_dir, output):
    station_directory(spark, awkward_dir, output=output)

    assert (
        to_sorted_tuples(read_rejects(spark, output), "reason")
        == [("no_station_code",)] * 2
    )


def test_each_export_writes_monthly_csv_to_new_folder(spark, tmp_path, output):
    row = (1, "A1", 'CHÃ "1"', "2024-01-15", None, 2.0, None, None, None)
    data_dir = write_tables(tmp_path, observations=[row])

    for _ in range(2):
        export_dashboard_history(spark, data_dir, output=output)

    [file] = Path(output).glob("*/export-000002/month=2024-01/*.csv")
    header, line = file.read_text(encoding="utf-8").splitlines()
    assert header.startswith('"station_code","obs_date"')
    assert line == '"A1","2024-01-15","CHÃ ""1""","N/A","2.00","N/A","N/A","N/A","N/A"'
