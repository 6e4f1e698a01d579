from datetime import date

import pytest

from swelter import cli
from swelter.connectors.web import HttpDashboard
from tests.rows import to_sorted_tuples, parse_utc


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(args)


def parse_args(line: str):
    return cli.build_parser().parse_args(line.split())


def test_every_command_is_listed_and_has_help(capsys):
    parser = cli.build_parser()

    for name in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help() and name in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    ingest_args = parse_args(
        "ingest URL --output o --run-time 2024-01-16T00:00-03:00 --stream name,region"
    )
    deliver_args = parse_args(
        "deliver app name URL region --data-dir d --output o --dashboard https://x"
    )
    model_args = parse_args(
        "learn_mean_temperature d --output o --cutoff 2023-01-31 --no-retrain"
    )

    assert ingest_args.run_time == parse_utc("2024-01-16 03:00")
    assert ingest_args.stream.connect.args == ("name", "region")
    assert (deliver_args.dashboard.connect, deliver_args.interval) == (
        HttpDashboard,
        "1 second",
    )
    assert (model_args.cutoff, model_args.retrain) == (date(2023, 1, 31), False)


@pytest.mark.parametrize(
    "line",
    [
        "station_day_table d",
        "ingest URL --output o --stream name",
        "ingest URL --output o --run-time 2024-01-16",
    ],
)
def test_rejects_incomplete_options(line):
    with pytest.raises(SystemExit, match="2"):
        parse_args(line)


def test_job_runs_with_options_and_saves_result(spark, run, awkward_dir, output):
    run("hottest_stations", awkward_dir, "--top", "2", "--save", output)

    assert set(to_sorted_tuples(spark.read.parquet(output), "rank_no")) == {(1,), (2,)}


def test_urls_are_not_printed(run, awkward_dir, capsys):
    run("route_to_device", awkward_dir)

    stdout = capsys.readouterr().out
    assert "station_code" in stdout and "/api/v1/" not in stdout
