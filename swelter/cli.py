"""Command-line interface. Each job is a subcommand whose keyword-only parameters become options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from types import NoneType
from typing import get_args

from swelter import live
from swelter.connectors.aws import AwsDataStream
from swelter.connectors.web import HttpDashboard
from swelter.jobs import JOBS
from swelter.session import build_session
from swelter.sinks.dashboard import DashboardSink
from swelter.sinks.post_log import compact_post_log
from swelter.sinks.record_stream import RecordStream, ServiceStream

COMMANDS = {
    **{name: getattr(live, name) for name in live.__all__},
    "compact_post_log": compact_post_log,
    **JOBS,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, save_path, num_rows = (
        options.pop(key) for key in ("command", "save", "show")
    )
    spark = build_session(options.get("application", name))
    result = COMMANDS[name](spark, **options)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    # Request URLs contain device tokens, which must not leak into logs.
    result.drop("url").show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swelter", description="Heat-index jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
    return parser


def instant(text: str) -> datetime:
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    if parsed.tzinfo is None:
        raise argparse.ArgumentTypeError("give a UTC offset, as in 2024-01-16T03:00Z")
    return parsed


def dashboard(base_url: str) -> DashboardSink:
    return DashboardSink(HttpDashboard, base_url)


def data_stream(text: str) -> RecordStream:
    parts = text.split(",")
    if len(parts) not in (2, 3):
        raise argparse.ArgumentTypeError("expected NAME,REGION or NAME,REGION,ENDPOINT")
    return ServiceStream(partial(AwsDataStream, *parts))


_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Sequence[float]: {"nargs": "+", "type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": instant, "metavar": "INSTANT|now"},
    DashboardSink: {"type": dashboard, "metavar": "URL", "help": "default: a dry run"},
    RecordStream: {
        "type": data_stream,
        "metavar": "NAME,REGION[,ENDPOINT]",
        "help": "default: a folder in the output",
    },
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name)
            continue
        type_args = get_args(parameter.annotation)
        option_type = type_args[0] if NoneType in type_args else parameter.annotation
        # Always require --output: the default temporary directory would be hard to find afterwards.
        if parameter.default is parameter.empty or parameter.name == "output":
            settings = _OPTION_TYPES[option_type] | {"required": True, "help": None}
        else:
            settings = {"default": parameter.default, "help": "default: %(default)s"}
            settings |= _OPTION_TYPES[option_type]
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(flag, **settings)
