"""Helpers for building small input tables in tests."""

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swelter.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
ABSENT = object()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts (missing keys become null)."""
    types = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Append rows to each named table in ``folder`` as a new Parquet part file."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_no = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), table_dir / f"part-{part_no}.parquet"
        )
    return str(folder)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_daily_summary(**changes) -> dict:
    """Build a daily summary payload. Defaults give an imputed mean of 26.5 and heat index of 28.04."""
    defaults = {
        "TEMP_MED": None,
        "TEMP_MIN": "22",
        "TEMP_MAX": "31",
        "UMID_MED": "70",
        "DT_MEDICAO": "2024-01-15",
        "DC_NOME": "RECIFE",
    }
    return {
        name: value
        for name, value in (defaults | changes).items()
        if value is not ABSENT
    }


def envelope(station_code: str = "A1", **changes) -> str:
    return json.dumps({station_code: make_daily_summary(**changes)})


def record(sequence_no: int, value: str, arrived_at: str = "2024-01-16 10:00") -> tuple:
    return sequence_no, "shard-0", "1", parse_utc(arrived_at), value
