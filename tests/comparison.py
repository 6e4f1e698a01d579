"""Helpers for comparing a Spark result against a reference SQL query."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swelter.sources.tables import SCHEMAS, table_path

# These columns are rounded or copied, so they must match exactly. Float sums are order-dependent.
EXACT_MATCH_COLUMNS = {
    "heat_index",
    "corrected_index",
    "temp_mean",
    "temp_min",
    "temp_max",
    "humidity",
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if os.path.exists(path := table_path(data_dir, name)):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.read_parquet(files).create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name}"
            tol = 0 if field.name in EXACT_MATCH_COLUMNS else 1e-9
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tol, atol=tol, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            diff_rows = [
                table.slice(row_idx, 1).to_pylist() for table in (actual, expected)
            ]
            raise AssertionError(
                f"{field.name} differs: {diff_rows[0]} instead of {diff_rows[1]}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
