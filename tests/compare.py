"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.sql_definitions import prepend_common_terms


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def select(sql: str, data_dir: str):
    """Run a query that may use the shared CTEs, such as ``valid``; return a pandas DataFrame."""
    return run_duckdb_query(prepend_common_terms(sql), data_dir).to_pandas()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_tables(actual_df.toArrow(), run_duckdb_query(sql, data_dir))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, allowing for float rounding in sums."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            first_mismatch = next(
                (a, b) for a, b in row_pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(
                "{} differs:\n{}\n{}".format(field.name, *first_mismatch)
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
