"""Helpers for running reference SQL queries in DuckDB and comparing result tables."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from linkfield.plans import discover_queries
from linkfield.sources.tables import SCHEMAS


def get_sql_by_query_name() -> dict[str, str]:
    """Map query names to their reference SQL, if defined as a matching uppercase constant in `<module>_sql`."""
    sql_by_name = {}
    for name, query in discover_queries().items():
        if sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            sql_by_name[name] = sql
    return sql_by_name


def run_sql(data_dir: str | Path, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert actual_col.type.value_type == expected_col.type.value_type, name
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-13, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), actual_col.combine_chunks().diff(
                expected_col.combine_chunks()
            )[:500]
