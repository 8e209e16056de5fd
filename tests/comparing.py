"""Helpers for running SQL over a directory of Parquet tables and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from pixelspark.plans import expand_sql_fragments


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(expand_sql_fragments(sql)).to_arrow_table()


def query_columns(data_dir, sql):
    """Run a query and return its columns as NumPy arrays; list columns become matrices."""
    return as_arrays(run_sql(data_dir, sql))


def collect_sorted(df, *keys):
    return as_arrays(df.toArrow().sort_by([(key, "ascending") for key in keys]))


def as_arrays(table):
    def convert(column):
        return (
            np.array(column.to_pylist(), float)
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )

    return {name: convert(table[name]) for name in table.column_names}


def parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def assert_close(actual, expected, name=""):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), 1e-7, 1e-9, err_msg=name
    )


def assert_same_rows(df, expected):
    """Assert that column names, types and rows match, with a tolerance for floats. Null and NaN are distinct."""
    actual = df if isinstance(df, pa.Table) else df.toArrow()
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    scalars = [field for field in actual.schema if not pa.types.is_list(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(scalars, key=lambda field: pa.types.is_floating(field.type))
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(order), expected.sort_by(order)
    ):
        actual_col = actual_col.combine_chunks()
        expected_col = expected_col.combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            assert_close(
                actual_col.to_numpy(zero_copy_only=False),
                expected_col.to_numpy(zero_copy_only=False),
                name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _type_name(data_type):
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
