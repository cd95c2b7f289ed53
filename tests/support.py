"""Helpers for building inputs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_sample_data_path(scale_factor: str) -> Path:
    """Return the sample dataset directory for a scale factor, such as ``sf0.001``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


def to_arrow_table(records: Iterable[tuple], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table using a Spark schema."""
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def run_sql(sql: str, folder: Path) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, registering each Parquet file in ``folder`` as a view named after it."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return duckdb.from_arrow(connection.sql(sql).to_arrow_table())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return [row[0] for row in rows(df, column)]


def count_row_occurrences(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-10, 1e-12, err_msg=name
        )
