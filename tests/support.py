"""Helpers for building small inputs and comparing tables."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.sources.tables import (
    SCHEMAS,
    create_small_dataframe,
    get_table_path,
    replace_nan_with_null,
)


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame. ``schema`` is DDL or an input table name; short rows are padded with nulls."""
    schema = SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(schema).names
    return replace_nan_with_null(
        create_small_dataframe(
            spark, [dict(zip(column_names, row, strict=False)) for row in rows], schema
        )
    )


def write_table(
    folder: Path, name: str, rows: list[tuple] | pa.Table, file_name: str = "part-0"
) -> None:
    """Add a Parquet file to one of the input tables in ``folder``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        )
    table_dir = Path(get_table_path(str(folder), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{file_name}.parquet")


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual, expected = _sort_table(actual, float_columns), _sort_table(
        expected, float_columns
    )
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {name} differ"
        if pa.types.is_list(actual_col.type) and pa.types.is_floating(
            actual_col.type.value_type
        ):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"the lengths of {name} differ"
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls in {name} differ"
        if pa.types.is_floating(actual_col.type):
            actual_col, expected_col = (
                column.cast(pa.float64()).fill_null(0).to_numpy()
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            raise AssertionError(
                f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )


def _sort_table(arrow_table: pa.Table, float_columns: list[str]) -> pa.Table:
    exact_columns = [
        field.name
        for field in arrow_table.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    return arrow_table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def to_sorted_pandas(data: DataFrame | pa.Table, *order: str) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by the ``order`` columns."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return data.to_pandas().sort_values(list(order), ignore_index=True)
