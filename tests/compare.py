"""Compare a job's result with its equivalent SQL."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.equivalent_sql import sql_for, with_shared_relations


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(pattern)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: Path) -> list[tuple]:
    """Run a SQL statement that may reference the shared relations and return its rows."""
    return list(
        zip(*run_sql(with_shared_relations(statement), data_dir).to_pydict().values())
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    if isinstance(value, float):
        value = float(f"{value:.7g}")
    return value is not None, value


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_equals_sql(result_df: DataFrame, job: Callable, data_dir: Path) -> None:
    """Assert that the schema and rows match the job's equivalent SQL run against `data_dir`."""
    expected = run_sql(sql_for(job), data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(result_df, zip(*expected.to_pydict().values()))
