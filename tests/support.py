"""Helpers for comparing Spark results with DuckDB and building small test tables."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.sources.tables import SCHEMAS


def data_folder(scale: str) -> str:
    """Return the folder of generated tables for a scale factor such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as a Parquet file with the schema of the input table `name`. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run SQL in an in-memory DuckDB over the input tables in `folder`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    table = actual.toArrow()
    assert _column_types(table) == _column_types(expected)
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(table), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple]:
    types = (
        dtype.value_type if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
