"""Test helpers for locating test data and comparing Spark results with reference SQL."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.sources.schemas import SOURCE_SCHEMAS, source_path


def data_dir(scale: str) -> str:
    """Return the source data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_path(source_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by value for a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.num_rows == expected.num_rows
    # A safe cast raises instead of silently losing data.
    expected = pa.table(
        {
            field.name: expected[field.name].cast(field.type, safe=True)
            for field in actual.schema
        }
    )
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_equal(
                    actual_value, expected_value
                ), f"{name} should be {expected_value} in {actual.slice(i, 1).to_pylist()}"


def assert_schema(name: str, result: DataFrame) -> None:
    """Assert that a job's result has the schema its consumers rely on, if pinned in ``result_schemas.txt``."""
    expected_schemas = dict(
        line.split(": ")
        for line in Path(__file__)
        .with_name("result_schemas.txt")
        .read_text()
        .splitlines()
    )
    if name in expected_schemas:
        assert result.dtypes == [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(expected_schemas[name])
        ]


def get_parquet_mtimes(root: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet part file under ``root`` to its modification time."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in Path(root).rglob("part-*.parquet")
    }


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (0,) if x is None else (1, x) if x == x else (2,) for x in row
        ],
    )
