"""Tests for stored tables: file layout, overwrites and recovery from interrupted writes."""

from datetime import date
from itertools import count, pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from loanloom.operators.lineage import materialize, scratch_scope
from loanloom.session import run_concurrently, unless_set
from loanloom.sources import files
from loanloom.sources.tables import Layout, Table
from tests.support import get_parquet_mtimes, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2026, month, 15) for month in (1, 2, 3))
ROWS = [("c", JANUARY), ("a", JANUARY), ("b", JANUARY), ("d", FEBRUARY), ("e", None)]


def test_failed_write_preserves_previous_table_state(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    failing_df = spark.range(10).selectExpr(
        "IF(id = 7, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_partition_files_are_range_clustered_and_hot_key_spans_multiple_files(
    spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path / "table"),
        Layout(by_month="due_date", cluster_by=("key", "id")),
    )
    key_expr = "IF(id % 3 = 0, 500, pmod(hash(id), 1000)) AS key"
    table.write(
        spark.range(30_000).selectExpr("id", key_expr, "DATE'2026-01-15' AS due_date")
    )
    keys_per_file = (
        pq.ParquetFile(f"{table.path}/{name}").read()["key"].to_pylist()
        for name in get_parquet_mtimes(table.path)
    )
    key_ranges = sorted((min(keys), max(keys), len(keys)) for keys in keys_per_file)
    assert len(key_ranges) == 8 and all(
        previous[1] <= current[0] for previous, current in pairwise(key_ranges)
    )
    assert (
        sum(low <= 500 <= high for low, high, _ in key_ranges) >= 3
        and max(size for *_, size in key_ranges) < 6000
    )


def test_scratch_scope_deletes_only_data_materialized_within_it(spark):
    def get_directory(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    before_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dirs = [
            get_directory(df)
            for df in run_concurrently(
                spark, materialize, [spark.range(3), spark.range(4)]
            )
        ]
        assert all(directory.exists() for directory in scoped_dirs)
    after_df = materialize(spark.range(3))
    assert not any(directory.exists() for directory in scoped_dirs)
    assert (
        get_directory(before_df).exists()
        and get_directory(after_df).parent == get_directory(before_df).parent
    )


def test_temporary_config_stays_set_until_last_overlapping_context_exits(spark):
    config_key = "spark.loanloom.borrowed"
    first = unless_set(spark, {config_key: "1"})
    second = unless_set(spark, {config_key: "1"})
    first.__enter__(), second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(config_key) == "1"
    second.__exit__(None, None, None)
    assert spark.conf.get(config_key, None) is None


def test_path_resolution_avoids_jvm_package_lookup(spark, tmp_path):
    with patch("py4j.java_gateway.JavaPackage", side_effect=AssertionError):
        assert files.exists(spark, str(tmp_path))
