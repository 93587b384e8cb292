"""Tests that checks batched into a single pass report the same violation counts as when run individually."""

from datetime import date

import pytest

from loanloom import Warehouse
from loanloom.operators.skew import HOT_KEY_ROWS_SETTING
from loanloom.quality.checks import (
    RowRule,
    UniqueKey,
    materialize_for_checks,
    run_checks,
)
from tests.sources import make_payment, write_sources
from tests.support import assert_tables_equal


@pytest.mark.parametrize("hot_key_rows", [6, 100_000], ids=["hot keys", "none"])
def test_materializing_event_table_writes_only_rows_with_duplicates(
    spark, tmp_path, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    payments = [make_payment(f"P{i}", "L", "2026-08-19", i) for i in range(100)]
    source_dir = write_sources(tmp_path, repayment=payments + payments[:3] * 4)
    materialized_df = Warehouse(spark, source_dir).keep("stg_repayment")[
        "stg_repayment"
    ]
    assert_tables_equal(materialized_df, Warehouse(spark, source_dir)["stg_repayment"])
    stored_dfs = [
        spark.read.parquet(path)
        for path in materialized_df.inputFiles()
        if source_dir not in path
    ]
    assert sum(df.count() for df in stored_dfs if "repayment_id" in df.columns) == 3


def test_model_read_only_by_checks_is_pruned_to_checked_columns(spark, tmp_path):
    checks = [
        UniqueKey("one_each", "fact_repayment", ("repayment_allocation_key",)),
        RowRule(
            "no_overpayment",
            "fact_repayment",
            "is_overpayment AND allocated_amount > 0",
        ),
    ]
    source_dir = write_sources(
        tmp_path, repayment=[make_payment("P", "L", "2026-08-19", 400)]
    )
    warehouse = materialize_for_checks(Warehouse(spark, source_dir), checks)
    assert warehouse["fact_repayment"].columns == [
        "repayment_allocation_key",
        "allocated_amount",
        "is_overpayment",
    ]
    assert [result.violations for result in run_checks(warehouse, checks)] == [0, 1]
