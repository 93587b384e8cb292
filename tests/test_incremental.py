"""Tests that incremental jobs match a full rebuild, rewrite only the affected data and are idempotent."""

from dataclasses import replace
from datetime import date

import pytest

from loanloom import Params, Warehouse
from loanloom.definitions import build_standalone_sql
from loanloom.incremental.payments import (
    append_payments,
    payment_ledger,
    validate_payments,
)
from loanloom.models.repayments import FLAG_COLUMNS
from loanloom.quality.reports import verdict
from tests.sources import (
    make_installment,
    make_loan,
    make_payment,
    write_sources,
)
from tests.support import (
    assert_tables_equal,
    get_parquet_mtimes,
    collect_sorted_rows,
    run_sql,
)

ON_HOLD_AS_WRITTEN_OFF = ("on hold", "written_off", 8, True, False)


def assert_matches_full_rebuild(warehouse, tables):
    """Assert that stored tables match a full rebuild from their SQL, with ``ON_HOLD_AS_WRITTEN_OFF`` applied."""
    code_lookup_sql = """SELECT * FROM main.code_lookup
        UNION ALL VALUES ('status_map', 'on hold', 'written_off', NULL, 8, true, false, NULL, NULL)"""
    for name in tables:
        expected = run_sql(
            warehouse.source_dir,
            build_standalone_sql(name, warehouse.params, code_lookup=code_lookup_sql),
        )
        assert_tables_equal(warehouse.table(name).read().drop(*FLAG_COLUMNS), expected)


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the test warehouse so that it picks up newly added source files."""
    return lambda params=Params(): Warehouse(
        spark, str(tmp_path), str(tmp_path / "output"), params
    )


def test_append_payments_never_reallocates_or_duplicates_existing_payments(
    open_warehouse, tmp_path
):
    write_sources(
        tmp_path,
        repayment_schedule=[
            make_installment("L", 1, "2026-05-01", 100),
            make_installment("L", 2, "2026-06-01", 100),
        ],
        repayment=[
            make_payment("on-time", "L", "2026-06-01", 130),
            make_payment("late", "L", "2026-04-01", 90),
        ],
    )
    warehouse = open_warehouse()
    ledger = payment_ledger(warehouse)
    append_payments(warehouse, warehouse["repayment"].filter("id = 'on-time'"), 1)
    first_batch_mtimes = get_parquet_mtimes(ledger.path)
    for batch_no in (2, 2, 3):
        append_payments(warehouse, warehouse["repayment"], batch_no)

    assert collect_sorted_rows(
        ledger.read().select(
            "batch_no", "repayment_id", "installment_no", "allocated_amount"
        )
    ) == [
        (1, "on-time", 1, 100),
        (1, "on-time", 2, 30),
        (2, "late", None, 20),
        (2, "late", 2, 70),
    ]
    assert first_batch_mtimes.items() <= get_parquet_mtimes(ledger.path).items()


def test_quarantined_payments_keep_all_columns(open_warehouse, tmp_path):
    orphan_payment = make_payment("stray", "nobody", "2026-05-01", 5, transfer_id="X")
    payments = [make_payment("P", "L", "2026-05-01", 5), orphan_payment, orphan_payment]
    write_sources(tmp_path, loan=[make_loan("L", "2026-01-01")], repayment=payments)
    for _ in range(2):
        accepted, quarantined = validate_payments(open_warehouse())
    assert collect_sorted_rows(accepted.select("id")) == [("P",)]
    assert [row.asDict() for row in quarantined.collect()] == [
        {
            **orphan_payment,
            "payment_channel": None,
            "outcome": "unknown_loan",
            "copies": 2,
        }
    ]
