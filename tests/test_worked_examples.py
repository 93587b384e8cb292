"""Test small scenarios against manually calculated results."""

from datetime import date

import pytest

from loanloom import Params, Warehouse
from loanloom.analytics import payments
from tests.sources import (
    make_assessment,
    parse_timestamp,
    make_customer,
    make_installment,
    make_loan,
    make_movement,
    make_payment,
    write_sources,
)
from tests.support import collect_sorted_rows


def test_rescoring_creates_customer_versions_and_loans_reference_effective_version(
    spark, tmp_path
):
    sources = write_sources(
        tmp_path,
        customer_master=[
            make_customer("C1", "2025-01-10 07:00", name="Ana"),
            make_customer("C1", "2025-02-01", name="Ana "),
        ],
        credit_assessment=[
            make_assessment("C1", "2025-06-01", 610),
            make_assessment("C1", "2026-01-15", 655),
        ],
        loan=[
            make_loan("early", "2024-12-01"),
            make_loan("at-rescore", "2025-06-01"),
            make_loan("orphan", "2025-06-01", "C9"),
        ],
    )
    warehouse = Warehouse(spark, sources)
    versions_df = warehouse["dim_customer"].filter("customer_id = 'C1'")
    assert collect_sorted_rows(
        versions_df.select(
            "customer_key", "credit_score", "valid_from", "valid_to", "is_current"
        )
    ) == [
        (
            "C1#1",
            None,
            parse_timestamp("2025-01-10"),
            parse_timestamp("2025-06-01"),
            False,
        ),
        (
            "C1#2",
            610,
            parse_timestamp("2025-06-01"),
            parse_timestamp("2026-01-15"),
            False,
        ),
        (
            "C1#3",
            655,
            parse_timestamp("2026-01-15"),
            parse_timestamp("9999-12-31"),
            True,
        ),
    ]
    keys_df = warehouse["fact_loan"].select("loan_id", "borrower_customer_key")
    assert dict(collect_sorted_rows(keys_df)) == {
        "early": "C1#1",
        "at-rescore": "C1#2",
        "orphan": "UNKNOWN#1",
    }


@pytest.fixture
def late_payer(tmp_path):
    """Write a loan with two installments of 550: the first paid on time, the second late, in two parts and overpaid by 20."""
    return write_sources(
        tmp_path,
        loan=[make_loan("L", "2026-03-30")],
        loan_movement=[
            make_movement("L", "disbursed", "2026-04-01"),
            make_movement("L", "repaid", "2026-06-15 18:00"),
        ],
        repayment_schedule=[
            make_installment("L", 1, "2026-05-01", 500, 50),
            make_installment("L", 2, "2026-06-01", 500, 50),
        ],
        repayment=[
            make_payment("P1", "L", "2026-05-01", 550),
            make_payment("P2", "L", "2026-06-05", 220),
            make_payment("P3", "L", "2026-06-14 17:00", 350),
        ],
    )


def test_payments_are_allocated_to_oldest_installment_first(spark, late_payer):
    fact_df = Warehouse(spark, late_payer)["fact_repayment"]
    assert collect_sorted_rows(
        fact_df.select(
            "repayment_allocation_key",
            "allocated_amount",
            "allocated_principal",
            "days_late",
        )
    ) == [
        ("P1#1", 550, 500, 0),
        ("P2#2", 220, 200, 4),
        ("P3#2", 330, 300, 14),
        ("P3#over", 20, 0, None),
    ]


def test_partial_payment_reduces_arrears_but_not_days_past_due(spark, late_payer):
    arrears_df = Warehouse(spark, late_payer)["loan_daily_arrears"]
    columns = (
        "snapshot_date",
        "outstanding_principal",
        "overdue_amount",
        "days_past_due",
    )
    arrears_by_date = {
        day.isoformat(): values
        for day, *values in collect_sorted_rows(arrears_df.select(*columns))
    }
    assert (min(arrears_by_date), max(arrears_by_date), len(arrears_by_date)) == (
        "2026-04-01",
        "2026-06-16",
        77,
    )
    assert arrears_by_date["2026-06-01"] == [500, 550, 0]
    assert arrears_by_date["2026-06-02"] == [500, 550, 1]
    assert arrears_by_date["2026-06-14"] == [300, 330, 13]
    assert arrears_by_date["2026-06-15"] == [0, 0, 0]


@pytest.mark.parametrize(
    ("local", "first_repaid_day"),
    [(False, date(2026, 6, 15)), (True, date(2026, 6, 16))],
)
def test_daily_status_changes_on_utc_or_local_date_as_configured(
    spark, late_payer, local, first_repaid_day
):
    snapshot_df = Warehouse(spark, late_payer, params=Params(local_status_date=local))[
        "fact_loan_daily_snapshot"
    ]
    assert (
        snapshot_df.filter("status_name = 'repaid'")
        .selectExpr("min(snapshot_date)")
        .first()[0]
        == first_repaid_day
    )


def test_reversals_are_netted_against_latest_payments_before_allocation(
    spark, tmp_path
):
    repayments = [
        make_payment("first", "L", "2026-05-01", 100, transfer_id="X"),
        make_payment("second", "L", "2026-05-02", 100, transfer_id="X"),
        make_payment("undo", "L", "2026-04-01", -130, transfer_id="X"),
        make_payment("stray", "L", "2026-05-03", -40, transfer_id="Y"),
        make_payment("cash", "L", "2026-05-04", 10),
        make_payment("undo-cash", "L", "2026-05-05", -10),
    ]
    warehouse = Warehouse(spark, write_sources(tmp_path, repayment=repayments))
    netted_warehouse = warehouse.variant(
        base_repayment=warehouse.apply(payments.payments_kept)
    )
    allocated_df = netted_warehouse["int_repayment_allocation"].select(
        "repayment_id", "allocated_amount"
    )
    assert collect_sorted_rows(allocated_df) == [("cash", 10), ("first", 70)]
    unabsorbed_df = warehouse.apply(payments.unabsorbed_reversals)
    assert collect_sorted_rows(unabsorbed_df) == [
        ("L", None, "undo-cash", 10, 10),
        ("L", "Y", None, 40, 40),
    ]
