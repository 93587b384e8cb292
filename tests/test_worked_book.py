"""Test marts and reports against manually calculated values for a synthetic book of three loans.

* ``good``: 1,000 to C1, disbursed on 10 January. Both installments of 500 + 50 are paid on their due dates.
* ``slow``: 2,000 to C1 through a partner, disbursed on 20 January. Its first installment of 1,000 + 100 is paid 5 days
  late. Half of the second, due on 20 March, is paid on 1 April.
* ``lost``: 3,000 to C2, disbursed on 15 January and due on 15 February. It is written off on 20 May, then recovered in
  full on 10 July.
"""

from datetime import date

import pytest

from loanloom import Params, Warehouse
from loanloom.analytics.catalog import REPORTS
from tests.sources import (
    make_assessment,
    parse_timestamp,
    make_customer,
    make_installment,
    make_loan,
    make_movement,
    make_payment,
    make_timestamped_row,
    write_sources,
)
from tests.support import data_dir, collect_sorted_rows

DISBURSEMENT_DATES = {"good": "2026-01-10", "slow": "2026-01-20", "lost": "2026-01-15"}


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    def make_commitment(loan_id, lender_id, nominal, fund_ratio):
        fields = {
            "loan_id": loan_id,
            "lender_account_id": lender_id,
            "nominal": nominal,
            "fund_ratio": fund_ratio,
        }
        return make_timestamped_row("2026-01-05", id=f"{loan_id}/{lender_id}", **fields)

    sources = write_sources(
        tmp_path_factory.mktemp("book"),
        customer_master=[
            make_customer(
                "C1", "2025-12-01", is_borrower=True, email="family@example.com"
            ),
            make_customer("C2", "2025-12-01", is_borrower=True),
            make_customer("F1", "2025-12-01", "company", is_lender=True),
            make_customer(
                "F2", "2025-12-01", is_lender=True, email="family@example.com"
            ),
        ],
        credit_assessment=[
            make_assessment("C1", "2025-12-15", 700),
            make_assessment("C2", "2025-12-15", 500),
        ],
        loan=[
            make_loan("good", "2026-01-01"),
            make_loan("slow", "2026-01-01", "C1", 2000.0),
            make_loan("lost", "2026-01-01", "C2", 3000.0),
        ],
        partner_loan=[
            make_timestamped_row(
                "2026-01-01",
                id="link",
                loan_id="slow",
                partner_id="P1",
                partner_commission_pa=0.0365,
            )
        ],
        loan_movement=[
            *(
                make_movement(loan_id, "disbursed", day)
                for loan_id, day in DISBURSEMENT_DATES.items()
            ),
            make_movement("good", "repaid", "2026-03-10"),
            make_movement("lost", "written_off", "2026-05-20"),
            make_movement("lost", "repaid", "2026-07-10"),
        ],
        fund=[
            make_commitment("good", "F1", 1000.0, 1.0),
            make_commitment("slow", "F1", 1500.0, 0.75),
            make_commitment("slow", "F2", 500.0, 0.25),
        ],
        repayment_schedule=[
            make_installment("good", 1, "2026-02-10", 500, 50),
            make_installment("good", 2, "2026-03-10", 500, 50),
            make_installment("slow", 1, "2026-02-20", 1000, 100),
            make_installment("slow", 2, "2026-03-20", 1000, 100),
            make_installment("lost", 1, "2026-02-15", 3000, 300),
        ],
        repayment=[
            make_payment("G1", "good", "2026-02-10", 550, transfer_id="T"),
            make_payment("G2", "good", "2026-03-10", 550),
            make_payment(
                "S1",
                "slow",
                "2026-02-25",
                1100,
                transfer_id="T",
                posted_at=parse_timestamp("2026-03-07"),
            ),
            make_payment("S2", "slow", "2026-04-01", 550),
            make_payment("L1", "lost", "2026-07-10", 3400, transfer_id="T"),
        ],
    )
    return Warehouse(spark, sources).keep(
        "int_repayment_allocation", "loan_spans", "fact_loan"
    )


def collect_report_rows(warehouse, report_name, *columns):
    return collect_sorted_rows(
        warehouse.apply(REPORTS[report_name]).selectExpr(*columns)
    )


def test_write_off_removes_loan_from_book_and_later_payments_are_recoveries(book):
    principal_columns = (
        f"{prefix}_principal"
        for prefix in ("opening", "added", "repaid", "written_off", "waived", "closing")
    )
    assert collect_report_rows(
        book, "loan_book_rollforward", "month(book_month)", "loans", *principal_columns
    ) == [
        (1, 3, 0, 6000, 0, 0, 0, 6000),
        (2, 3, 6000, 0, 1500, 0, 0, 4500),
        (3, 3, 4500, 0, 500, 0, 0, 4000),
        (4, 2, 4000, 0, 500, 0, 0, 3500),
        (5, 2, 3500, 0, 0, 3000, 0, 500),
        *((month, 1, 500, 0, 0, 0, 0, 500) for month in (6, 7, 8)),
    ]
    assert collect_report_rows(book, "write_off_recoveries", "*") == [
        (date(2026, 5, 1), 1, 1, 3000, 3000, 3400, 1.0)
    ]


@pytest.mark.parametrize("rows", ["sample", "odd"])
def test_closing_balance_matches_delinquency_mart_and_next_opening_balance(
    spark, odd_dir, rows
):
    warehouse = Warehouse(
        spark, data_dir("sf0.01") if rows == "sample" else odd_dir
    ).keep("loan_spans")
    month_end_df = warehouse["mart_delinquency"].filter("is_month_end OR is_latest")
    totals = dict(
        collect_sorted_rows(
            month_end_df.groupBy("year_month_no").sum("outstanding_principal")
        )
    )
    closing_balance = 0
    for month in (
        warehouse.apply(REPORTS["loan_book_rollforward"])
        .orderBy("book_month")
        .collect()
    ):
        assert month.opening_principal == closing_balance
        closing_balance += (
            month.added_principal
            - month.repaid_principal
            - month.written_off_principal
            - month.waived_principal
        )
        assert (
            month.closing_principal
            == closing_balance
            == totals.get(int(f"{month.book_month:%Y%m}"), 0)
        )
    assert closing_balance > 0


def test_repayment_schedule_fact(book):
    columns = (
        "schedule_id",
        "paid_principal",
        "paid_interest",
        "remaining_amount",
        "days_late_to_full_payment",
    )
    assert collect_sorted_rows(book["fact_repayment_schedule"].select(*columns)) == [
        ("good/1", 500, 50, 0, 0),
        ("good/2", 500, 50, 0, 0),
        ("lost/1", 3000, 300, 0, 145),
        ("slow/1", 1000, 100, 0, 5),
        ("slow/2", 500, 50, 550, None),
    ]


def test_loan_performance_mart(book):
    direct, partner = (
        row.asDict()
        for row in book["mart_loan_performance"].orderBy("partner_id").collect()
    )
    expected = {
        "loans_disbursed": (2, 1),
        "loans_fpd": (1, 0),
        "avg_credit_score_at_origination": (600, 700),
        "avg_ticket_size": (2000, 2000),
        "loans_repaid": (2, 0),
        "outstanding_principal": (0, 500),
        "interest_collected": (400, 150),
        "total_collected": (4500, 1650),
        "collection_rate": (1, 0.75),
        "avg_max_dpd": ((0 + 144) / 2, 154),
        "share_30dpd_within_90d": (0.5, 1),
        "fpd_rate": (0.5, 0),
        "avg_lender_count": (0.5, 2),
    }
    assert {name: (direct[name], partner[name]) for name in expected} == expected


def test_customer_360_mart(book):
    borrower_columns = (
        "is_repeat_borrower",
        "current_outstanding_principal",
        "total_paid_amount",
        "max_dpd_ever",
        "current_dpd",
    )
    lender_columns = ("total_committed_amount", "current_exposure_amount")
    assert collect_sorted_rows(
        book["mart_customer_360"].select(
            "customer_id", *borrower_columns, "on_time_repayment_rate", *lender_columns
        )
    ) == [
        ("C1", True, 500, 2750, 154, 154, 0.5, 0, 0),
        ("C2", False, 0, 3400, 144, 0, 0.0, 0, 0),
        ("F1", False, 0, 0, 0, 0, None, 2500, 375),
        ("F2", False, 0, 0, 0, 0, None, 500, 125),
    ]


def test_lender_partner_and_transfer_reports(book):
    assert collect_report_rows(
        book, "lender_portfolio", "lender_customer_id", "loans", "npl_exposure_amount"
    ) == [
        ("F1", 2, 375),
        ("F2", 1, 125),
    ]
    assert collect_report_rows(
        book,
        "related_party_funding",
        "loan_id",
        "related_commitments",
        "related_amount",
    ) == [("slow", 1, 500)]
    commissions = dict(
        collect_report_rows(
            book, "partner_commission_accrual", "month(accrual_month)", "commission"
        )
    )
    assert [commissions[1], commissions[2]] == pytest.approx(
        [12 * 0.2, 24 * 0.2 + 4 * 0.1]
    )
    columns = (
        "payments",
        "loans",
        "installments",
        "transfer_amount",
        "overpaid_amount",
    )
    assert collect_report_rows(book, "transfer_reconstruction", *columns) == [
        (3, 3, 3, 5050, 100)
    ]


@pytest.mark.parametrize(
    "as_of", [date(2026, 8, 21), date(2027, 12, 31), date(2028, 1, 1)]
)
def test_maturity_ladder_includes_open_installment_beyond_default_calendar(book, as_of):
    warehouse = book.variant(Params(as_of=as_of))
    assert collect_report_rows(warehouse, "maturity_ladder", "*") == [
        (None, "90+", 1, 550)
    ]
    assert warehouse["dim_date"].selectExpr("max(date_day)").first()[0] == date(
        max(as_of.year, 2027), 12, 31
    )
