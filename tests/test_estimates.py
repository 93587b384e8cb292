"""Tests that sketch estimates stay within their error bounds and computed yields match a reference solver."""

import math
from collections import defaultdict

import pytest

from loanloom.analytics import lenders, queries
from loanloom.definitions import build_standalone_sql
from tests.support import data_dir, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def source_dir(request, odd_dir):
    return data_dir("sf0.01") if request.param == "sample" else odd_dir


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    exact = run_sql(
        source_dir,
        """WITH months AS (SELECT *, date_trunc('month', created_at)::DATE AS month FROM fund)
        SELECT month, count(DISTINCT lender_account_id), count(DISTINCT loan_id), (
            SELECT count(DISTINCT lender_account_id) FROM months
            WHERE date_diff('month', month, m.month) BETWEEN 0 AND 11
        )
        FROM months m GROUP BY month""",
    )
    estimated = queries.approx_active_lenders(spark, source_dir)
    for (month, *estimates), (expected_month, *counts) in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert month == expected_month and estimates == pytest.approx(counts, rel=0.05)


def test_distinct_counts_stay_accurate_in_sketch_estimation_mode(spark):
    fund = spark.range(390_000).selectExpr(
        "CAST(add_months(DATE'2025-01-01', id DIV 30000) AS TIMESTAMP_NTZ) AS created_at",
        "CAST(id - id DIV 30000 * 20000 AS STRING) AS lender_account_id",
        "CAST(id DIV 2 AS STRING) AS loan_id",
    )
    assert collect_sorted_rows(lenders.active_lenders(fund))[-1][1:] == pytest.approx(
        (30_000, 15_000, 140_000), rel=0.05
    )


def test_realised_yields_match_bisection_reference(spark, source_dir):
    receipts_sql = """SELECT loan_id, nominal_loan, greatest(paid_date - disbursed_date, 1), paid_amount
        FROM loan_lifecycle JOIN stg_repayment USING (loan_id)
        WHERE nominal_loan > 0 AND paid_amount > 0 AND disbursed_at IS NOT NULL AND closed_at IS NOT NULL"""
    cash_flows = defaultdict(list)
    for loan_id, principal, days, amount in collect_sorted_rows(
        run_sql(source_dir, build_standalone_sql("receipts", receipts=receipts_sql))
    ):
        cash_flows[loan_id, principal].append((days, amount))

    def solve_yield(principal, payments):
        low, high = -1e5, 1e5
        for _ in range(80):
            rate = (low + high) / 2
            present_value = sum(
                float(amount) * math.exp(min(-rate * days / 365, 600))
                for days, amount in payments
            )
            low, high = (rate, high) if present_value > principal else (low, rate)
        return pytest.approx(rate, rel=1e-8, abs=1e-10)

    assert cash_flows and collect_sorted_rows(
        queries.loan_realised_yield(spark, source_dir)
    ) == [
        (
            loan_id,
            len(payments),
            sum(amount for _, amount in payments),
            solve_yield(principal, payments),
        )
        for (loan_id, principal), payments in cash_flows.items()
    ]
