"""Lender holdings and cash flows. The data can be heavily skewed by lender, so these reports use plain aggregations."""

from pyspark.sql import DataFrame

from loanloom.functions import NPL_DAYS, exprs, month_start, sum_or_zero
from loanloom.models.funding import EXPOSURE, with_loan_columns
from loanloom.models.loans import join_on_loan_id
from loanloom.operators.joins import lookup_join
from loanloom.sources.skew import SourceSkew

# HyperLogLog sketches use 2^14 buckets, giving a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def portfolio(
    stg_fund: DataFrame,
    loan_positions: DataFrame,
    loan_arrears_summary: DataFrame,
    skew: SourceSkew,
) -> DataFrame:
    """Compute each lender's commitments, exposure, non-performing exposure and borrower concentration.

    ``concentration_index`` is the Herfindahl index of exposure across borrowers.
    """
    loans = join_on_loan_id(loan_positions, loan_arrears_summary).selectExpr(
        "loan_id",
        "borrower_customer_id",
        "outstanding_principal",
        f"current_dpd > {NPL_DAYS} AS is_npl",
    )
    commitments = with_loan_columns(stg_fund, loans, skew).selectExpr(
        "*", f"{EXPOSURE} AS exposure"
    )
    by_borrower = commitments.groupBy("lender_customer_id", "borrower_customer_id").agg(
        *exprs(
            "count(*) AS commitments",
            "count(DISTINCT loan_id) AS loans",
            "sum(committed_amount) AS committed_amount",
            "sum(exposure) AS current_exposure_amount",
            "sum(IF(is_npl, exposure, NULL)) AS npl_exposure_amount",
            "CAST(sum(IF(exposure > 0, exposure, NULL)) AS DOUBLE) AS at_stake",
        )
    )
    measures = (
        "commitments",
        "loans",
        "committed_amount",
        "current_exposure_amount",
        "npl_exposure_amount",
    )
    return by_borrower.groupBy("lender_customer_id").agg(
        *exprs(
            *(f"{sum_or_zero(name)} AS {name}" for name in measures),
            "max(at_stake) / sum(at_stake) AS top_borrower_share",
            "sum(at_stake * at_stake) / power(sum(at_stake), 2) AS concentration_index",
        )
    )


def cash_distribution(
    stg_fund: DataFrame, int_repayment_allocation: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Compute each lender's monthly pro rata share of the principal and interest collected on their loans.

    Before the join, collections are aggregated by loan and month, and shares by loan and lender. Each share therefore
    fans out to one row per month with payments, rather than one row per payment.
    """
    collected = (
        int_repayment_allocation.filter("schedule_id IS NOT NULL")
        .groupBy(*exprs("loan_id", f"{month_start('paid_date')} AS paid_month"))
        .agg(
            *exprs(
                *(
                    f"{sum_or_zero(f'allocated_{part}')} AS {part}"
                    for part in ("principal", "interest")
                )
            )
        )
    )
    by_loan_and_lender = stg_fund.filter("fund_ratio > 0").groupBy(
        "loan_id", "lender_customer_id"
    )
    shares = by_loan_and_lender.agg(*exprs("CAST(sum(fund_ratio) AS DOUBLE) AS share"))
    joined = lookup_join(
        shares,
        collected,
        "loan_id",
        skew.hot_keys(fund="loan_id"),
        salt="lender_customer_id",
        how="inner",
    )
    return joined.groupBy("lender_customer_id", "paid_month").agg(
        *exprs(
            "count(*) AS paying_loans",
            "sum(share * principal) AS principal_received",
            "sum(share * interest) AS interest_received",
        )
    )


def active_lenders(fund: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate distinct lenders and loans per month, and distinct lenders over a trailing window.

    A single pass builds monthly HyperLogLog sketches, which are unaffected by duplicate rows. The trailing count merges
    these sketches instead of rescanning the commitments.
    """
    monthly_sketches = fund.groupBy(
        *exprs(f"{month_start('CAST(created_at AS DATE)')} AS month")
    ).agg(
        *exprs(
            f"hll_sketch_agg(xxhash64(lender_account_id), {_HLL_LG_CONFIG_K}) AS lender_sketch",
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(loan_id), {_HLL_LG_CONFIG_K})) AS loans",
        )
    )
    windows = monthly_sketches.selectExpr(
        "*", f"explode(sequence(0, {trailing_months - 1})) AS age"
    )
    merged = windows.groupBy(*exprs("add_months(month, age) AS funded_month")).agg(
        *exprs(
            "max(hll_sketch_estimate(lender_sketch)) FILTER (WHERE age = 0) AS lenders",
            "max(loans) FILTER (WHERE age = 0) AS loans",
            f"hll_sketch_estimate(hll_union_agg(lender_sketch)) AS lenders_{trailing_months}m",
        )
    )
    return merged.filter("loans IS NOT NULL")


def dominant_lenders(fund: DataFrame, least_percent: int = 1) -> DataFrame:
    """Return the lenders that account for at least ``least_percent`` percent of a quarter's commitments.

    Counts are exact, since exact counting is cheap compared with the shuffle already needed for deduplication.
    At most ``100 / least_percent`` lenders can qualify, so each map task emits only that many per quarter.
    """
    commitments = fund.selectExpr(
        "id",
        "lender_account_id",
        "trunc(CAST(created_at AS DATE), 'QUARTER') AS funded_quarter",
    ).distinct()
    counts = commitments.groupingSets(
        [["funded_quarter", "lender_account_id"], ["funded_quarter"]],
        "funded_quarter",
        "lender_account_id",
    ).agg(
        *exprs(
            "count(*) AS estimated_commitments",
            "grouping(lender_account_id) = 1 AS is_total",
        )
    )
    # Rank each quarter's total row ahead of its lender rows.
    window = (
        "PARTITION BY funded_quarter ORDER BY is_total DESC, estimated_commitments DESC"
    )
    top_lenders = counts.selectExpr(
        "*", f"row_number() OVER ({window}) AS place"
    ).filter(f"place <= {100 // least_percent + 1}")
    return (
        top_lenders.selectExpr(
            "*", f"first(estimated_commitments) OVER ({window}) AS quarter_commitments"
        )
        .filter(
            f"NOT is_total AND estimated_commitments * 100 >= quarter_commitments * {least_percent}"
        )
        .drop("is_total", "place")
    )
