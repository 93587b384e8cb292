"""Lender commitments and exposure."""

from pyspark.sql import DataFrame

from loanloom.functions import exprs, literal
from loanloom.models.customers import with_customer_version
from loanloom.models.repayments import BORROWER_KEY, select_loan_terms
from loanloom.operators.asof import Events
from loanloom.operators.dedupe import drop_copies
from loanloom.operators.joins import lookup_join
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

# A commitment's share of its loan's outstanding principal.
EXPOSURE = "CAST(try_multiply(coalesce(outstanding_principal, 0), fund_ratio) AS DECIMAL(38, 6))"


def with_loan_columns(
    commitments: DataFrame, loans: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Left join loan columns onto commitments, leaving nulls where no loan matches."""
    return lookup_join(
        commitments, loans, "loan_id", skew.hot_keys(fund="loan_id"), salt="fund_id"
    )


def fact_funding(
    base_fund: DataFrame,
    stg_fund_record: DataFrame,
    dim_customer: DataFrame,
    fact_loan: DataFrame,
    params: Params,
    skew: SourceSkew,
    for_writing: bool = False,
) -> DataFrame:
    """Return one row per commitment, with the lender version at funding time, the settled amount and the exposure.

    With ``for_writing``, the output is range-partitioned by lender. The lender lookup then runs last and shares that
    shuffle, unless a customer has enough versions to be a hot key.
    """
    settled = (
        stg_fund_record.filter("is_settled")
        .groupBy("fund_id")
        .agg(*exprs("sum(amount) AS settled_amount"))
    )
    hot_lenders = skew.hot_customers(fund="lender_account_id")
    term_columns = ("loan_type_id", "partner_id", "grade", "disbursement_cohort")
    loans = select_loan_terms(
        fact_loan, *term_columns, "current_status_name", "outstanding_principal"
    )

    def with_lender_key(df: DataFrame, range_partition: bool = False) -> DataFrame:
        events = Events(
            df,
            key="lender_customer_id",
            time="funded_at",
            row_id="fund_id",
            has_copies=not range_partition,
        )
        return with_customer_version(
            events, dim_customer, "lender_customer_key", hot_lenders, range_partition
        )

    def with_amounts(df: DataFrame) -> DataFrame:
        return with_loan_columns(df.join(settled, "fund_id", "left"), loans, skew)

    if for_writing and not skew.hot_customers():
        deduplicated = drop_copies(
            base_fund, "fund_id", "lender_customer_id", hot_lenders, for_keeping=True
        )
        commitments = with_lender_key(with_amounts(deduplicated), range_partition=True)
    else:
        commitments = with_amounts(with_lender_key(base_fund))
        commitments = (
            commitments.repartitionByRange("lender_customer_id", "fund_id")
            if for_writing
            else commitments
        )
    return commitments.selectExpr(
        "fund_id",
        "loan_id",
        "lender_customer_id",
        "lender_customer_key",
        BORROWER_KEY,
        *term_columns,
        "funded_at",
        "CAST(funded_at AS DATE) AS funded_date",
        "fund_status",
        "committed_amount",
        "fund_ratio",
        "coalesce(settled_amount, 0) AS settled_amount",
        f"coalesce(settled_amount, 0) >= committed_amount - {literal(params.tolerance)} AS is_fully_settled",
        "current_status_name AS loan_status_name",
        "current_status_name = 'disbursed' AS is_loan_active",
        f"{EXPOSURE} AS current_exposure_amount",
        "source_updated_at",
    )
