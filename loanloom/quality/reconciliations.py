"""Reconciliation checks across models and across rows of a single model."""

from pyspark.sql import DataFrame

from loanloom.functions import exprs, literal, sum_or_zero
from loanloom.operators.joins import lookup_join
from loanloom.operators.measures import Lag
from loanloom.operators.scans import scan
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew


def allocation_differences(
    stg_repayment: DataFrame, int_repayment_allocation: DataFrame, params: Params
) -> DataFrame:
    """Return loans whose transferred and allocated totals differ by more than the tolerance."""
    transferred = stg_repayment.groupBy("loan_id").agg(
        *exprs("sum(paid_amount) AS transferred")
    )
    allocated = int_repayment_allocation.groupBy("loan_id").agg(
        *exprs("sum(allocated_amount) AS allocated")
    )
    joined = transferred.join(allocated, "loan_id", "full")
    return joined.selectExpr(
        "*", "coalesce(transferred, 0) - coalesce(allocated, 0) AS difference"
    ).filter(f"abs(difference) > {literal(params.tolerance)}")


def snapshot_against_fact(
    fact_loan_daily_snapshot: DataFrame, fact_loan: DataFrame, params: Params
) -> DataFrame:
    """Compare each active loan's outstanding principal between the reporting date's snapshot and the loan fact."""
    snapshot = fact_loan_daily_snapshot.filter(
        f"snapshot_date = {literal(params.as_of)}"
    ).selectExpr("loan_id", "outstanding_principal AS snapshot_outstanding")
    active_loans = fact_loan.filter("current_status_name = 'disbursed'").selectExpr(
        "loan_id", "outstanding_principal AS fact_outstanding"
    )
    difference = "snapshot_outstanding - fact_outstanding"
    return snapshot.join(active_loans, "loan_id").selectExpr(
        "*",
        f"{difference} AS difference",
        f"abs({difference}) <= {literal(params.tolerance)} AS is_passed",
    )


def open_installments_of_repaid_loans(
    fact_repayment_schedule: DataFrame,
    fact_loan: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Return installments whose remaining amount exceeds the tolerance on loans marked as repaid."""
    open_installments = fact_repayment_schedule.filter(
        f"remaining_amount > {literal(params.tolerance)}"
    )
    repaid_loans = fact_loan.filter("current_status_name = 'repaid'").select("loan_id")
    hot_keys = skew.hot_keys(repayment_schedule="loan_id")
    return lookup_join(
        open_installments,
        repaid_loans,
        "loan_id",
        hot_keys,
        salt="schedule_id",
        how="left_semi",
    )


def version_links(dim_customer: DataFrame, skew: SourceSkew) -> DataFrame:
    """Return all customer versions, flagging as ``is_broken`` any that don't start where the previous one ends."""
    versions = dim_customer.selectExpr(
        "customer_id", "sequence_no", "valid_from", "valid_to", "is_current"
    )
    lagged = scan(
        versions,
        ["customer_id"],
        ["sequence_no"],
        skew.hot_customers(),
        before=Lag("struct(valid_to)"),
    )
    return lagged.selectExpr(
        *versions.columns,
        "before IS NOT NULL AND NOT before.valid_to <=> valid_from AS is_broken",
    )


def version_audit(dim_customer: DataFrame, skew: SourceSkew) -> DataFrame:
    """Check per customer that validity periods are contiguous and exactly one version is current."""
    counts = (
        "count(*) AS version_rows",
        "count_if(is_current) AS current_rows",
        "count_if(is_broken) AS broken_links",
    )
    customers = (
        version_links(dim_customer, skew).groupBy("customer_id").agg(*exprs(*counts))
    )
    return customers.selectExpr(
        "*", "current_rows = 1 AND broken_links = 0 AS is_passed"
    )


def book_by_dimensions(
    fact_loan: DataFrame,
    dim_customer: DataFrame,
    dim_loan_type: DataFrame,
    dim_partner: DataFrame,
    dim_movement_status: DataFrame,
) -> DataFrame:
    """Aggregate the loan book by borrower entity type, product group, channel and status.

    The inner joins are intentional: a missing or duplicate dimension key changes the total. Loans are pre-aggregated
    before joining, which reduces a hot key, such as the unknown customer, to a few rows.
    """
    totals = exprs(
        *(
            f"{sum_or_zero(name)} AS {name}"
            for name in ("loans", "nominal_loan", "outstanding_principal")
        )
    )
    join_keys = ("loan_type_id", "partner_id", "movement_id")
    loans = fact_loan.selectExpr(
        "*",
        "borrower_customer_key AS customer_key",
        "current_movement_id AS movement_id",
        "1 AS loans",
    )
    by_customer = loans.groupBy("customer_key", *join_keys).agg(*totals)
    entity_types = dim_customer.select("customer_key", "entity_type")
    book = (
        by_customer.join(entity_types, "customer_key")
        .groupBy("entity_type", *join_keys)
        .agg(*totals)
    )
    for dimension, join_key in zip(
        (dim_loan_type, dim_partner, dim_movement_status), join_keys
    ):
        book = book.join(dimension, join_key)
    return book.groupBy(
        "entity_type", "loan_type_group", "channel_type", "status_name"
    ).agg(*totals)


def find_loan_count_mismatch(book: DataFrame, fact_loan: DataFrame) -> DataFrame:
    """Return one row if the loan counts of ``book`` and ``fact_loan`` differ, otherwise no rows."""
    signed_counts = book.selectExpr("loans").union(fact_loan.selectExpr("-1L"))
    return signed_counts.selectExpr("sum(loans) AS surplus_loans").filter(
        "surplus_loans <> 0"
    )


def dimension_fanout(
    fact_loan: DataFrame,
    dim_customer: DataFrame,
    dim_loan_type: DataFrame,
    dim_partner: DataFrame,
    dim_movement_status: DataFrame,
) -> DataFrame:
    """Return one row if joining the loan fact to its four dimensions changes the loan count, otherwise no rows."""
    book = book_by_dimensions(
        fact_loan, dim_customer, dim_loan_type, dim_partner, dim_movement_status
    )
    return find_loan_count_mismatch(book, fact_loan)
