"""Allocation of payments to installments, and the payment and installment fact tables built from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import exprs, literal, pro_rata, sum_or_zero
from loanloom.models.customers import UNKNOWN_CUSTOMER_KEY
from loanloom.operators.asof import Events, History, as_of_join
from loanloom.operators.joins import lookup_join
from loanloom.operators.skew import HotKeys
from loanloom.operators.waterfall import AllocationQueue, allocate_fifo
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

# The borrower's surrogate key, defaulting to the unknown member when a fact row has no matching loan.
BORROWER_KEY = f"coalesce(borrower_customer_key, '{UNKNOWN_CUSTOMER_KEY}') AS borrower_customer_key"

# Core allocation columns: the payment, the installment and the allocated amounts.
ALLOCATION_COLUMNS = (
    "repayment_id",
    "schedule_id",
    "loan_id",
    "installment_no",
    "paid_date",
    "allocated_amount",
    "allocated_principal",
    "allocated_interest",
)

# Flags stored alongside the allocated amounts for downstream models.
FLAG_COLUMNS = ("settles_installment", "ends_payment")

_LOAN_TERM_COLUMNS = ("loan_type_id", "partner_id", "repayment_mode", "grade")


def allocate_payments(
    payments: DataFrame,
    installments: DataFrame,
    params: Params,
    hot_keys: HotKeys,
    payment_order: Sequence[str] = ("paid_at", "repayment_id"),
) -> DataFrame:
    """Allocate each loan's payments to its installments in FIFO order, splitting principal and interest pro rata.

    Overpayments and payments with no schedule get a row with a null installment, so totals are preserved.
    Duplicates in either input count once. ``settles_installment`` flags the single row that brings an installment
    within tolerance of its due amount, so downstream models get the fully paid date without another running sum.
    ``ends_payment`` flags each payment's last row, so payments can be counted without a distinct count.
    """
    allocations = allocate_fifo(
        AllocationQueue(payments, "paid_amount", payment_order),
        AllocationQueue(installments, "due_amount", ["installment_no", "schedule_id"]),
        "loan_id",
        hot_keys,
    )
    tolerance = literal(params.tolerance)
    was_unsettled = f"unfilled + share > {tolerance} OR unfilled + share = due_amount"
    return allocations.selectExpr(
        "loan_id",
        *(column for column in payments.columns if column != "loan_id"),
        "schedule_id",
        "installment_no",
        "due_date",
        *(
            f"IF(schedule_id IS NULL, 0, {name}) AS {name}"
            for name in ("due_principal", "due_interest", "due_amount")
        ),
        "share AS allocated_amount",
        f"IF(schedule_id IS NULL, 0, {pro_rata('share', 'due_principal', 'due_amount')}) AS allocated_principal",
        f"IF(schedule_id IS NULL, 0, {pro_rata('share', 'due_interest', 'due_amount')}) AS allocated_interest",
        f"coalesce(unfilled <= {tolerance} AND ({was_unsettled}), false) AS settles_installment",
        "unspent = 0 AS ends_payment",
    )


def int_repayment_allocation(
    base_repayment: DataFrame,
    base_repayment_schedule: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Allocate payments to the oldest installments first, returning one row per payment and installment pair."""
    payments = base_repayment.selectExpr(
        "loan_id",
        "repayment_id",
        "transfer_id",
        "paid_at",
        "paid_date",
        "payment_channel",
        "paid_amount",
    )
    return allocate_payments(
        payments, base_repayment_schedule, params, skew.hot_accounts()
    )


def select_loan_terms(fact_loan: DataFrame, *columns: str) -> DataFrame:
    """Select each loan's borrower key and the given columns as a lookup for other fact tables."""
    # Already unique on loan_id. Deduplicating lets the optimizer eliminate the join when its columns are unused.
    return fact_loan.selectExpr(
        "loan_id", "borrower_customer_key", *columns
    ).dropDuplicates(["loan_id"])


def fact_repayment(
    int_repayment_allocation: DataFrame,
    fact_loan: DataFrame,
    skew: SourceSkew,
    for_writing: bool = False,
) -> DataFrame:
    """Return one row per payment allocation to an installment, with the number of days late.

    ``for_writing`` range-partitions the output by loan, in the same shuffle that joins allocations to their loans.
    """
    hot_keys = skew.hot_accounts()
    allocation_id = "repayment_id, schedule_id"
    if for_writing:
        events = Events(
            int_repayment_allocation,
            key="loan_id",
            time="paid_at",
            row_id=allocation_id,
        )
        terms = {
            column: column for column in ("borrower_customer_key", *_LOAN_TERM_COLUMNS)
        }
        allocations = as_of_join(
            events,
            History(fact_loan, "loan_id", since="NULL"),
            terms,
            hot_keys,
            in_ranges=True,
        )
    else:
        allocations = lookup_join(
            int_repayment_allocation,
            select_loan_terms(fact_loan, *_LOAN_TERM_COLUMNS),
            "loan_id",
            hot_keys,
            salt=allocation_id,
        )
    return allocations.selectExpr(
        "concat(repayment_id, '#', coalesce(CAST(installment_no AS STRING), 'over')) AS repayment_allocation_key",
        "repayment_id",
        "transfer_id",
        "loan_id",
        "schedule_id",
        "installment_no",
        BORROWER_KEY,
        *_LOAN_TERM_COLUMNS,
        "paid_at",
        "paid_date",
        "payment_channel",
        "paid_amount AS transfer_amount",
        "allocated_amount",
        "allocated_principal",
        "allocated_interest",
        "due_date",
        "datediff(paid_date, due_date) AS days_late",
        "coalesce(paid_date > due_date, false) AS is_late",
        "installment_no IS NULL AS is_overpayment",
    )


def fact_repayment_schedule(
    stg_repayment_schedule: DataFrame,
    int_repayment_allocation: DataFrame,
    fact_loan: DataFrame,
    skew: SourceSkew,
) -> DataFrame:
    """Return one row per installment, with its paid and remaining amounts and the date it was fully paid."""
    # Allocations include their installment's columns, so a union and one aggregation sum them without a join.
    allocations = int_repayment_allocation.filter("schedule_id IS NOT NULL")
    installments = (
        stg_repayment_schedule.unionByName(allocations, allowMissingColumns=True)
        .groupBy(*exprs(*stg_repayment_schedule.columns))
        .agg(
            *exprs(
                *(
                    f"{sum_or_zero(f'allocated_{part}')} AS paid_{part}"
                    for part in ("amount", "principal", "interest")
                ),
                "min(paid_date) FILTER (WHERE settles_installment) AS fully_paid_date",
            )
        )
    )
    loans = select_loan_terms(fact_loan, *_LOAN_TERM_COLUMNS, "disbursement_cohort")
    hot_keys = skew.hot_keys(repayment_schedule="loan_id")
    return lookup_join(
        installments, loans, "loan_id", hot_keys, salt="schedule_id"
    ).selectExpr(
        "schedule_id",
        "loan_id",
        "installment_no",
        BORROWER_KEY,
        *_LOAN_TERM_COLUMNS,
        "disbursement_cohort",
        "due_date",
        "due_principal",
        "due_interest",
        "due_amount",
        "paid_amount",
        "paid_principal",
        "paid_interest",
        "greatest(due_amount - paid_amount, 0) AS remaining_amount",
        "fully_paid_date",
        "fully_paid_date IS NOT NULL AS is_fully_paid",
        "datediff(fully_paid_date, due_date) AS days_late_to_full_payment",
    )
