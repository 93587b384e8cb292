"""Payment reports: daily cash flow, bank transfers and reversal netting."""

from pyspark.sql import DataFrame

from loanloom.functions import exprs, sum_or_zero
from loanloom.operators.measures import RunningTotal
from loanloom.operators.scans import SkewBranch, apply_with_skew_split
from loanloom.sources.skew import SourceSkew


def daily_cash(
    dim_date: DataFrame, stg_repayment_schedule: DataFrame, stg_repayment: DataFrame
) -> DataFrame:
    """Return the amounts due and paid for every calendar day."""
    due = stg_repayment_schedule.groupBy(*exprs("due_date AS date_day")).agg(
        *exprs("sum(due_amount) AS due")
    )
    paid = stg_repayment.groupBy(*exprs("paid_date AS date_day")).agg(
        *exprs("sum(paid_amount) AS paid")
    )
    days = dim_date.join(due, "date_day", "left").join(paid, "date_day", "left")
    return days.selectExpr(
        *dim_date.columns,
        "coalesce(due, 0) AS due_amount",
        "coalesce(paid, 0) AS paid_amount",
    )


def transfers(int_repayment_allocation: DataFrame) -> DataFrame:
    """Reconstruct each bank transfer from its allocations, with the number of loans and installments it paid.

    Aggregating by installment and then by loan counts both while avoiding the 3x shuffle of three distinct counts.
    Each payment is counted once, on its last allocation.
    """
    allocations = int_repayment_allocation.filter("transfer_id IS NOT NULL").selectExpr(
        "transfer_id",
        "loan_id",
        "schedule_id",
        "int(ends_payment) AS payments",
        "allocated_amount AS transfer_amount",
        "IF(schedule_id IS NULL, allocated_amount, 0) AS overpaid_amount",
        "paid_at AS first_paid_at",
        "paid_at AS last_paid_at",
    )
    agg_exprs = (
        "sum(transfer_amount) AS transfer_amount",
        "sum(overpaid_amount) AS overpaid_amount",
        "min(first_paid_at) AS first_paid_at",
        "max(last_paid_at) AS last_paid_at",
    )
    by_installment = allocations.groupBy("transfer_id", "loan_id", "schedule_id").agg(
        *exprs("sum(payments) AS payments", *agg_exprs)
    )
    by_loan = by_installment.groupBy("transfer_id", "loan_id").agg(
        *exprs(
            "sum(payments) AS payments",
            "count(schedule_id) AS installments",
            *agg_exprs,
        )
    )
    return by_loan.groupBy("transfer_id").agg(
        *exprs(
            "sum(payments) AS payments",
            "count(*) AS loans",
            "sum(installments) AS installments",
            *agg_exprs,
        )
    )


def net_of_reversals(base_repayment: DataFrame, skew: SourceSkew) -> DataFrame:
    """Return each positive payment with its ``reversed_amount`` and remaining ``net_amount``.

    Within each loan and transfer, reversals offset the latest payments first (LIFO). Reversals sort first, so the
    running total of signed amounts stays negative until they are fully offset. Payments with a null
    ``transfer_id`` are never matched to a reversal.
    """
    order_by = ["is_reversal", "paid_at", "repayment_id"]

    def add_running_balance(df: DataFrame, branch: SkewBranch) -> DataFrame:
        return branch.scan(
            branch.drop_copies(df, order_by),
            order_by,
            descending=True,
            balance=RunningTotal("paid_amount"),
        )

    signed = base_repayment.filter("paid_amount <> 0").selectExpr(
        "*", "paid_amount < 0 AS is_reversal"
    )
    entries = apply_with_skew_split(
        signed,
        ["loan_id", "transfer_id"],
        skew.hot_keys(repayment="loan_id, transfer_id"),
        add_running_balance,
    )
    net_amount = (
        "IF(transfer_id IS NULL, paid_amount, least(greatest(balance, 0), paid_amount))"
    )
    return entries.filter("NOT is_reversal").selectExpr(
        *base_repayment.columns,
        f"paid_amount - {net_amount} AS reversed_amount",
        f"{net_amount} AS net_amount",
    )


def unabsorbed_reversals(stg_repayment: DataFrame) -> DataFrame:
    """Return reversals in excess of payments per loan and transfer. Each reversal with no transfer gets its own row."""
    groups = stg_repayment.groupBy(
        *exprs(
            "loan_id",
            "transfer_id",
            "IF(transfer_id IS NULL, repayment_id, NULL) AS repayment_id",
        )
    )
    totals = groups.agg(
        *exprs(
            f"-{sum_or_zero('paid_amount', 'paid_amount < 0')} AS reversed_amount",
            "-sum(paid_amount) AS unabsorbed_amount",
        )
    )
    return totals.filter("unabsorbed_amount > 0")


def payments_kept(base_repayment: DataFrame, skew: SourceSkew) -> DataFrame:
    """Return payments net of reversals with the ``base_repayment`` schema, as a drop-in input for allocation."""
    netted = net_of_reversals(base_repayment, skew).filter("net_amount > 0")
    return netted.withColumn(
        "paid_amount", *exprs("CAST(net_amount AS DECIMAL(28, 6))")
    ).select(*base_repayment.columns)
