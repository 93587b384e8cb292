"""Loan-level models, with one row per loan.

Each child table is aggregated to one row per loan before it is joined. This avoids join fan-out and key skew,
and lets all the joins reuse the same partitioning by ``loan_id``.
"""

from pyspark.sql import DataFrame

from loanloom.functions import (
    exprs,
    literal,
    local_date,
    ratio,
    sum_or_zero,
    year_month,
)
from loanloom.models.customers import with_customer_version
from loanloom.models.lookups import DIRECT, STAGES, UNKNOWN
from loanloom.models.repayments import allocate_payments
from loanloom.operators.asof import Events
from loanloom.operators.joins import broadcast_if_small
from loanloom.operators.measures import Lead, Lag, RowNumber
from loanloom.operators.scans import scan
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

# A first installment that is more than this many days past due is a first payment default (FPD).
FIRST_PAYMENT_GRACE_DAYS = 30

_FIRST_INSTALLMENT = "min(struct(schedule_id, due_date)) FILTER (WHERE installment_no = 1) AS first_installment"
_FIRST_SETTLEMENT = "min(struct(schedule_id, paid_date)) FILTER (WHERE installment_no = 1 AND settles_installment) AS first_settlement"

_ROLLUPS = (
    "disbursement_bank_id",
    "coalesce(has_insurance, false) AS has_insurance",
    "coalesce(lender_count, 0) AS lender_count",
    "coalesce(funded_amount_total, 0) AS funded_amount_total",
    "fund_ratio_total",
    "scheduled_principal_total",
    "maturity_date",
)

_RESIDUAL_PRINCIPAL = (
    "greatest(coalesce(nominal_loan, 0) - coalesce(paid_principal_total, 0), 0)"
)
_BALANCE_EXPRS = (
    "coalesce(paid_amount_total, 0) AS paid_amount_total",
    "coalesce(paid_principal_total, 0) AS paid_principal_total",
    "coalesce(paid_interest_total, 0) AS paid_interest_total",
    f"CASE WHEN written_off_at IS NOT NULL THEN 0 WHEN disbursed_at IS NOT NULL THEN {_RESIDUAL_PRINCIPAL} END"
    " AS outstanding_principal",
    f"IF(written_off_at IS NULL, 0, {_RESIDUAL_PRINCIPAL}) AS written_off_amount",
)


def with_status(movements: DataFrame, dim_movement_status: DataFrame) -> DataFrame:
    """Add each movement's status name and lifecycle order, dropping movements with no match in the dimension."""
    statuses = dim_movement_status.select(
        "movement_id", "status_name", "lifecycle_order"
    )
    return movements.join(broadcast_if_small(statuses), "movement_id")


def int_loan_milestones(
    loan_movement: DataFrame, dim_movement_status: DataFrame
) -> DataFrame:
    """Return each loan's earliest timestamp per stage, current status and closing time.

    Duplicates don't affect min or max, so this reads the source directly and skips the deduplication shuffle.
    It is a single aggregation, so it also works on a streaming DataFrame of movements.
    """
    milestones = (
        with_status(loan_movement, dim_movement_status)
        .groupBy("loan_id")
        .agg(
            *exprs(
                *(
                    f"min(IF(status_name = '{stage}', created_at, NULL)) AS {stage}_at"
                    for stage in STAGES
                ),
                "max(struct(created_at, lifecycle_order, movement_id, status_name)) AS latest",
            )
        )
    )
    return milestones.selectExpr(
        "* EXCEPT (latest)",
        "latest.movement_id AS current_movement_id",
        "latest.status_name AS current_status_name",
        "coalesce(repaid_at, written_off_at, rejected_at, cancelled_at) AS closed_at",
    )


def loan_applications(stg_loan: DataFrame, stg_partner_loan: DataFrame) -> DataFrame:
    """Return each loan's terms with its partner and origination channel."""
    partner_links = stg_partner_loan.select("loan_id", "partner_loan_id", "partner_id")
    return stg_loan.join(partner_links, "loan_id", "left").selectExpr(
        *stg_loan.columns,
        f"coalesce(partner_id, '{DIRECT}') AS partner_id",
        "IF(partner_loan_id IS NULL, 'direct', 'partner') AS origination_channel",
    )


def loan_lifecycle(
    stg_loan: DataFrame, int_loan_milestones: DataFrame, params: Params
) -> DataFrame:
    """Add milestones and business dates to each loan, renaming its own ``requested_at`` to ``applied_at``."""
    disbursed_date = local_date("disbursed_at", params.utc_offset_hours)
    loans = stg_loan.withColumnRenamed("requested_at", "applied_at")
    return loans.join(int_loan_milestones, "loan_id", "left").selectExpr(
        "*",
        f"{disbursed_date} AS disbursed_date",
        f"{local_date('closed_at', params.utc_offset_hours)} AS closed_date",
        f"{year_month(disbursed_date)} AS disbursement_cohort",
    )


def loan_schedule_totals(
    stg_repayment_schedule: DataFrame, params: Params
) -> DataFrame:
    """Aggregate each loan's schedule: principal, maturity, first installment and totals due by the reporting date."""
    is_due = f"due_date <= {literal(params.as_of)}"
    return stg_repayment_schedule.groupBy("loan_id").agg(
        *exprs(
            "sum(due_principal) AS scheduled_principal_total",
            "max(due_date) AS maturity_date",
            _FIRST_INSTALLMENT,
            f"{sum_or_zero('due_amount', is_due)} AS due_amount_to_date",
            f"count_if({is_due}) AS installments_due_count",
        )
    )


def loan_payment_totals(
    int_repayment_allocation: DataFrame, params: Params
) -> DataFrame:
    """Aggregate payment allocations to one row per loan."""
    is_due = f"due_date <= {literal(params.as_of)}"
    return int_repayment_allocation.groupBy("loan_id").agg(
        *exprs(
            "sum(allocated_amount) AS paid_amount_total",
            "sum(allocated_principal) AS paid_principal_total",
            "sum(allocated_interest) AS paid_interest_total",
            _FIRST_SETTLEMENT,
            f"sum(allocated_amount) FILTER (WHERE {is_due}) AS paid_on_due_to_date",
            f"count_if({is_due} AND settles_installment AND paid_date <= due_date) AS installments_paid_on_time_count",
        )
    )


def get_request_events(loans: DataFrame) -> Events:
    """Wrap loans as events for an as-of join on borrower and request time."""
    return Events(
        loans, key="borrower_customer_id", time="requested_at", row_id="loan_id"
    )


def with_borrower_at_request(
    loans: DataFrame, customer_versions: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Add the borrower's surrogate key, credit score and grade as of the loan's request time."""
    return with_customer_version(
        get_request_events(loans),
        customer_versions,
        "borrower_customer_key",
        skew.hot_customers(loan="borrower_account_id"),
        credit_score_at_request="credit_score",
        credit_grade_at_request="credit_grade",
    )


def loan_borrower_at_request(
    stg_loan: DataFrame, customer_history: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Return each loan's borrower attributes as of the request time."""
    loans = stg_loan.select("loan_id", "borrower_customer_id", "requested_at")
    return with_borrower_at_request(loans, customer_history, skew).drop("requested_at")


def loan_source_rollups(
    loan_applications: DataFrame,
    stg_disbursement: DataFrame,
    stg_insurance: DataFrame,
    stg_fund: DataFrame,
    loan_schedule_totals: DataFrame,
) -> DataFrame:
    """Return each loan's origination channel, disbursement bank, insurance flag, and funding and schedule totals."""
    child_dfs = [
        *_build_source_rollups(stg_disbursement, stg_insurance, stg_fund),
        loan_schedule_totals,
    ]
    return join_on_loan_id(loan_applications, *child_dfs).selectExpr(
        "loan_id", "partner_id", "origination_channel", *_ROLLUPS
    )


def loan_positions(
    loan_lifecycle: DataFrame, loan_payment_totals: DataFrame
) -> DataFrame:
    """Return each loan's lifecycle columns with its balances."""
    return join_on_loan_id(loan_lifecycle, loan_payment_totals).selectExpr(
        *loan_lifecycle.columns, *_BALANCE_EXPRS
    )


def loan_balance(loan_positions: DataFrame) -> DataFrame:
    """Return each loan's paid, outstanding and written-off amounts. A write-off zeroes the outstanding principal."""
    return loan_positions.selectExpr(
        "loan_id",
        "paid_amount_total",
        "paid_principal_total",
        "paid_interest_total",
        "outstanding_principal",
        "written_off_amount",
    )


def loan_first_payment_default(
    stg_loan: DataFrame,
    base_repayment: DataFrame,
    base_repayment_schedule: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Flag whether each loan is a first payment default, and whether that outcome is observable yet.

    Allocation is FIFO, so later installments can't affect the first and are filtered out at read time.
    """
    initial_schedule = base_repayment_schedule.filter("installment_no <= 1")
    allocations = allocate_payments(
        base_repayment, initial_schedule, params, skew.hot_accounts()
    )
    first_installments = initial_schedule.groupBy("loan_id").agg(
        *exprs(_FIRST_INSTALLMENT)
    )
    settlements = allocations.groupBy("loan_id").agg(*exprs(_FIRST_SETTLEMENT))
    outcomes = join_on_loan_id(stg_loan, first_installments, settlements).selectExpr(
        "loan_id", *_first_payment_exprs(params)
    )
    return outcomes.selectExpr("*", f"{is_fpd_observable(params)} AS is_fpd_observable")


def is_fpd_observable(params: Params) -> str:
    """Return a SQL predicate that is true once the first installment is fully paid or its grace period has expired."""
    grace_expired = f"datediff({literal(params.as_of)}, first_due_date) > {FIRST_PAYMENT_GRACE_DAYS}"
    return f"coalesce(first_fully_paid_date IS NOT NULL OR {grace_expired}, false)"


def fact_loan(
    loan_applications: DataFrame,
    dim_customer: DataFrame,
    int_loan_milestones: DataFrame,
    stg_disbursement: DataFrame,
    stg_insurance: DataFrame,
    stg_fund: DataFrame,
    loan_schedule_totals: DataFrame,
    loan_payment_totals: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Build the accumulating snapshot fact table of loans, from application to closure.

    The current status comes from the status history. ``has_status_mismatch`` flags loans whose source row differs.
    """
    loans = loan_lifecycle(loan_applications, int_loan_milestones, params)
    # Already unique on loan_id. Deduplicating lets the optimizer eliminate the join when its columns are unused.
    borrowers = loan_borrower_at_request(
        loan_applications, dim_customer, skew
    ).dropDuplicates(["loan_id"])
    child_dfs = [
        borrowers.drop("borrower_customer_id"),
        *_build_source_rollups(stg_disbursement, stg_insurance, stg_fund),
        loan_schedule_totals,
        loan_payment_totals,
    ]
    haircut = ratio("nominal_request - nominal_loan", "nominal_request")
    return join_on_loan_id(loans, *child_dfs).selectExpr(
        "loan_id",
        "borrower_customer_id",
        "borrower_customer_key",
        f"coalesce(loan_type_id, '{UNKNOWN}') AS loan_type_id",
        "partner_id",
        "origination_channel",
        "tenor_months",
        "repayment_mode",
        "grade",
        "nominal_request",
        "nominal_loan",
        f"IF(nominal_loan > 0, {haircut}, NULL) AS approval_haircut_pct",
        "credit_score_at_request",
        "credit_grade_at_request",
        "current_status_name",
        f"coalesce(current_movement_id, '{UNKNOWN}') AS current_movement_id",
        "NOT source_movement_id <=> current_movement_id AS has_status_mismatch",
        "requested_at",
        "approved_at",
        "funding_at",
        "disbursed_at",
        "repaid_at",
        "written_off_at",
        "rejected_at",
        "cancelled_at",
        "closed_at",
        "disbursed_date",
        "closed_date",
        "disbursement_cohort",
        "datediff(CAST(disbursed_at AS DATE), CAST(requested_at AS DATE)) AS days_request_to_disbursement",
        *_ROLLUPS,
        *_BALANCE_EXPRS,
        *_first_payment_exprs(params),
        "source_updated_at",
    )


def fact_loan_movement(
    stg_loan_movement: DataFrame, dim_movement_status: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Return one row per status transition, with the previous status and the time until the next transition."""
    transitions = scan(
        with_status(stg_loan_movement.drop("source_updated_at"), dim_movement_status),
        ["loan_id"],
        ["moved_at", "lifecycle_order", "movement_id", "loan_movement_id"],
        skew.hot_keys(loan_movement="loan_id"),
        step_no=RowNumber(),
        previous_status_name=Lag("status_name"),
        left_at=Lead("moved_at"),
    )
    return transitions.selectExpr(
        "loan_movement_id",
        "loan_id",
        "CAST(step_no AS INT) AS step_no",
        "previous_status_name",
        "status_name",
        "moved_at",
        "left_at",
        "(left_at - moved_at) DIV INTERVAL 1 SECOND AS seconds_in_status",
        "left_at IS NULL AS is_current",
    )


def join_on_loan_id(loans: DataFrame, *child_dfs: DataFrame) -> DataFrame:
    """Left join each child DataFrame on ``loan_id``. Each must have at most one row per loan."""
    for child_df in child_dfs:
        loans = loans.join(child_df, "loan_id", "left")
    return loans


def _build_source_rollups(
    stg_disbursement: DataFrame, stg_insurance: DataFrame, stg_fund: DataFrame
) -> list[DataFrame]:
    latest_bank_expr = (
        "max_by(bank_id, struct(disbursed_at, disbursement_id)) AS disbursement_bank_id"
    )
    funding_exprs = (
        "count(*) AS lender_count",
        "sum(committed_amount) AS funded_amount_total",
        "sum(fund_ratio) AS fund_ratio_total",
    )
    return [
        stg_disbursement.groupBy("loan_id").agg(*exprs(latest_bank_expr)),
        stg_insurance.selectExpr("loan_id", "true AS has_insurance"),
        stg_fund.groupBy("loan_id").agg(*exprs(*funding_exprs)),
    ]


def _first_payment_exprs(params: Params) -> tuple[str, ...]:
    paid_date = "IF(first_settlement.schedule_id = first_installment.schedule_id, first_settlement.paid_date, NULL)"
    days_late = f"datediff(coalesce({paid_date}, {literal(params.as_of)}), first_installment.due_date)"
    return (
        "first_installment.due_date AS first_due_date",
        f"{paid_date} AS first_fully_paid_date",
        f"{days_late} AS first_installment_days_late",
        f"{days_late} > {FIRST_PAYMENT_GRACE_DAYS} AS is_fpd",
    )
