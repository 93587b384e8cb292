"""Daily snapshots of balances and days past due (DPD), and delinquency metrics per loan and borrower."""

from pyspark.sql import DataFrame

from loanloom.functions import NPL_DAYS, PAR_DAYS, dpd_bucket, exprs, literal, ratio
from loanloom.models.balances import IS_ACTIVE, days_past_due, is_live
from loanloom.models.loans import join_on_loan_id
from loanloom.operators.spans import explode_days, explode_days_partitioned
from loanloom.params import Params

# Length of the early-delinquency window, in days after disbursement.
EARLY_DAYS = 90

_BALANCE_COLUMNS = (
    "outstanding_principal",
    "paid_amount_to_date",
    "due_amount_to_date",
    "overdue_amount",
)


def loan_daily_arrears(loan_spans: DataFrame) -> DataFrame:
    """Return each loan's balances and days past due for every day it is on the book."""
    return explode_days(loan_spans, "snapshot_date").selectExpr(
        "snapshot_date",
        "loan_id",
        *_BALANCE_COLUMNS,
        f"{days_past_due('snapshot_date')} AS days_past_due",
        "datediff(snapshot_date, disbursed_date) AS days_since_disbursement",
    )


def fact_loan_daily_snapshot(
    loan_spans: DataFrame, fact_loan: DataFrame, for_writing: bool = False
) -> DataFrame:
    """Return one row per loan and day on the book, with its status, balances and ageing.

    Spans are repartitioned before they are exploded: by week and loan if ``for_writing`` is set, otherwise by loan.
    """
    keys = (
        "borrower_customer_key",
        "loan_type_id",
        "partner_id",
        "grade",
        "repayment_mode",
        "disbursement_cohort",
    )
    loans = fact_loan.selectExpr("loan_id", *keys, "nominal_loan")
    if for_writing:
        snapshots = explode_days_partitioned(
            join_on_loan_id(loan_spans, loans), "snapshot_date", "loan_id"
        )
    else:
        snapshots = explode_days(
            join_on_loan_id(loan_spans.repartition("loan_id"), loans), "snapshot_date"
        )
    dpd_expr = days_past_due("snapshot_date")
    return snapshots.selectExpr(
        "snapshot_date",
        "loan_id",
        *keys,
        "status_name",
        "snapshot_date = closed_date AS is_closing_day",
        "nominal_loan",
        *_BALANCE_COLUMNS,
        f"{dpd_expr} AS days_past_due",
        "datediff(snapshot_date, disbursed_date) AS days_since_disbursement",
        f"{dpd_bucket(dpd_expr)} AS dpd_bucket",
        f"{dpd_expr} > 0 AS is_delinquent",
        f"{dpd_expr} > {NPL_DAYS} AS is_npl_90",
        f"{IS_ACTIVE} AS is_active",
    )


def loan_arrears_summary(arrears_spans: DataFrame, params: Params) -> DataFrame:
    """Compute each loan's maximum DPD, overall and in the early-delinquency window, and its reporting-date DPD."""
    early_end = f"date_add(disbursed_date, {EARLY_DAYS})"
    return arrears_spans.groupBy("loan_id").agg(
        *exprs(
            f"max({days_past_due('to_date')}) AS max_dpd",
            f"max({days_past_due(f'least(to_date, {early_end})')}) FILTER (WHERE from_date <= {early_end})"
            " AS max_early_dpd",
            f"max({days_past_due('to_date')}) FILTER (WHERE {is_live(params)}) AS current_dpd",
        )
    )


def loan_risk_indicators(
    loan_lifecycle: DataFrame,
    loan_arrears_summary: DataFrame,
    loan_schedule_totals: DataFrame,
    loan_payment_totals: DataFrame,
    params: Params,
) -> DataFrame:
    """Return each disbursed loan's maximum DPD, early-delinquency flags, and collections against the amount due."""
    disbursed = loan_lifecycle.filter("disbursed_at IS NOT NULL")
    return join_on_loan_id(
        disbursed, loan_arrears_summary, loan_schedule_totals, loan_payment_totals
    ).selectExpr(
        "loan_id",
        f"datediff({literal(params.as_of)}, disbursed_date) >= {EARLY_DAYS} AS is_mature_90d",
        "max_dpd",
        "coalesce(max_early_dpd > 0, false) AS hit_1dpd_within_90d",
        f"coalesce(max_early_dpd > {PAR_DAYS}, false) AS hit_30dpd_within_90d",
        "due_amount_to_date",
        "IF(due_amount_to_date IS NULL, NULL, coalesce(paid_on_due_to_date, 0)) AS paid_on_due_to_date",
    )


def borrower_repayment_behaviour(
    stg_loan: DataFrame,
    loan_arrears_summary: DataFrame,
    loan_schedule_totals: DataFrame,
    loan_payment_totals: DataFrame,
) -> DataFrame:
    """Compute each borrower's maximum and current DPD, and the share of installments paid on time."""
    borrowers = (
        join_on_loan_id(
            stg_loan, loan_arrears_summary, loan_schedule_totals, loan_payment_totals
        )
        .groupBy("borrower_customer_id")
        .agg(
            *exprs(
                "coalesce(max(max_dpd), 0) AS max_dpd_ever",
                "coalesce(max(current_dpd), 0) AS current_dpd",
                "coalesce(sum(installments_due_count), 0) AS due",
                "coalesce(sum(installments_paid_on_time_count), 0) AS on_time",
            )
        )
    )
    return borrowers.selectExpr(
        "borrower_customer_id AS customer_id",
        "max_dpd_ever",
        "current_dpd",
        f"{dpd_bucket('current_dpd')} AS current_dpd_bucket",
        f"max_dpd_ever > {NPL_DAYS} AS ever_npl_90",
        "due AS installments_due_count",
        "on_time AS installments_paid_on_time_count",
        f"{ratio('on_time', 'due')} AS on_time_repayment_rate",
    )
