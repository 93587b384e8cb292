"""Point-in-time portfolio quality at each month end, and its revisions from late-arriving data."""

from pyspark.sql import DataFrame

from loanloom.functions import (
    NPL_DAYS,
    PAR_DAYS,
    amount,
    exprs,
    literal,
    local_date,
    ratio,
    sum_or_zero,
)
from loanloom.models import balances
from loanloom.models.loans import with_status
from loanloom.models.lookups import UNKNOWN
from loanloom.models.repayments import allocate_payments
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

_LOAN_MONTH_KEY = ["loan_id", "month_end"]
_CLOSING_STAGES = ("repaid", "written_off", "rejected", "cancelled")
_LOAN_STATE_EXPR = f"struct(outstanding_principal, {balances.days_past_due('to_date')} AS days_past_due)"


def delinquency_as_reported(
    loan_spans: DataFrame,
    stg_loan: DataFrame,
    loan_movement: DataFrame,
    dim_movement_status: DataFrame,
    repayment: DataFrame,
    stg_repayment_schedule: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Return active portfolio metrics per month end and loan type, both as known on that date and as known now.

    To avoid rebuilding the warehouse for every month, one window pass over the loan movements determines which loans
    appeared active. Their final balances are reused unless a payment was still unposted or the loan is missing from
    the final view. Only those loan-months are reallocated, using the data known at the time.
    """
    month_end_spans = balances.get_last_span_per_month(loan_spans, params).filter(
        "to_date = last_day(to_date)"
    )
    final_states = month_end_spans.filter(balances.IS_ACTIVE).selectExpr(
        "loan_id", "to_date AS month_end", f"{_LOAN_STATE_EXPR} AS final"
    )
    payments = _prepare_payments(repayment, params)
    unposted = _explode_month_ends(
        payments, "paid_date", "date_sub(posted_date, 1)", params
    ).distinct()
    reported_active = _active_month_ends_as_reported(
        loan_movement, dim_movement_status, params
    ).selectExpr("*", "true AS was_seen")
    loan_months = final_states.join(reported_active, _LOAN_MONTH_KEY, "full").join(
        unposted.selectExpr("*", "true AS had_unposted"), _LOAN_MONTH_KEY, "left"
    )
    loan_months = materialize(
        loan_months.join(
            stg_loan.select("loan_id", "loan_type_id", "nominal_loan"), "loan_id"
        ),
        "cases",
    )

    to_replay = loan_months.filter("was_seen AND (had_unposted OR final IS NULL)")
    replayed_states = _reconstruct_loan_states(
        to_replay, payments, stg_repayment_schedule, params, skew
    )
    loan_states = loan_months.join(replayed_states, _LOAN_MONTH_KEY, "left").selectExpr(
        "*", "IF(was_seen, coalesce(replayed, final), NULL) AS reported"
    )
    return loan_states.groupBy(
        *exprs("month_end", f"coalesce(loan_type_id, '{UNKNOWN}') AS loan_type_id")
    ).agg(
        *exprs(
            *_portfolio_quality_exprs("reported"),
            *_portfolio_quality_exprs("final"),
            "count_if(NOT reported <=> final) AS loans_revised",
        )
    )


def _portfolio_quality_exprs(state_col: str) -> list[str]:
    total_principal = sum_or_zero(f"{state_col}.outstanding_principal")

    def past_due_ratio(days: int) -> str:
        return ratio(
            sum_or_zero(
                f"{state_col}.outstanding_principal",
                f"{state_col}.days_past_due > {days}",
            ),
            total_principal,
        )

    return [
        f"count({state_col}) AS {state_col}_loans_active",
        f"{total_principal} AS {state_col}_outstanding_principal",
        f"{past_due_ratio(PAR_DAYS)} AS {state_col}_par30_rate",
        f"1 - {past_due_ratio(NPL_DAYS)} AS {state_col}_tkb90",
    ]


def _prepare_payments(repayment: DataFrame, params: Params) -> DataFrame:
    date_exprs = (
        f"{local_date(f'{event}_at', params.utc_offset_hours)} AS {event}_date"
        for event in ("paid", "posted")
    )
    payments = repayment.selectExpr(
        "loan_id",
        "id AS repayment_id",
        "paid_at",
        *date_exprs,
        f"{amount('amount')} AS paid_amount",
    )
    return payments.filter("paid_amount > 0")


def _explode_month_ends(
    loans: DataFrame, start_date: str, end_date: str, params: Params
) -> DataFrame:
    """Explode each row into a ``(loan_id, month_end)`` pair per month end in the range, up to the reporting date."""
    periods = loans.selectExpr(
        "loan_id",
        f"last_day(greatest({start_date}, {literal(params.calendar_start)})) AS first",
        f"least({end_date}, {literal(params.as_of)}) AS last",
    ).filter("first <= last")
    months = periods.selectExpr(
        "*", "explode(sequence(trunc(first, 'MONTH'), last, INTERVAL 1 MONTH)) AS month"
    )
    return months.filter("last_day(month) <= last").selectExpr(
        "loan_id", "last_day(month) AS month_end"
    )


def _active_month_ends_as_reported(
    loan_movement: DataFrame, dim_movement_status: DataFrame, params: Params
) -> DataFrame:
    """Return the month ends at which each loan was active, based on the movements recorded by then."""
    stages = ("disbursed", *_CLOSING_STAGES)
    offset_hours = params.utc_offset_hours
    movements_by_month = with_status(loan_movement, dim_movement_status).groupBy(
        *exprs(
            "loan_id",
            f"last_day({local_date('updated_at', offset_hours)}) AS known_from",
        )
    )
    monthly_updates = movements_by_month.agg(
        *exprs(
            *(
                f"min(IF(status_name = '{stage}', created_at, NULL)) AS {stage}"
                for stage in stages
            )
        )
    )
    running_window = "OVER (PARTITION BY loan_id ORDER BY known_from)"
    known_milestones = monthly_updates.selectExpr(
        "loan_id",
        "known_from",
        f"lead(known_from) {running_window} AS next_news",
        *(f"min({stage}) {running_window} AS {stage}" for stage in stages),
    )
    closed_date = local_date(f"coalesce({', '.join(_CLOSING_STAGES)})", offset_hours)
    status_change_date = local_date(
        "least(repaid, written_off)", offset_hours if params.local_status_date else 0
    )
    return _explode_month_ends(
        known_milestones.filter("disbursed IS NOT NULL"),
        f"greatest(known_from, {local_date('disbursed', offset_hours)})",
        f"least({closed_date}, date_sub(least({status_change_date}, next_news), 1))",
        params,
    )


def _reconstruct_loan_states(
    loan_months: DataFrame,
    payments: DataFrame,
    schedule: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Rebuild each loan-month's state from the payments posted by then, treating it as a separate one-day loan."""
    keys = loan_months.select(*_LOAN_MONTH_KEY)
    composite_key = exprs("struct(loan_id, month_end)")[0]
    matched_payments = lookup_join(
        payments, keys, "loan_id", skew.hot_accounts(), salt="repayment_id", how="inner"
    )
    installments = lookup_join(
        schedule, keys, "loan_id", skew.hot_accounts(), salt="schedule_id", how="inner"
    )
    tables = {
        "repayment": matched_payments.filter(
            "greatest(paid_date, posted_date) <= month_end"
        ),
        "repayment_schedule": installments,
    }
    tables = {
        name: materialize(
            df.withColumn("loan_id", composite_key).drop("month_end"), name
        )
        for name, df in tables.items()
    }
    loan_month_skew = SourceSkew(tables.__getitem__)
    allocations = allocate_payments(
        *tables.values(), params, loan_month_skew.hot_accounts()
    )
    null_timestamps = (
        f"CAST(NULL AS TIMESTAMP_NTZ) AS {stage}_at"
        for stage in ("repaid", "written_off")
    )
    lifecycles = loan_months.withColumn("loan_id", composite_key).selectExpr(
        "loan_id",
        "nominal_loan",
        "month_end AS disbursed_date",
        "month_end AS closed_date",
        *null_timestamps,
    )
    spans = balances.loan_spans(
        lifecycles, tables["repayment_schedule"], allocations, params, loan_month_skew
    )
    return spans.selectExpr("loan_id.*", f"{_LOAN_STATE_EXPR} AS replayed")
