"""Monthly accounting reports."""

from pyspark.sql import DataFrame

from loanloom.functions import (
    DAYS_PER_YEAR,
    dpd_bucket,
    exprs,
    literal,
    local_date,
    month_start,
    ratio,
    sum_or_zero,
)
from loanloom.models.balances import IS_ACTIVE, days_past_due, is_live
from loanloom.operators.joins import lookup_join
from loanloom.operators.measures import RunningTotal
from loanloom.operators.scans import scan
from loanloom.operators.spans import split_by_month
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew


def book_rollforward(
    loan_spans: DataFrame, stg_loan: DataFrame, params: Params
) -> DataFrame:
    """Roll active loan principal forward from each month's opening balance to its closing balance.

    Closing = opening + added - repaid - written off - waived. It matches the delinquency mart's month-end total and is
    the next month's opening balance. A loan exits the book on its first inactive day. Payments after a write-off are
    recoveries and are excluded. Waived principal is the balance still owed by a loan that exits without a write-off.
    Loans disbursed before the calendar start are added in the first month, along with their repayments up to then.
    """
    window = "OVER (PARTITION BY loan_id ORDER BY from_date)"
    spans = loan_spans.selectExpr(
        "*", f"lag({IS_ACTIVE}, 1, true) {window} AS was_active"
    ).filter("was_active")
    # A loan that closes while active (e.g. a cancellation) has no span covering its exit date.
    exit_date = f"IF({IS_ACTIVE}, IF(to_date = closed_date, date_add(to_date, 1), NULL), from_date)"
    book_spans = spans.selectExpr(
        "loan_id",
        "outstanding_principal",
        f"""stack(2, 'closing', from_date, IF({IS_ACTIVE}, to_date, NULL),
            IF(status_name = 'written_off', 'written_off', 'waived'), {exit_date}, {exit_date}
        ) AS (fate, from_date, to_date)""",
    ).filter(f"to_date <= {literal(params.as_of)}")
    by_month = split_by_month(book_spans).groupBy("loan_id", "month")
    balances = by_month.agg(
        *exprs(
            *(
                f"max_by({name}, to_date) AS {name}"
                for name in ("outstanding_principal", "fate")
            )
        )
    )
    monthly = balances.join(
        stg_loan.selectExpr("loan_id", "greatest(nominal_loan, 0) AS lent"), "loan_id"
    ).selectExpr(
        "*",
        "lag(outstanding_principal) OVER (PARTITION BY loan_id ORDER BY month) AS brought_forward",
    )
    outcomes = ("written_off", "waived", "closing")
    return monthly.groupBy(*exprs("month AS book_month")).agg(
        *exprs(
            "count(*) AS loans",
            "sum(coalesce(brought_forward, 0)) AS opening_principal",
            "sum(IF(brought_forward IS NULL, lent, 0)) AS added_principal",
            "sum(coalesce(brought_forward, lent) - outstanding_principal) AS repaid_principal",
            *(
                f"sum(IF(fate = '{outcome}', outstanding_principal, 0)) AS {outcome}_principal"
                for outcome in outcomes
            ),
        )
    )


def commission_accrual(loan_spans: DataFrame, stg_partner_loan: DataFrame) -> DataFrame:
    """Compute each partner's monthly commission, accrued daily at its annual rate on active loan principal.

    Accrual uses each span's balance times its length, which avoids exploding to daily rows. Loans without a rate
    accrue nothing and are counted separately.
    """
    rates = stg_partner_loan.select("loan_id", "partner_id", "partner_commission_pa")
    monthly_spans = split_by_month(loan_spans.filter(IS_ACTIVE).join(rates, "loan_id"))
    loans = monthly_spans.groupBy(
        "loan_id", "partner_id", "partner_commission_pa", "month"
    ).agg(
        *exprs(
            "sum(outstanding_principal * (datediff(to_date, from_date) + 1)) AS principal_days"
        )
    )
    return loans.groupBy(*exprs("partner_id", "month AS accrual_month")).agg(
        *exprs(
            "count(*) AS loans",
            "count_if(partner_commission_pa IS NULL) AS loans_without_rate",
            "sum(principal_days) AS principal_days",
            f"sum(CAST(principal_days AS DOUBLE) * coalesce(partner_commission_pa, 0)) / {DAYS_PER_YEAR} AS commission",
        )
    )


def maturity_ladder(
    arrears_spans: DataFrame,
    stg_repayment_schedule: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Aggregate the remaining scheduled payments of live loans by due month and current ageing bucket.

    Amounts already due have a null ``due_month``. The bucket helps treasury assess how collectible each amount is.
    """
    hot_keys = skew.hot_keys(repayment_schedule="loan_id")
    live_loans = arrears_spans.filter(is_live(params)).selectExpr(
        "loan_id",
        "paid_amount_to_date",
        f"{dpd_bucket(days_past_due('to_date'))} AS dpd_bucket",
    )
    installments = scan(
        stg_repayment_schedule.filter("due_amount > 0"),
        ["loan_id"],
        ["installment_no", "schedule_id"],
        hot_keys,
        owed_through=RunningTotal("due_amount"),
    )
    unpaid = lookup_join(
        installments, live_loans, "loan_id", hot_keys, salt="schedule_id", how="inner"
    ).filter("owed_through > paid_amount_to_date")
    due_month = f"IF(due_date > {literal(params.as_of)}, {month_start('due_date')}, NULL) AS due_month"
    remaining = "least(owed_through - paid_amount_to_date, due_amount)"
    return unpaid.groupBy(*exprs(due_month, "dpd_bucket")).agg(
        *exprs("count(*) AS installments", f"sum({remaining}) AS remaining_amount")
    )


def write_off_recoveries(
    loan_lifecycle: DataFrame, int_repayment_allocation: DataFrame, params: Params
) -> DataFrame:
    """Compute written-off principal and recoveries up to the reporting date, per write-off month.

    The loan fact reports write-offs net of later payments, so they shrink between builds. This report separates the
    gross amount from recoveries. Payments are pre-aggregated by day, which caps each loan at one row per calendar day.
    """
    as_of = literal(params.as_of)
    written_off = loan_lifecycle.selectExpr(
        "loan_id",
        "nominal_loan",
        f"{local_date('written_off_at', params.utc_offset_hours)} AS write_off_date",
    ).filter(f"write_off_date <= {as_of}")
    daily_payments = (
        int_repayment_allocation.filter(f"paid_date <= {as_of}")
        .groupBy("loan_id", "paid_date")
        .agg(
            *exprs(
                "sum(allocated_amount) AS amount",
                "sum(allocated_principal) AS principal",
            )
        )
    )
    pre_write_off = "paid_date <= write_off_date"
    post_write_off = "paid_date > write_off_date"
    loans = (
        written_off.join(daily_payments, "loan_id", "left")
        .groupBy(*written_off.columns)
        .agg(
            *exprs(
                f"greatest(coalesce(nominal_loan, 0) - {sum_or_zero('principal', pre_write_off)}, 0) AS lost",
                f"{sum_or_zero('principal', post_write_off)} AS principal",
                f"{sum_or_zero('amount', post_write_off)} AS amount",
            )
        )
    )
    return loans.groupBy(
        *exprs(f"{month_start('write_off_date')} AS write_off_month")
    ).agg(
        *exprs(
            "count(*) AS loans",
            "count_if(amount > 0) AS loans_with_recovery",
            "sum(lost) AS written_off_principal",
            "sum(principal) AS recovered_principal",
            "sum(amount) AS recovered_amount",
            f"{ratio('sum(principal)', 'sum(lost)')} AS recovery_rate",
        )
    )
