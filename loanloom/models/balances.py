"""Loan balances and days past due (DPD) over time, represented as date spans.

A loan's balances change only on due dates, payment dates and status changes. A span is the date range between two
consecutive changes. Daily tables explode the spans only as their final step, and aggregations read the spans
directly, which takes about 5% as many rows.
"""

from pyspark.sql import DataFrame

from loanloom.functions import exprs, literal, local_date
from loanloom.operators.lineage import materialize
from loanloom.operators.measures import RunningTotal
from loanloom.operators.scans import SkewBranch, apply_with_skew_split, scan
from loanloom.operators.spans import split_by_month
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

IS_ACTIVE = "status_name = 'disbursed'"


def days_past_due(date_expr: str) -> str:
    """Return SQL for the DPD on a date within a span. DPD grows by one per day, so it peaks on the span's last day."""
    return f"greatest(datediff({date_expr}, oldest_unpaid_date), 0)"


def first_day_exceeding_dpd(threshold_days: int) -> str:
    """Return SQL for a span's first date with DPD above ``threshold_days``, or null if there is none."""
    breach_date = f"date_add(oldest_unpaid_date, {threshold_days + 1})"
    return f"IF({breach_date} <= to_date, greatest({breach_date}, from_date), NULL)"


def is_live(params: Params) -> str:
    """Return a SQL predicate for spans that contain the reporting date and whose loan is active on that date."""
    return f"({IS_ACTIVE} AND to_date = {literal(params.as_of)})"


def get_booked_loans(loan_lifecycle: DataFrame, params: Params) -> DataFrame:
    """Return the loans that have daily balances, with their date range as ``first_day`` and ``last_day``."""
    return loan_lifecycle.selectExpr(
        "*",
        f"greatest(disbursed_date, {literal(params.calendar_start)}) AS first_day",
        f"least(closed_date, {literal(params.as_of)}) AS last_day",
    ).filter("disbursed_date IS NOT NULL AND first_day <= last_day")


def loan_spans(
    loan_lifecycle: DataFrame,
    stg_repayment_schedule: DataFrame,
    int_repayment_allocation: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Split each loan's time on the book into spans with constant balances, status and oldest unpaid due date."""
    payments = int_repayment_allocation.selectExpr(
        "loan_id",
        "paid_date AS day",
        "allocated_amount AS paid",
        "allocated_principal AS principal",
    )
    return _build_balance_spans(
        loan_lifecycle, stg_repayment_schedule, payments, params, skew
    )


def arrears_spans(
    loan_lifecycle: DataFrame,
    stg_repayment_schedule: DataFrame,
    stg_repayment: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Build the same spans as ``loan_spans``, without outstanding principal.

    Every positive payment is allocated in full, so arrears can be derived directly from payments. Reports that only
    need arrears read these spans and skip repayment allocation, the most expensive step in the warehouse.
    """
    payments = stg_repayment.filter("paid_amount > 0").selectExpr(
        "loan_id", "paid_date AS day", "paid_amount AS paid", "0 AS principal"
    )
    return _build_balance_spans(
        loan_lifecycle, stg_repayment_schedule, payments, params, skew
    ).drop("outstanding_principal")


def get_last_span_per_month(spans: DataFrame, params: Params) -> DataFrame:
    """Return one row per loan and ``month``, with its state as of ``to_date``, its last day on the book that month."""
    last_day = f"least(last_day(month), closed_date, {literal(params.as_of)})"
    return split_by_month(spans).filter(f"to_date = {last_day}")


def _build_balance_spans(
    loans: DataFrame,
    schedule: DataFrame,
    payments: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    entries = _build_ledger(schedule, payments, params, skew).unionByName(
        _get_status_change_dates(loans, params), allowMissingColumns=True
    )
    window_spec = "PARTITION BY loan_id ORDER BY day"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    balances = entries.selectExpr(
        "loan_id",
        "day",
        "owed_through",
        f"lead(day) OVER ({window_spec}) AS next_day",
        f"last(loan, true) {running_window} AS loan",
        *(
            f"coalesce(sum({column}) {running_window}, 0) AS {column}"
            for column in ("due", "paid", "principal")
        ),
    )
    return _with_oldest_unpaid_date(balances, params).selectExpr(
        "loan_id",
        "day AS from_date",
        "least(date_sub(next_day, 1), loan.last_day) AS to_date",
        "loan.status_name",
        "loan.disbursed_date",
        "loan.closed_date",
        "greatest(coalesce(loan.nominal_loan, 0) - principal, 0) AS outstanding_principal",
        "paid AS paid_amount_to_date",
        "due AS due_amount_to_date",
        "greatest(due - paid, 0) AS overdue_amount",
        "oldest_unpaid_date",
    )


def _build_ledger(
    schedule: DataFrame, payments: DataFrame, params: Params, skew: SourceSkew
) -> DataFrame:
    """Union each loan's installments and payments into dated entries. ``owed_through`` is the cumulative amount due.

    Hot keys are aggregated by day, which caps them at one row per date and makes regular window functions safe.
    """
    installments = scan(
        schedule.selectExpr(
            "loan_id",
            "installment_no",
            "schedule_id",
            "due_date AS day",
            "due_amount AS due",
        ),
        ["loan_id"],
        ["installment_no", "schedule_id"],
        skew.hot_keys(repayment_schedule="loan_id"),
        owed_through=RunningTotal("due"),
    ).drop("installment_no", "schedule_id")
    entries = installments.unionByName(payments, allowMissingColumns=True).filter(
        f"day <= {literal(params.as_of)}"
    )
    # Each skew branch reads the entries, so materialize them to avoid recomputing the upstream allocation.
    hot_keys = skew.hot_accounts()
    return apply_with_skew_split(
        materialize(entries, "ledger") if hot_keys else entries,
        ["loan_id"],
        hot_keys,
        _aggregate_hot_keys_by_day,
    )


def _aggregate_hot_keys_by_day(entries: DataFrame, lane: SkewBranch) -> DataFrame:
    if not lane.is_hot:
        return entries
    sum_exprs = (
        f"sum({column}) AS {column}" for column in ("due", "paid", "principal")
    )
    return entries.groupBy("loan_id", "day").agg(
        *exprs(*sum_exprs, "max(owed_through) AS owed_through")
    )


def _get_status_change_dates(loan_lifecycle: DataFrame, params: Params) -> DataFrame:
    """Return the dates on which each loan enters the book or changes status, with the attributes needed for spans."""
    offset = params.utc_offset_hours if params.local_status_date else 0
    repaid_on = local_date("repaid_at", offset)
    written_off_on = local_date("written_off_at", offset)
    status = f"CASE WHEN {written_off_on} <= day THEN 'written_off' WHEN {repaid_on} <= day THEN 'repaid' END"
    status_changes = get_booked_loans(loan_lifecycle, params).selectExpr(
        "*", f"explode(array(first_day, {repaid_on}, {written_off_on})) AS day"
    )
    return status_changes.filter("day BETWEEN first_day AND last_day").selectExpr(
        "loan_id",
        "day",
        f"struct(coalesce({status}, 'disbursed') AS status_name, disbursed_date, closed_date, last_day, nominal_loan)"
        " AS loan",
    )


def _with_oldest_unpaid_date(balances: DataFrame, params: Params) -> DataFrame:
    """Filter to the rows that start a span, and add the earliest due date not covered by payments to date.

    Installments and spans are sorted together by amount: installments by cumulative amount due, spans by cumulative
    amount paid. In descending order, the installments preceding a span are exactly those not yet fully paid.
    """
    is_span_start = "day <= loan.last_day AND NOT next_day <=> day"
    amount_levels = balances.selectExpr(
        "*",
        f"""inline(array(
            struct(false AS is_span, owed_through AS level),
            struct(true AS is_span, IF({is_span_start}, paid + {literal(params.tolerance)}, NULL) AS level)))""",
    ).filter("level IS NOT NULL")
    window_spec = "PARTITION BY loan_id ORDER BY level DESC, is_span DESC ROWS UNBOUNDED PRECEDING"
    unpaid_dates = amount_levels.selectExpr(
        "*", f"min(IF(is_span, NULL, day)) OVER ({window_spec}) AS oldest_unpaid_date"
    )
    return unpaid_dates.filter("is_span")
