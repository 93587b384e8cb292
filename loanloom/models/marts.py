"""Reporting marts. Ratios are always computed from totals, never averaged."""

from pyspark.sql import DataFrame

from loanloom.functions import (
    AGEING_BUCKETS,
    AGEING_LIMITS,
    NPL_DAYS,
    PAR_DAYS,
    dpd_bucket,
    exprs,
    literal,
    ratio,
    sum_or_zero,
    year_month,
)
from loanloom.models.balances import IS_ACTIVE, days_past_due
from loanloom.models.funding import EXPOSURE, with_loan_columns
from loanloom.models.loans import is_fpd_observable
from loanloom.models.lookups import UNKNOWN
from loanloom.operators.spans import sum_spans_by_day, explode_days, split_at_dates
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

# Maps each customer segment type to the SQL expression for its segment value.
SEGMENTATIONS = {
    "entity_type": "entity_type",
    "customer_role": "customer_role",
    "origination_channel": "coalesce(origination_channel, 'no_loan')",
    "province": "coalesce(province_id, 'unknown')",
}

_SEGMENT_COLUMNS = ("loan_type_id", "partner_id", "grade")
_BUCKET_COLUMNS = dict(
    zip(
        AGEING_BUCKETS, ("current", "dpd_1_30", "dpd_31_60", "dpd_61_90", "dpd_90_plus")
    )
)
_DPD_THRESHOLDS = {"delinquent": 0, "par30": PAR_DAYS, "npl_90": NPL_DAYS}


def mart_delinquency(
    loan_spans: DataFrame, loan_applications: DataFrame, params: Params
) -> DataFrame:
    """Compute portfolio quality metrics per day, loan type, partner and grade.

    Equivalent to aggregating the daily snapshot, without materializing a row per loan and day. Spans are split where
    a loan changes ageing bucket or closes, then summed per segment. Only those totals are exploded into daily rows.
    """
    segments = loan_applications.selectExpr(
        "loan_id",
        f"coalesce(loan_type_id, '{UNKNOWN}') AS loan_type_id",
        "partner_id",
        "grade",
    )
    split_dates = [
        "closed_date",
        *(f"date_add(oldest_unpaid_date, {limit + 1})" for limit in AGEING_LIMITS),
    ]
    split_spans = split_at_dates(
        loan_spans.join(segments, "loan_id"), split_dates
    ).selectExpr(
        "*",
        f"IF({IS_ACTIVE}, {days_past_due('from_date')}, NULL) AS active_dpd",
        "from_date = closed_date AS is_closing_day",
    )
    totals = sum_spans_by_day(
        split_spans, _SEGMENT_COLUMNS, "loans_on_book", _delinquency_sum_exprs()
    )
    return _with_calendar_columns(
        explode_days(_with_rates(totals), "snapshot_date"), params
    )


def delinquency_of_days(
    fact_loan_daily_snapshot: DataFrame, params: Params
) -> DataFrame:
    """Compute ``mart_delinquency`` from all or some days of a stored snapshot, using map-side aggregation by segment.

    Summing high-precision decimals is slow, so loans that contribute to the same totals are pre-aggregated. This
    takes two decimal sums per loan and day instead of ten.
    """
    limits = sorted({*AGEING_LIMITS, *_DPD_THRESHOLDS.values()}, reverse=True)
    when_clauses = " ".join(
        f"WHEN days_past_due > {limit} THEN {limit + 1}" for limit in limits
    )
    active_dpd = (
        f"IF(is_active, CASE {when_clauses} ELSE days_past_due END, NULL) AS active_dpd"
    )
    group_keys = exprs(
        "snapshot_date", *_SEGMENT_COLUMNS, "status_name", "is_closing_day", active_dpd
    )
    amount_exprs = (
        f"sum({name}) AS {name}" for name in ("outstanding_principal", "overdue_amount")
    )
    pre_aggregated = fact_loan_daily_snapshot.groupBy(*group_keys).agg(
        *exprs("count(*) AS loans", *amount_exprs)
    )
    measures = {"loans_on_book": "loans", **_delinquency_sum_exprs("loans")}
    sum_exprs = (
        f"{sum_or_zero(measure)} AS {name}" for name, measure in measures.items()
    )
    totals = pre_aggregated.groupBy("snapshot_date", *_SEGMENT_COLUMNS).agg(
        *exprs(*sum_exprs)
    )
    return _with_calendar_columns(_with_rates(totals), params)


def _with_rates(totals: DataFrame) -> DataFrame:
    npl_rate = ratio("outstanding_npl_90", "outstanding_principal")
    return totals.selectExpr(
        "*",
        f"{ratio('loans_delinquent', 'loans_active')} AS delinquency_rate_by_count",
        f"{ratio('outstanding_delinquent', 'outstanding_principal')} AS delinquency_rate_by_amount",
        f"{ratio('outstanding_par30', 'outstanding_principal')} AS par30_rate",
        f"{npl_rate} AS npl90_rate",
        f"1 - {npl_rate} AS tkb90",
    )


def _with_calendar_columns(daily_totals: DataFrame, params: Params) -> DataFrame:
    return daily_totals.selectExpr(
        "*",
        f"{year_month('snapshot_date')} AS year_month_no",
        "snapshot_date = last_day(snapshot_date) AS is_month_end",
        f"snapshot_date = {literal(params.as_of)} AS is_latest",
    )


def _delinquency_sum_exprs(n_loans: str = "1") -> dict[str, str]:
    """Return the expression to sum per measure. Rows cover ``n_loans`` loans; ``active_dpd`` is null unless active."""

    def loan_count_if(condition: str) -> str:
        return f"IF({condition}, {n_loans}, NULL)"

    def principal_if(condition: str) -> str:
        return f"IF({condition}, outstanding_principal, NULL)"

    in_bucket = {
        name: f"{IS_ACTIVE} AND {dpd_bucket('active_dpd')} = '{bucket}'"
        for bucket, name in _BUCKET_COLUMNS.items()
    }
    is_late = {
        name: f"active_dpd > {threshold}" for name, threshold in _DPD_THRESHOLDS.items()
    }
    return {
        "loans_active": loan_count_if(IS_ACTIVE),
        "outstanding_principal": principal_if(IS_ACTIVE),
        "overdue_amount": f"IF({IS_ACTIVE}, overdue_amount, NULL)",
        **{
            f"outstanding_{name}": principal_if(condition)
            for name, condition in in_bucket.items()
        },
        **{
            f"loans_{name}": loan_count_if(condition)
            for name, condition in is_late.items()
        },
        **{
            f"outstanding_{name}": principal_if(condition)
            for name, condition in is_late.items()
        },
        "loans_written_off_today": loan_count_if(
            "is_closing_day AND status_name = 'written_off'"
        ),
        "loans_repaid_today": loan_count_if(
            "is_closing_day AND status_name = 'repaid'"
        ),
    }


def mart_loan_performance(
    fact_loan: DataFrame, loan_risk_indicators: DataFrame, params: Params
) -> DataFrame:
    """Aggregate volumes, outcomes, collections and early defaults by disbursement cohort and loan segment.

    Early-delinquency rates include only seasoned loans, and the first payment default rate only loans with an
    observable outcome, to avoid understating the risk of recent cohorts.
    """
    group_keys = (
        "disbursement_cohort",
        "loan_type_id",
        "partner_id",
        "origination_channel",
        "grade",
        "repayment_mode",
    )
    volumes = {
        "loans_disbursed": "count(*)",
        "loans_mature_90d": "count_if(is_mature_90d)",
        "loans_with_observable_fpd": f"count_if({is_fpd_observable(params)})",
        "loans_fpd": "count_if(is_fpd)",
        "avg_credit_score_at_origination": "avg(credit_score_at_request)",
        "disbursed_amount": "sum(nominal_loan)",
        "avg_ticket_size": ratio("sum(nominal_loan)", "count(nominal_loan)"),
        "avg_tenor_months": "avg(tenor_months)",
        "loans_repaid": "count_if(current_status_name = 'repaid')",
        "loans_written_off": "count_if(current_status_name = 'written_off')",
        "loans_active": "count_if(current_status_name = 'disbursed')",
        "written_off_amount": "sum(written_off_amount)",
        "outstanding_principal": "sum(outstanding_principal)",
        "principal_collected": "sum(paid_principal_total)",
        "interest_collected": "sum(paid_interest_total)",
        "total_collected": "sum(paid_amount_total)",
        "due_amount_to_date": "sum(due_amount_to_date)",
    }
    mature_count = volumes["loans_mature_90d"]
    rates = {
        "collection_rate": ratio(
            "sum(paid_on_due_to_date)", volumes["due_amount_to_date"]
        ),
        "write_off_rate_by_amount": ratio(
            volumes["written_off_amount"], volumes["disbursed_amount"]
        ),
        "write_off_rate_by_count": ratio(
            volumes["loans_written_off"], volumes["loans_disbursed"]
        ),
        "avg_max_dpd": "avg(max_dpd)",
        "share_1dpd_within_90d": ratio(
            "count_if(is_mature_90d AND hit_1dpd_within_90d)", mature_count
        ),
        "share_30dpd_within_90d": ratio(
            "count_if(is_mature_90d AND hit_30dpd_within_90d)", mature_count
        ),
        "fpd_rate": ratio(volumes["loans_fpd"], volumes["loans_with_observable_fpd"]),
        "avg_days_request_to_disbursement": "avg(days_request_to_disbursement)",
        "avg_approval_haircut_pct": "avg(approval_haircut_pct)",
        "avg_lender_count": "avg(lender_count)",
        "insured_share": ratio("count_if(has_insurance)", volumes["loans_disbursed"]),
    }
    measures = exprs(
        *(f"{measure} AS {name}" for name, measure in (volumes | rates).items())
    )
    cohorts = (
        fact_loan.join(loan_risk_indicators, "loan_id")
        .groupBy(*group_keys)
        .agg(*measures)
    )
    return cohorts.selectExpr("*", f"{literal(params.as_of)} AS as_of_date")


def mart_customer_360(
    dim_customer: DataFrame,
    loan_positions: DataFrame,
    borrower_repayment_behaviour: DataFrame,
    stg_fund: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Return one row per current customer, with profile attributes and borrowing, repayment and lending metrics."""
    borrowing = loan_positions.groupBy(
        *exprs("borrower_customer_id AS customer_id")
    ).agg(
        *exprs(
            "count(*) AS loans_count",
            "count(disbursed_at) AS loans_disbursed_count",
            "count_if(current_status_name = 'repaid') AS loans_repaid_count",
            "count_if(current_status_name = 'written_off') AS loans_written_off_count",
            "count_if(current_status_name = 'disbursed') AS loans_active_count",
            "sum(nominal_loan) FILTER (WHERE disbursed_at IS NOT NULL) AS total_disbursed_amount",
            "sum(outstanding_principal) FILTER (WHERE current_status_name = 'disbursed')"
            " AS current_outstanding_principal",
            "sum(written_off_amount) AS total_written_off_amount",
            "sum(paid_amount_total) AS total_paid_amount",
            "min(disbursed_date) AS first_disbursed_date",
        )
    )
    commitments = with_loan_columns(
        stg_fund, loan_positions.selectExpr("loan_id", "outstanding_principal"), skew
    )
    lending = commitments.groupBy(*exprs("lender_customer_id AS customer_id")).agg(
        *exprs(
            "count(*) AS fundings_count",
            "sum(committed_amount) AS total_committed_amount",
            f"sum({EXPOSURE}) AS current_exposure_amount",
        )
    )
    customers = dim_customer.filter(f"is_current AND customer_id <> '{UNKNOWN}'")
    for metrics in (borrowing, borrower_repayment_behaviour, lending):
        customers = customers.join(metrics, "customer_id", "left")
    return customers.selectExpr(
        "customer_key",
        "customer_id",
        "entity_type",
        "customer_role",
        "lender_type",
        "origination_channel",
        "province_id",
        "city_id",
        "credit_score",
        "credit_grade",
        *_coalesce_to_zero(
            "loans_count", "loans_disbursed_count", "loans_repaid_count"
        ),
        *_coalesce_to_zero("loans_written_off_count", "loans_active_count"),
        "coalesce(loans_disbursed_count > 1, false) AS is_repeat_borrower",
        *_coalesce_to_zero("total_disbursed_amount", "current_outstanding_principal"),
        *_coalesce_to_zero("total_written_off_amount", "total_paid_amount"),
        "first_disbursed_date",
        *_coalesce_to_zero("max_dpd_ever", "current_dpd"),
        f"coalesce(current_dpd_bucket, '{AGEING_BUCKETS[0]}') AS current_dpd_bucket",
        "coalesce(ever_npl_90, false) AS ever_npl_90",
        *_coalesce_to_zero("installments_due_count", "installments_paid_on_time_count"),
        "on_time_repayment_rate",
        *_coalesce_to_zero(
            "fundings_count", "total_committed_amount", "current_exposure_amount"
        ),
        f"{literal(params.as_of)} AS as_of_date",
    )


def _coalesce_to_zero(*columns: str) -> list[str]:
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def mart_credit_score_by_segment(mart_customer_360: DataFrame) -> DataFrame:
    """Compute the average credit score and realised risk per segment, for all segmentations in one pass."""
    map_entries = ", ".join(
        f"'{name}', {value}" for name, value in SEGMENTATIONS.items()
    )
    customer_segments = mart_customer_360.selectExpr(
        "*", f"explode(map({map_entries})) AS (segment_type, segment_value)"
    )
    return customer_segments.groupBy("segment_type", "segment_value").agg(
        *exprs(
            "count(*) AS customers",
            "count(credit_score) AS customers_scored",
            "avg(credit_score) AS avg_credit_score",
            "count_if(loans_disbursed_count > 0) AS borrowers_with_disbursement",
            "sum(current_outstanding_principal) AS current_outstanding_principal",
            "count_if(ever_npl_90) / count(*) AS share_ever_npl_90",
        )
    )
