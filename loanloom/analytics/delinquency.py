"""Delinquency reports. All are computed from spans, which avoids shuffling one row per loan per day."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from loanloom.functions import (
    AGEING_BUCKETS,
    NPL_DAYS,
    PAR_DAYS,
    dpd_bucket,
    exprs,
    literal,
    month_start,
    ratio,
    sum_or_zero,
    year_month,
)
from loanloom.models.balances import (
    IS_ACTIVE,
    days_past_due,
    first_day_exceeding_dpd,
    is_live,
    get_last_span_per_month,
)
from loanloom.operators.spans import explode_days
from loanloom.params import Params
from loanloom.sources.records import from_records

# Possible loan states at month end. 'closed' means off the book without being repaid or written off.
STATES = (*AGEING_BUCKETS, "repaid", "written_off", "closed")

# Accuracy for approx_percentile: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def rollup(mart_delinquency: DataFrame) -> DataFrame:
    """Aggregate month-end and latest portfolio quality over all grouping sets of loan type, partner and grade.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for loan type, 2 for partner and 1 for grade.
    """
    dims = ("loan_type_id", "partner_id", "grade")
    measures = (
        "loans_active",
        "outstanding_principal",
        "outstanding_par30",
        "outstanding_npl_90",
    )
    grouping_sets = [
        ["snapshot_date", *subset]
        for size in range(len(dims) + 1)
        for subset in combinations(dims, size)
    ]
    totals = (
        mart_delinquency.filter("is_month_end OR is_latest")
        .groupingSets(grouping_sets, "snapshot_date", *dims)
        .agg(
            *exprs(
                "CAST(grouping_id() AS INT) AS rollup_level",
                *(f"sum({name}) AS {name}" for name in measures),
            )
        )
    )
    return totals.selectExpr(
        "snapshot_date",
        "rollup_level",
        *dims,
        *measures,
        f"{ratio('outstanding_par30', 'outstanding_principal')} AS par30_rate",
        f"{ratio('outstanding_npl_90', 'outstanding_principal')} AS npl90_rate",
    )


def roll_rates(loan_spans: DataFrame, params: Params) -> DataFrame:
    """Compute one-month roll rates of active loans for each month end and ageing bucket."""
    transitions = _monthly_transitions(loan_spans, params).filter(
        "to_state IS NOT NULL"
    )
    totals = transitions.groupBy(
        *exprs("seen_on AS month_end", "state AS from_bucket", "to_state")
    ).agg(
        *exprs(
            "count(*) AS loans", "sum(outstanding_principal) AS outstanding_principal"
        )
    )
    return totals.selectExpr(
        "*",
        "loans / sum(loans) OVER (PARTITION BY month_end, from_bucket) AS roll_rate",
    )


def projection(arrears_spans: DataFrame, params: Params, months: int = 12) -> DataFrame:
    """Project the expected number of currently live loans in each state per month, using a Markov chain.

    A single pass counts both observed transitions and current loans. The result is only a few rows per state, so
    the projection runs on the driver.
    """
    counts = (
        _monthly_transitions(arrears_spans, params)
        .filter(
            f"to_state IS NOT NULL OR (is_active AND seen_on = {literal(params.as_of)})"
        )
        .groupBy("state", "to_state")
        .count()
    )
    transition_counts = np.zeros((len(STATES), len(STATES)))
    initial_counts = np.zeros(len(STATES))
    for state, to_state, count in counts.collect():
        if to_state is None:
            initial_counts[STATES.index(state)] = count
        else:
            transition_counts[STATES.index(state), STATES.index(to_state)] = count
    # Treat states with no observed outgoing transitions as absorbing.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast = (
        (months_ahead, state, float(expected))
        for months_ahead in range(months + 1)
        for state, expected in zip(
            STATES,
            initial_counts @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    )
    return from_records(
        arrears_spans.sparkSession,
        forecast,
        "months_ahead int, state string, expected_loans double",
    )


def _monthly_transitions(spans: DataFrame, params: Params) -> DataFrame:
    """Snapshot each loan on its last on-book day of each month, setting ``to_state`` for fully observed transitions."""
    snapshots = get_last_span_per_month(spans, params).selectExpr(
        "*",
        "to_date AS seen_on",
        f"{IS_ACTIVE} AS is_active",
        f"IF({IS_ACTIVE}, {dpd_bucket(days_past_due('to_date'))}, status_name) AS state",
    )
    month_end_state = "IF(is_active AND seen_on < last_day(seen_on), 'closed', state)"
    starts_transition = f"is_active AND seen_on = last_day(seen_on) AND seen_on < {literal(_last_month_end(params))}"
    next_state = f"lead({month_end_state}, 1, 'closed') OVER (PARTITION BY loan_id ORDER BY seen_on)"
    return snapshots.selectExpr(
        "*", f"IF({starts_transition}, {next_state}, NULL) AS to_state"
    )


def _last_month_end(params: Params) -> date:
    return (params.as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)


def episodes(arrears_spans: DataFrame, params: Params) -> DataFrame:
    """Return each loan's contiguous delinquency episodes, with their duration, severity and outcome."""
    window = "PARTITION BY loan_id ORDER BY to_date"
    past_due = _past_due_spans(arrears_spans).selectExpr(
        "*",
        f"NOT date_add(lag(to_date) OVER ({window}), 1) <=> from_date AS starts_episode",
    )
    numbered = past_due.selectExpr(
        "*", f"CAST(count_if(starts_episode) OVER ({window}) AS INT) AS episode_no"
    )
    outcome = f"""CASE
        WHEN max(to_date) < least(max(closed_date), {literal(params.as_of)}) THEN 'cured'
        WHEN max(to_date) = {literal(params.as_of)} THEN 'open'
        ELSE 'closed' END"""
    return numbered.groupBy("loan_id", "episode_no").agg(
        *exprs(
            "min(from_date) AS start_date",
            "max(to_date) AS end_date",
            "datediff(max(to_date), min(from_date)) + 1 AS length_days",
            f"max({days_past_due('to_date')}) AS max_dpd",
            "max(overdue_amount) AS peak_overdue_amount",
            f"{outcome} AS outcome",
        )
    )


def arrears_quantiles(arrears_spans: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of days past due and overdue amount over all past-due loan-days.

    Spans are exploded to days and aggregated into mergeable sketches in the same task, so only sketches are shuffled.
    """
    by_month = explode_days(_past_due_spans(arrears_spans), "day").groupBy(
        *exprs(f"{month_start('day')} AS snapshot_month")
    )
    quantiles = by_month.agg(
        *exprs(
            "count(*) AS late_loan_days",
            f"approx_percentile({days_past_due('day')}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS dpd",
            f"approx_percentile(CAST(overdue_amount AS DOUBLE), array(0.5, 0.9), {_QUANTILE_ACCURACY}) AS overdue",
        )
    )
    return quantiles.selectExpr(
        "snapshot_month",
        "late_loan_days",
        "dpd[0] AS dpd_p50",
        "dpd[1] AS dpd_p90",
        "dpd[2] AS dpd_p99",
        "overdue[0] AS overdue_p50",
        "overdue[1] AS overdue_p90",
    )


def _past_due_spans(spans: DataFrame) -> DataFrame:
    """Clip each span to the days on which the loan is past due."""
    return spans.withColumn("from_date", *exprs(first_day_exceeding_dpd(0))).filter(
        "from_date IS NOT NULL"
    )


def vintage_curves(
    loan_lifecycle: DataFrame, arrears_spans: DataFrame, params: Params
) -> DataFrame:
    """Compute the share of each disbursement cohort that ever exceeded 30 and 90 days past due, by months on book.

    Loans are pre-aggregated by cohort and the month in which they first exceeded each threshold. Only this aggregate,
    whose size is bounded by the calendar range, is then exploded by month.
    """
    thresholds = (PAR_DAYS, NPL_DAYS)
    first_breaches = arrears_spans.groupBy("loan_id").agg(
        *exprs(
            *(
                f"{month_start(f'min({first_day_exceeding_dpd(days)})')} AS crossed_{days}"
                for days in thresholds
            )
        )
    )
    last_day = literal(_last_month_end(params))
    cohorts = loan_lifecycle.selectExpr(
        "loan_id", f"{month_start('disbursed_date')} AS cohort"
    ).filter(f"cohort BETWEEN {literal(params.calendar_start)} AND {last_day}")
    loans = cohorts.join(first_breaches, "loan_id", "left")
    counts = loans.groupBy(
        "cohort", *(f"crossed_{days}" for days in thresholds)
    ).count()
    cohort_months = counts.selectExpr(
        "*",
        f"posexplode(sequence(cohort, {last_day}, INTERVAL 1 MONTH)) AS (months_on_book, month)",
    )
    ever_dpd_counts = {
        days: sum_or_zero("count", f"crossed_{days} <= month") for days in thresholds
    }
    return cohort_months.groupBy(
        *exprs(f"{year_month('cohort')} AS disbursement_cohort", "months_on_book")
    ).agg(
        *exprs(
            "sum(count) AS cohort_loans",
            *(
                f"{count_expr} AS loans_ever_{days}dpd"
                for days, count_expr in ever_dpd_counts.items()
            ),
            *(
                f"{count_expr} / sum(count) AS share_ever_{days}dpd"
                for days, count_expr in ever_dpd_counts.items()
            ),
        )
    )


def collections_worklist(
    arrears_spans: DataFrame,
    stg_loan: DataFrame,
    dim_customer: DataFrame,
    params: Params,
    per_province: int = 50,
) -> DataFrame:
    """Return the top borrowers per province by overdue amount on the reporting date, with their contact details.

    Spark applies the limit in each map task before the shuffle, so a large province doesn't cause task skew.
    """
    past_due = arrears_spans.filter(
        f"{is_live(params)} AND oldest_unpaid_date < to_date"
    ).join(stg_loan, "loan_id")
    debtors = past_due.groupBy(*exprs("borrower_customer_id AS customer_id")).agg(
        *exprs(
            "count(*) AS late_loans",
            "sum(overdue_amount) AS overdue_amount",
            f"max({days_past_due('to_date')}) AS max_dpd",
        )
    )
    contacts = dim_customer.filter("is_current").selectExpr(
        "customer_id", "province_id AS province", "phone_number"
    )
    with_contacts = debtors.join(contacts, "customer_id", "left").selectExpr(
        "*", "coalesce(province, 'unknown') AS province_id"
    )
    return with_contacts.selectExpr(
        "province_id",
        "row_number() OVER (PARTITION BY province_id ORDER BY overdue_amount DESC, customer_id) AS priority",
        "customer_id",
        "phone_number",
        "late_loans",
        "overdue_amount",
        "max_dpd",
    ).filter(f"priority <= {per_province}")
