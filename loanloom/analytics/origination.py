"""Loan origination reports: the conversion funnel and point-in-time borrower history."""

from pyspark.sql import DataFrame

from loanloom.functions import exprs, local_date, micros_between, month_start
from loanloom.operators.lineage import materialize
from loanloom.operators.measures import LastNonNull, RunningTotal
from loanloom.operators.ranks import flag_median_rows
from loanloom.operators.scans import scan
from loanloom.operators.skew import find_hot_keys
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

_FUNNEL_STAGES = ("approved", "rejected", "cancelled", "funding", "disbursed")
_MICROS_PER_HOUR = 3_600_000_000


def funnel(
    loan_applications: DataFrame, int_loan_milestones: DataFrame, params: Params
) -> DataFrame:
    """Compute application counts by stage and the exact median time to disbursement, per request month and channel."""
    group_cols = ["request_month", "origination_channel"]
    loans = loan_applications.join(
        int_loan_milestones.drop("requested_at"), "loan_id", "left"
    ).selectExpr(
        "loan_id",
        f"{month_start(local_date('requested_at', params.utc_offset_hours))} AS request_month",
        "origination_channel",
        *(f"{stage}_at IS NOT NULL AS is_{stage}" for stage in _FUNNEL_STAGES),
        f"{micros_between('requested_at', 'disbursed_at')} AS wait",
    )
    loans = materialize(loans, "funnel")
    partition_cols = [*group_cols, "is_disbursed"]
    ranked = flag_median_rows(
        loans, partition_cols, ["wait", "loan_id"], find_hot_keys(loans, partition_cols)
    )
    return ranked.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS applications",
            *(f"count_if(is_{stage}) AS loans_{stage}" for stage in _FUNNEL_STAGES),
            "count_if(is_disbursed) / count(*) AS conversion_rate",
            f"avg(wait) FILTER (WHERE is_middle) / {_MICROS_PER_HOUR} AS median_hours_to_disbursement",
        )
    )


def borrower_history_at_request(
    loan_lifecycle: DataFrame, skew: SourceSkew
) -> DataFrame:
    """Compute the borrower's prior loans, write-offs and open debt as of each application's request time.

    Loans are unpivoted into a per-borrower event timeline, and each application takes the running totals at its
    timestamp. This is linear in the number of loans per borrower, whereas a self-join would be quadratic.
    """
    # Clamp timestamps so that no event precedes the request and closure never precedes disbursement.
    events = loan_lifecycle.selectExpr(
        "loan_id",
        "borrower_customer_id",
        "nominal_loan",
        """stack(5,
            'asks', true, applied_at,
            'requested', true, applied_at,
            'disbursed', disbursed_at IS NOT NULL, greatest(applied_at, disbursed_at),
            'written_off', written_off_at IS NOT NULL, greatest(applied_at, written_off_at),
            'closed', disbursed_at IS NOT NULL AND closed_at IS NOT NULL, greatest(applied_at, disbursed_at, closed_at)
        ) AS (event, happened, moment)""",
    )
    open_loans_delta = "CASE event WHEN 'disbursed' THEN 1 WHEN 'closed' THEN -1 END"
    timeline = scan(
        events.filter("happened").selectExpr("*", "event <> 'asks' AS is_news"),
        ["borrower_customer_id"],
        # Application rows sort before events with the same timestamp, so they include only strictly earlier events.
        ["moment", "is_news", "loan_id"],
        skew.hot_keys(loan="borrower_account_id"),
        prior_loans=RunningTotal("IF(event = 'requested', 1, 0)"),
        prior_disbursed=RunningTotal("IF(event = 'disbursed', 1, 0)"),
        prior_written_off=RunningTotal("IF(event = 'written_off', 1, 0)"),
        open_loans=RunningTotal(open_loans_delta),
        open_amount=RunningTotal(f"nominal_loan * {open_loans_delta}"),
        previous_requested_at=LastNonNull("IF(event = 'requested', moment, NULL)"),
    )
    return timeline.filter("NOT is_news").drop(
        "nominal_loan", "event", "happened", "moment", "is_news"
    )
