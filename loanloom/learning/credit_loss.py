"""Lifetime expected credit loss (ECL) of the active loan portfolio.

A loan defaults on a due date when that date's installment stays the oldest unpaid one for more than 90 days, or
until the loan is written off. For every remaining due date of an active loan::

    loss = survival probability * conditional default probability * exposure at default * loss given default

The expected loss is the undiscounted sum of these terms. Each component is estimated from the portfolio's own
history as of the reporting date:

- The default probability of a due date is its share of the schedule, times the default intensity of its phase (the
  first due date, or a third of the schedule), times the relative risk of the loan's grade, score band and channel.
  For an overdue date, it is at least the historical default rate of its ageing bucket.
- The exposure at default is the outstanding principal, amortised according to the schedule.
- The loss given default (LGD) is the share of the principal at default that was never recovered, by insurance status.

Estimates are smoothed towards the portfolio average with a fixed prior weight, to keep small segments stable.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions import (
    AGEING_LIMITS,
    NPL_DAYS,
    PAR_DAYS,
    dpd_bucket,
    exprs,
    literal,
    ratio,
)
from loanloom.learning.first_payment import HAS_SCORE, get_point_in_time_applications
from loanloom.models.balances import days_past_due, first_day_exceeding_dpd, is_live
from loanloom.models.loans import join_on_loan_id
from loanloom.params import Params
from loanloom.session import run_concurrently
from loanloom.sources.skew import SourceSkew

_SEGMENT_COLUMNS = ["risk_grade", "score_band", "origination_channel"]

# Prior weights for smoothing towards the portfolio average, in full schedules, expected defaults and defaulted loans.
_PRIOR_SCHEDULES = 20
_PRIOR_DEFAULTS = 5
_PRIOR_DEFAULTED_LOANS = 10

# Recoveries count as complete this many days after a default.
_WORKOUT_DAYS = 180

_DUE_DATE_WINDOW = "PARTITION BY loan_id ORDER BY due_date"
_PRECEDING_WINDOW = (
    f"{_DUE_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def summarize_loan_states(loan_spans: DataFrame, params: Params) -> DataFrame:
    """Return each booked loan's ``first_default`` and, if it is active, its state on the reporting date (``today``)."""
    default_day = f"coalesce({first_day_exceeding_dpd(NPL_DAYS)}, IF(status_name = 'written_off', from_date, NULL))"
    default_state = f"struct({default_day} AS day, oldest_unpaid_date AS due_date, outstanding_principal AS principal)"
    current_state = f"struct(outstanding_principal AS principal, oldest_unpaid_date, {days_past_due('to_date')} AS days_late)"
    return loan_spans.groupBy("loan_id").agg(
        *exprs(
            f"min({default_state}) FILTER (WHERE {default_day} IS NOT NULL) AS first_default",
            f"max({current_state}) FILTER (WHERE {is_live(params)}) AS today",
        )
    )


def due_date_history(
    loan_applications: DataFrame,
    customer_history: DataFrame,
    stg_insurance: DataFrame,
    stg_repayment_schedule: DataFrame,
    int_repayment_allocation: DataFrame,
    loan_spans: DataFrame,
    params: Params,
    skew: SourceSkew,
) -> DataFrame:
    """Return one row per booked loan and due date, with the loan's attributes and the due date's outcome.

    A due date ``is_decided`` once it is old enough to have defaulted, unless the loan defaulted earlier. A loan
    without a schedule has one row with a null due date. Rows per loan are bounded by the number of calendar days.
    """
    as_of = literal(params.as_of)
    loan_attributes = get_point_in_time_applications(
        loan_applications, customer_history, skew
    ).selectExpr(
        "loan_id",
        "nominal_loan",
        "coalesce(trim(grade), 'ungraded') AS risk_grade",
        f"IF({HAS_SCORE}, CAST(credit_score DIV 100 * 100 AS STRING), 'unscored') AS score_band",
        "origination_channel",
    )
    repayments_by_loan = int_repayment_allocation.filter(
        f"paid_date <= {as_of}"
    ).groupBy("loan_id")
    loans = join_on_loan_id(
        summarize_loan_states(loan_spans, params),
        loan_attributes,
        stg_insurance.selectExpr("loan_id", "insurance_id"),
        repayments_by_loan.agg(*exprs("sum(allocated_principal) AS principal_paid")),
    )
    schedule = stg_repayment_schedule.groupBy("loan_id", "due_date").agg(
        *exprs("sum(due_principal) AS principal_due")
    )
    max_dpd = loan_spans.groupBy(
        *exprs("loan_id", "oldest_unpaid_date AS due_date")
    ).agg(*exprs(f"max({days_past_due('to_date')}) AS deepest"))
    loan_due_dates = loans.join(
        schedule.join(max_dpd, ["loan_id", "due_date"], "left"), "loan_id", "left"
    )

    due_no = f"row_number() OVER ({_DUE_DATE_WINDOW})"
    due_count = "count(*) OVER (PARTITION BY loan_id)"
    # A loan that is written off with nothing overdue defaults on its next due date.
    default_due_date = "coalesce(first_default.due_date, first_default.day)"
    is_workout_complete = f"first_default.principal > 0 AND datediff({as_of}, first_default.day) >= {_WORKOUT_DAYS}"
    unpaid_principal = (
        "greatest(coalesce(nominal_loan, 0) - coalesce(principal_paid, 0), 0)"
    )
    return loan_due_dates.selectExpr(
        "loan_id",
        *_SEGMENT_COLUMNS,
        "insurance_id IS NOT NULL AS has_insurance",
        "today",
        "due_date",
        "deepest",
        f"1 / {due_count} AS schedule_share",
        f"IF({due_no} = 1, 0, ceil(3 * {due_no} / {due_count})) AS phase",
        f"{due_no} = {due_count} AS is_last",
        f"greatest(nominal_loan - coalesce(sum(principal_due) OVER ({_PRECEDING_WINDOW}), 0), 0) AS scheduled_balance",
        f"coalesce(due_date >= {default_due_date}, false) AS is_default",
        f"datediff({as_of}, due_date) > {NPL_DAYS} AND (lag(due_date) OVER ({_DUE_DATE_WINDOW}) >= {default_due_date}) IS NOT TRUE"
        " AS is_decided",
        f"{due_no} = 1 AND {is_workout_complete} AS shows_recovery",
        "first_default.principal AS principal_at_default",
        f"least({unpaid_principal}, first_default.principal) AS principal_lost",
    )


@dataclass(frozen=True)
class LossModel:
    """A fitted ECL model: small lookup tables, with portfolio averages as fallbacks for missing keys."""

    default_timing: DataFrame
    relative_risk: DataFrame
    late_default_chance: DataFrame
    loss_severity: DataFrame
    average_intensity: float
    average_severity: float

    def expected_loss(self, history: DataFrame, params: Params) -> DataFrame:
        """Return the expected loss of each active loan in a ``due_date_history``.

        ``stage`` is 1 for a performing loan, 2 beyond 30 days past due, and 3 (in default) beyond 90.
        """
        log_survival = f"sum(coalesce(log1p(-chance), double('-infinity'))) OVER ({_PRECEDING_WINDOW})"
        is_next_due = f"count(*) OVER ({_PRECEDING_WINDOW}) = 0"
        projections = self._rated_due_dates(history, params).selectExpr(
            "*",
            f"chance * coalesce(exp({log_survival}), 1) AS defaults_here",
            f"IF({is_next_due}, today.principal, least(scheduled_balance, today.principal)) AS exposure",
        )
        stage = f"1 + IF(today.days_late > {PAR_DAYS}, 1, 0) + IF(today.days_late > {NPL_DAYS}, 1, 0)"
        return projections.groupBy("loan_id", *_SEGMENT_COLUMNS).agg(
            *exprs(
                f"max({stage}) AS stage",
                "max(today.days_late) AS days_past_due",
                "max(today.principal) AS outstanding_principal",
                "count(*) AS due_dates_left",
                "least(sum(defaults_here), 1) AS default_probability",
                f"{ratio('sum(defaults_here * exposure)', 'sum(defaults_here)')} AS exposure_at_default",
                "max(loss_given_default) AS loss_given_default",
                "sum(defaults_here * exposure * loss_given_default) AS expected_loss",
            )
        )

    def _rated_due_dates(self, history: DataFrame, params: Params) -> DataFrame:
        """Return each active loan's remaining due dates with their conditional default probability (``chance``)."""
        # Always keep the last due date, to cover principal that the schedule doesn't account for.
        is_remaining = f"due_date >= today.oldest_unpaid_date OR due_date > {literal(params.as_of)} OR is_last"
        bucket = f"IF(due_date = today.oldest_unpaid_date, {dpd_bucket('today.days_late')}, NULL) AS bucket"
        enriched = (
            history.filter(f"today IS NOT NULL AND ({is_remaining})")
            .selectExpr("*", bucket)
            .join(self.default_timing.select("phase", "intensity"), "phase", "left")
            .join(
                self.relative_risk.select(*_SEGMENT_COLUMNS, "relative_risk"),
                _SEGMENT_COLUMNS,
                "left",
            )
            .join(
                self.late_default_chance.select("bucket", "default_chance"),
                "bucket",
                "left",
            )
            .join(
                self.loss_severity.select("has_insurance", "severity"),
                "has_insurance",
                "left",
            )
        )
        baseline_pd = f"schedule_share * coalesce(intensity, {literal(self.average_intensity)}) * coalesce(relative_risk, 1)"
        return enriched.selectExpr(
            "*",
            f"IF(today.days_late > {NPL_DAYS}, 1, least(greatest({baseline_pd}, default_chance), 1)) AS chance",
            f"coalesce(severity, {literal(self.average_severity)}) AS loss_given_default",
        )


def fit_loss_model(
    history: DataFrame, save_table: Callable[[str, DataFrame], DataFrame]
) -> LossModel:
    """Fit a ``LossModel`` on a materialized ``due_date_history``. ``save_table`` saves and returns each named table."""
    loss_rate = ratio(
        *(
            f"sum(principal_{suffix}) FILTER (WHERE shows_recovery)"
            for suffix in ("lost", "at_default")
        )
    )
    # With no history, fall back to a default intensity of 0.5 and an LGD of 100%.
    intensity, severity = history.selectExpr(
        "(count_if(is_decided AND is_default) + 0.5D) / (coalesce(sum(IF(is_decided, schedule_share, 0)), 0) + 1)",
        f"coalesce({loss_rate}, 1)",
    ).first()

    observed = history.filter("is_decided")
    by_phase = _smoothed_default_rates(
        observed, ["phase"], "schedule_share", intensity, _PRIOR_SCHEDULES, "intensity"
    )
    timing = save_table("default_timing", by_phase)
    with_intensity = observed.join(timing.select("phase", "intensity"), "phase")
    losses = history.filter("shows_recovery").groupBy("has_insurance")
    smoothed_severity = _smoothed_rate_expr(
        f"count(*) * {loss_rate}", "count(*)", severity, _PRIOR_DEFAULTED_LOANS
    )
    tables = {
        "relative_risk": _smoothed_default_rates(
            with_intensity,
            _SEGMENT_COLUMNS,
            "schedule_share * intensity",
            1.0,
            _PRIOR_DEFAULTS,
            "relative_risk",
        ),
        "late_default_chance": _default_rate_by_ageing_bucket(observed),
        "loss_severity": losses.agg(
            *exprs("count(*) AS defaults", f"{smoothed_severity} AS severity")
        ),
    }
    saved_tables = run_concurrently(
        history.sparkSession, lambda name: save_table(name, tables[name]), tables
    )
    return LossModel(
        timing, *saved_tables, average_intensity=intensity, average_severity=severity
    )


def _smoothed_default_rates(
    due_dates: DataFrame,
    group_cols: list[str],
    weight: str,
    prior_mean: float,
    prior_weight: int,
    output_col: str,
) -> DataFrame:
    """Return each group's defaults per unit of ``weight``, smoothed towards ``prior_mean``."""
    rate = _smoothed_rate_expr(
        "count_if(is_default)", f"sum({weight})", prior_mean, prior_weight
    )
    return due_dates.groupBy(*group_cols).agg(
        *exprs(
            "count_if(is_default) AS defaults",
            f"sum({weight}) AS weight",
            f"{rate} AS {output_col}",
        )
    )


def _default_rate_by_ageing_bucket(observed: DataFrame) -> DataFrame:
    """Return the default rate among the due dates that reached each ageing bucket."""
    lower_bounds = ", ".join(str(limit + 1) for limit in AGEING_LIMITS)
    buckets_reached = observed.selectExpr(
        "*", f"explode(array({lower_bounds})) AS depth"
    ).filter("deepest >= depth")
    return buckets_reached.groupBy(*exprs(f"{dpd_bucket('depth')} AS bucket")).agg(
        *exprs(
            "count(*) AS due_dates", "count_if(is_default) / count(*) AS default_chance"
        )
    )


def _smoothed_rate_expr(
    events: str, weight: str, prior_mean: float, prior_weight: int
) -> str:
    return f"(({events} + {literal(prior_mean * prior_weight)}) / ({weight} + {prior_weight}))"
