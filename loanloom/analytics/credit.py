"""Credit grade migration and credit score performance reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    exprs,
    literal,
    local_date,
    ratio,
)
from loanloom.models.loans import with_borrower_at_request
from loanloom.models.lookups import UNKNOWN
from loanloom.params import Params
from loanloom.sources.skew import SourceSkew

_SCORE_BANDS = (HIGHEST_SCORE - LOWEST_SCORE) // 50


def grade_migration(
    customer_history: DataFrame, params: Params, period_months: int = 6
) -> DataFrame:
    """Count customer transitions between credit grades for each complete period since the calendar start.

    Each customer version is exploded to the period boundaries at which it is valid. This yields one row per
    customer and boundary, regardless of the number of versions.
    """
    bounds = f"sequence({literal(params.calendar_start)}, {literal(params.as_of)}, INTERVAL {period_months} MONTHS)"
    snapshots = customer_history.selectExpr(
        "*", f"explode({bounds}) AS period_start"
    ).filter(
        "event_ts <= CAST(period_start AS TIMESTAMP_NTZ) AND CAST(period_start AS TIMESTAMP_NTZ) < valid_to"
    )
    grade = "coalesce(credit_grade, 'unscored')"
    window = "PARTITION BY customer_id ORDER BY period_start"
    transitions = snapshots.selectExpr(
        "period_start",
        f"{grade} AS from_grade",
        f"lead({grade}) OVER ({window}) AS to_grade",
        f"lead(CAST(credit_score AS BIGINT)) OVER ({window}) - credit_score AS score_change",
    ).filter("to_grade IS NOT NULL")
    totals = transitions.groupBy("period_start", "from_grade", "to_grade").agg(
        *exprs("count(*) AS customers", "avg(score_change) AS avg_score_change")
    )
    return totals.selectExpr(
        "* EXCEPT (avg_score_change)",
        "customers / sum(customers) OVER (PARTITION BY period_start, from_grade) AS migration_rate",
        "avg_score_change",
    )


def join_scores_with_outcomes(
    loan_borrower_at_request: DataFrame, loan_first_payment_default: DataFrame
) -> DataFrame:
    """Return loans with a credit score at request time and an observable first payment default (FPD) outcome."""
    scored = loan_borrower_at_request.filter("credit_score_at_request IS NOT NULL")
    return scored.join(
        loan_first_payment_default.filter("is_fpd_observable"), "loan_id"
    )


def score_discrimination(
    stg_loan: DataFrame,
    loan_borrower_at_request: DataFrame,
    loan_first_payment_default: DataFrame,
) -> DataFrame:
    """Measure how well the score at request time separates first payment defaults from good loans, per loan type."""
    types = stg_loan.selectExpr(
        "loan_id", f"coalesce(loan_type_id, '{UNKNOWN}') AS loan_type_id"
    )
    loans = join_scores_with_outcomes(
        loan_borrower_at_request, loan_first_payment_default
    ).join(types, "loan_id")
    return compute_auc_ks(
        loans, ["loan_type_id"], score="credit_score_at_request", is_bad="is_fpd"
    )


def compute_auc_ks(
    loans: DataFrame, group_cols: Sequence[str], score: str, is_bad: str
) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic for a score where higher is better.

    Both are derived from the good and bad loan counts at each score, so the window processes one row per distinct
    score. Ties count as half. Both metrics are null for a group with no good loans or no bad loans.
    """
    counts = loans.groupBy(*exprs(*group_cols, f"{score} AS score")).agg(
        *exprs(f"count_if(NOT {is_bad}) AS good", f"count_if({is_bad}) AS bad")
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}"

    def class_share(numerator: str, count_col: str) -> str:
        return ratio(numerator, f"sum({count_col}) OVER ({partition_by})")

    def cumulative_sum(count_col: str) -> str:
        return f"sum({count_col}) OVER ({partition_by} ORDER BY score)"

    bad_share_below = class_share(f"{cumulative_sum('bad')} - bad / 2", "bad")
    curves = counts.selectExpr(
        "*",
        f"{class_share('good', 'good')} * {bad_share_below} AS area",
        f"abs({class_share(cumulative_sum('bad'), 'bad')} - {class_share(cumulative_sum('good'), 'good')}) AS gap",
    )
    return curves.groupBy(*group_cols).agg(
        *exprs(
            "sum(good) AS good_loans",
            "sum(bad) AS bad_loans",
            "sum(area) AS auc",
            "max(gap) AS ks",
        )
    )


def score_stability(
    stg_loan: DataFrame, customer_history: DataFrame, params: Params, skew: SourceSkew
) -> DataFrame:
    """Measure quarter-over-quarter drift in the distribution of applicant scores.

    ``stability_index`` is the population stability index (PSI) over 50-point bands plus one for unscored applicants.
    Values below 0.1 are commonly considered stable; above 0.25, models that use the score should be refitted. Each
    band gets a pseudocount of 0.5 so that the index stays finite when a band is empty.
    """
    band = f"coalesce(width_bucket(credit_score_at_request, {LOWEST_SCORE}, {HIGHEST_SCORE}, {_SCORE_BANDS}), -1)"
    bands = range(-1, _SCORE_BANDS + 2)
    shares = ", ".join(
        f"(count_if(band = {band_id}) + 0.5D) / (count(*) + {len(bands) / 2}D)"
        for band_id in bands
    )
    applications = with_borrower_at_request(
        stg_loan, customer_history, skew
    ).selectExpr(
        f"trunc({local_date('requested_at', params.utc_offset_hours)}, 'QUARTER') AS request_quarter",
        f"{band} AS band",
    )
    quarters = applications.groupBy("request_quarter").agg(
        *exprs(
            "count(*) AS applications",
            "count_if(band < 0) AS unscored_applications",
            f"array({shares}) AS shares",
        )
    )
    window = "OVER (PARTITION BY band ORDER BY request_quarter)"
    is_consecutive = f"lag(request_quarter) {window} = add_months(request_quarter, -3)"
    with_previous = quarters.selectExpr(
        "* EXCEPT (shares)", "posexplode(shares) AS (band, share)"
    ).selectExpr("*", f"IF({is_consecutive}, lag(share) {window}, NULL) AS earlier")
    return with_previous.groupBy(
        "request_quarter", "applications", "unscored_applications"
    ).agg(*exprs("sum((share - earlier) * ln(share / earlier)) AS stability_index"))
