"""Credit risk definitions: ageing buckets, delinquency thresholds and the credit score range."""

# Ageing buckets from best to worst, and the maximum days past due for each bucket except the last.
AGEING_BUCKETS = ("current", "1-30", "31-60", "61-90", "90+")
AGEING_LIMITS = (0, 30, 60, 90)

# Days past due above which a loan counts as portfolio at risk (PAR) or non-performing (NPL).
PAR_DAYS = 30
NPL_DAYS = 90

# Valid credit score range. Values outside it are placeholders.
LOWEST_SCORE = 300
HIGHEST_SCORE = 850


def dpd_bucket(days_past_due: str) -> str:
    """Map days past due to an ageing bucket."""
    when_clauses = (
        f"WHEN {days_past_due} <= {limit} THEN '{bucket}'"
        for limit, bucket in zip(AGEING_LIMITS, AGEING_BUCKETS)
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{AGEING_BUCKETS[-1]}' END"
