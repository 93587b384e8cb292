WITH starts AS (
    SELECT *, last_day(snapshot_date + 1) AS next_month_end
    FROM fact_loan_daily_snapshot
    WHERE is_active AND snapshot_date = last_day(snapshot_date) AND last_day(snapshot_date + 1) <= DATE '$as_of'
),
moves AS (
    SELECT starts.snapshot_date AS month_end, starts.dpd_bucket AS from_bucket,
        CASE
            WHEN later.status_name IN ('repaid', 'written_off') THEN later.status_name
            WHEN later.snapshot_date = next_month_end THEN later.dpd_bucket
            ELSE 'closed'
        END AS to_state,
        count(*) AS loans, sum(starts.outstanding_principal) AS outstanding_principal
    FROM starts
    ASOF JOIN fact_loan_daily_snapshot later ON later.loan_id = starts.loan_id AND next_month_end >= later.snapshot_date
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_end, from_bucket) AS roll_rate FROM moves
