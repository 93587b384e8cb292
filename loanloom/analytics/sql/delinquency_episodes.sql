WITH late_days AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date))::INT AS run
    FROM loan_daily_arrears
    WHERE days_past_due > 0
),
spells AS (
    SELECT loan_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*)::INT AS length_days,
        max(days_past_due) AS max_dpd, max(overdue_amount) AS peak_overdue_amount
    FROM late_days
    GROUP BY loan_id, run
)
SELECT spells.loan_id, (row_number() OVER (PARTITION BY spells.loan_id ORDER BY start_date))::INT AS episode_no,
    spells.* EXCLUDE (loan_id),
    CASE WHEN next_day.loan_id IS NOT NULL THEN 'cured' WHEN end_date = DATE '$as_of' THEN 'open' ELSE 'closed' END
        AS outcome
FROM spells
LEFT JOIN loan_daily_arrears next_day ON next_day.loan_id = spells.loan_id AND snapshot_date = end_date + 1
