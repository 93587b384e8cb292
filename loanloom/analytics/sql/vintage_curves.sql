WITH crossings AS (
    SELECT loan_id, min(snapshot_date) FILTER (days_past_due > 30) AS beyond_30,
        min(snapshot_date) FILTER (days_past_due > 90) AS beyond_90
    FROM loan_daily_arrears
    GROUP BY loan_id
)
SELECT disbursement_cohort, date_diff('month', disbursed_date, date_day)::INT AS months_on_book,
    count(*) AS cohort_loans, count(*) FILTER (beyond_30 <= date_day) AS loans_ever_30dpd,
    count(*) FILTER (beyond_90 <= date_day) AS loans_ever_90dpd,
    loans_ever_30dpd / cohort_loans AS share_ever_30dpd, loans_ever_90dpd / cohort_loans AS share_ever_90dpd
FROM loan_lifecycle
JOIN dim_date ON is_month_end AND date_day BETWEEN disbursed_date AND DATE '$as_of'
LEFT JOIN crossings USING (loan_id)
WHERE date_trunc('month', disbursed_date) >= DATE '$calendar_start'
GROUP BY disbursement_cohort, months_on_book
