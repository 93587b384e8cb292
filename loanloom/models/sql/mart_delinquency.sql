WITH totals AS (
    SELECT snapshot_date, loan_type_id, partner_id, grade, count(*) AS loans_on_book,
        count(*) FILTER (is_active) AS loans_active,
        coalesce(sum(s.outstanding_principal) FILTER (is_active), 0) AS outstanding_principal,
        coalesce(sum(overdue_amount) FILTER (is_active), 0) AS overdue_amount,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND dpd_bucket = 'current'), 0) AS outstanding_current,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND dpd_bucket = '1-30'), 0) AS outstanding_dpd_1_30,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND dpd_bucket = '31-60'), 0) AS outstanding_dpd_31_60,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND dpd_bucket = '61-90'), 0) AS outstanding_dpd_61_90,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND dpd_bucket = '90+'), 0) AS outstanding_dpd_90_plus,
        count(*) FILTER (is_active AND days_past_due > 0) AS loans_delinquent,
        count(*) FILTER (is_active AND days_past_due > 30) AS loans_par30,
        count(*) FILTER (is_active AND days_past_due > 90) AS loans_npl_90,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND days_past_due > 0), 0) AS outstanding_delinquent,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND days_past_due > 30), 0) AS outstanding_par30,
        coalesce(sum(s.outstanding_principal) FILTER (is_active AND days_past_due > 90), 0) AS outstanding_npl_90,
        count(*) FILTER (is_closing_day AND status_name = 'written_off') AS loans_written_off_today,
        count(*) FILTER (is_closing_day AND status_name = 'repaid') AS loans_repaid_today
    FROM fact_loan_daily_snapshot s
    GROUP BY ALL
)
SELECT totals.*, loans_delinquent / nullif(loans_active, 0) AS delinquency_rate_by_count,
    outstanding_delinquent::DOUBLE / nullif(outstanding_principal, 0) AS delinquency_rate_by_amount,
    outstanding_par30::DOUBLE / nullif(outstanding_principal, 0) AS par30_rate,
    outstanding_npl_90::DOUBLE / nullif(outstanding_principal, 0) AS npl90_rate, 1 - npl90_rate AS tkb90,
    year_month_no, is_month_end, snapshot_date = DATE '$as_of' AS is_latest
FROM totals
JOIN dim_date ON date_day = snapshot_date
