WITH seen AS (
    SELECT loan_id, snapshot_date, status_name, outstanding_principal, nominal_loan FROM fact_loan_daily_snapshot
    UNION ALL
    SELECT loan_id, snapshot_date + 1, 'closed', outstanding_principal, nominal_loan FROM fact_loan_daily_snapshot
    WHERE is_active AND is_closing_day AND snapshot_date < DATE '$as_of'
), days AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS book_month, greatest(nominal_loan, 0) AS lent,
        lag(outstanding_principal) OVER life AS day_before
    FROM seen
    WINDOW life AS (PARTITION BY loan_id ORDER BY snapshot_date)
    QUALIFY lag(status_name, 1, 'disbursed') OVER life = 'disbursed'
)
SELECT book_month, count(DISTINCT loan_id) AS loans,
    coalesce(sum(day_before) FILTER (snapshot_date = book_month), 0) AS opening_principal,
    coalesce(sum(lent) FILTER (day_before IS NULL), 0) AS added_principal,
    sum(coalesce(day_before, lent) - outstanding_principal) AS repaid_principal,
    sum(if(status_name = 'written_off', outstanding_principal, 0)) AS written_off_principal,
    sum(if(status_name IN ('repaid', 'closed'), outstanding_principal, 0)) AS waived_principal,
    coalesce(sum(outstanding_principal) FILTER (
        status_name = 'disbursed' AND snapshot_date IN (last_day(snapshot_date), DATE '$as_of')
    ), 0) AS closing_principal
FROM days
GROUP BY book_month
