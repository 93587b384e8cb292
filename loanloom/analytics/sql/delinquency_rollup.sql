WITH totals AS (
    SELECT snapshot_date, grouping(loan_type_id, partner_id, grade)::INT AS rollup_level, loan_type_id, partner_id,
        grade, sum(loans_active)::BIGINT AS loans_active, sum(outstanding_principal) AS outstanding_principal,
        sum(outstanding_par30) AS outstanding_par30, sum(outstanding_npl_90) AS outstanding_npl_90
    FROM mart_delinquency
    WHERE is_month_end OR is_latest
    GROUP BY snapshot_date, CUBE (loan_type_id, partner_id, grade)
)
SELECT *, outstanding_par30::DOUBLE / nullif(outstanding_principal, 0) AS par30_rate,
    outstanding_npl_90::DOUBLE / nullif(outstanding_principal, 0) AS npl90_rate
FROM totals
