SELECT loan_id, daily.outstanding_principal AS snapshot_outstanding,
    fact_loan.outstanding_principal AS fact_outstanding, snapshot_outstanding - fact_outstanding AS difference,
    difference BETWEEN -$tolerance AND $tolerance AS is_passed
FROM fact_loan
JOIN fact_loan_daily_snapshot daily USING (loan_id)
WHERE current_status_name = 'disbursed' AND snapshot_date = DATE '$as_of'
