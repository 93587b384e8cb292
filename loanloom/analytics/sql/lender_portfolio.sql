WITH shares AS (
    SELECT lender_customer_id,
        sum(current_exposure_amount)::DOUBLE / sum(sum(current_exposure_amount)) OVER (PARTITION BY lender_customer_id)
            AS share
    FROM fact_funding
    JOIN fact_loan USING (loan_id)
    WHERE current_exposure_amount > 0
    GROUP BY lender_customer_id, borrower_customer_id
),
holdings AS (
    SELECT lender_customer_id, count(*) AS commitments, count(DISTINCT f.loan_id) AS loans,
        coalesce(sum(f.committed_amount), 0) AS committed_amount,
        coalesce(sum(f.current_exposure_amount), 0) AS current_exposure_amount,
        coalesce(sum(f.current_exposure_amount) FILTER (is_active AND is_npl_90), 0) AS npl_exposure_amount
    FROM fact_funding f
    LEFT JOIN fact_loan_daily_snapshot s ON s.loan_id = f.loan_id AND snapshot_date = DATE '$as_of'
    GROUP BY lender_customer_id
)
SELECT holdings.*, max(share) AS top_borrower_share, sum(share * share) AS concentration_index
FROM holdings
LEFT JOIN shares USING (lender_customer_id)
GROUP BY ALL
