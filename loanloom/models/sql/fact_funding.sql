SELECT fund_id, loan_id, lender_customer_id, coalesce(customer_key, 'UNKNOWN#1') AS lender_customer_key,
    coalesce(borrower_customer_key, 'UNKNOWN#1') AS borrower_customer_key, loan_type_id, partner_id, grade,
    disbursement_cohort, funded_at, funded_at::DATE AS funded_date, fund_status, committed_amount, fund_ratio,
    coalesce(settled, 0) AS settled_amount, settled_amount + $tolerance >= committed_amount AS is_fully_settled,
    current_status_name AS loan_status_name, current_status_name = 'disbursed' AS is_loan_active,
    round(coalesce(outstanding_principal, 0) * fund_ratio, 6)::DECIMAL(38, 6) AS current_exposure_amount,
    stg_fund.source_updated_at
FROM stg_fund
LEFT JOIN fact_loan USING (loan_id)
LEFT JOIN (SELECT fund_id, sum(amount) AS settled FROM stg_fund_record WHERE is_settled GROUP BY ALL) USING (fund_id)
LEFT JOIN dim_customer ON customer_id = lender_customer_id
    AND (sequence_no = 1 OR valid_from <= funded_at) AND (is_current OR funded_at < valid_to)
