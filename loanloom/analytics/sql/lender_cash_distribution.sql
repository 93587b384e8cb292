SELECT lender_customer_id, date_trunc('month', paid_date)::DATE AS paid_month, count(DISTINCT loan_id) AS paying_loans,
    sum(coalesce(allocated_principal, 0) * fund_ratio)::DOUBLE AS principal_received,
    sum(coalesce(allocated_interest, 0) * fund_ratio)::DOUBLE AS interest_received
FROM int_repayment_allocation
JOIN stg_fund USING (loan_id)
WHERE schedule_id IS NOT NULL AND fund_ratio > 0
GROUP BY ALL
