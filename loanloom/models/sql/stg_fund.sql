SELECT DISTINCT id AS fund_id, loan_id, lender_account_id AS lender_customer_id,
    try_cast(nominal::VARCHAR AS DECIMAL(28, 6)) AS committed_amount,
    try_cast(fund_ratio::VARCHAR AS DECIMAL(28, 6)) AS fund_ratio,
    lower(status) AS fund_status, created_at AS funded_at, updated_at AS source_updated_at
FROM fund
