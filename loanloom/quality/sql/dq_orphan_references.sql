WITH parents AS (
    SELECT 'loan_id' AS column_name, loan_id AS missing_value FROM stg_loan
    UNION ALL SELECT 'fund_id', fund_id FROM stg_fund
    UNION ALL SELECT unnest(['movement_id', 'source_movement_id']), code
    FROM code_lookup
    WHERE code_set = 'movement_status'
),
children AS (
    SELECT 'stg_loan' AS model, 'source_movement_id' AS column_name, source_movement_id AS missing_value FROM stg_loan
    UNION ALL SELECT 'stg_loan_movement', 'movement_id', movement_id FROM stg_loan_movement
    UNION ALL SELECT 'stg_fund_record', 'fund_id', fund_id FROM stg_fund_record
    UNION ALL SELECT 'stg_loan_movement', 'loan_id', loan_id FROM stg_loan_movement
    UNION ALL SELECT 'stg_disbursement', 'loan_id', loan_id FROM stg_disbursement
    UNION ALL SELECT 'stg_partner_loan', 'loan_id', loan_id FROM stg_partner_loan
    UNION ALL SELECT 'stg_fund', 'loan_id', loan_id FROM stg_fund
    UNION ALL SELECT 'stg_insurance', 'loan_id', loan_id FROM stg_insurance
    UNION ALL SELECT 'stg_repayment_schedule', 'loan_id', loan_id FROM stg_repayment_schedule
    UNION ALL SELECT 'stg_repayment', 'loan_id', loan_id FROM stg_repayment
)
SELECT *, count(*) AS row_count
FROM children
ANTI JOIN parents USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
