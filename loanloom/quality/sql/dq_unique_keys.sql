-- The other models' keys are unique by their definitions.
WITH keys AS (
    SELECT 'stg_repayment_schedule' AS model, [loan_id, installment_no::VARCHAR] AS key
    FROM stg_repayment_schedule
    UNION ALL
    SELECT 'fact_repayment_schedule' AS model, [loan_id, installment_no::VARCHAR] AS key
    FROM fact_repayment_schedule
    UNION ALL
    SELECT 'fact_repayment' AS model, [repayment_allocation_key] AS key
    FROM fact_repayment
    UNION ALL
    SELECT 'mart_loan_performance' AS model,
        [disbursement_cohort::VARCHAR, loan_type_id, partner_id, grade, repayment_mode] AS key
    FROM mart_loan_performance
)
SELECT model, array_to_string([coalesce(part, '<null>') FOR part IN key], '|') AS key_value, count(*) AS row_count
FROM keys
GROUP BY model, key
HAVING row_count > 1
