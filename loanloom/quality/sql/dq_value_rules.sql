SELECT 'accepted_repayment_mode' AS rule, 'error' AS severity, 'stg_loan' AS model, loan_id AS row_id
FROM stg_loan
WHERE repayment_mode <> 'installment' AND repayment_mode <> 'lump_sum'
UNION ALL
SELECT 'due_amount_adds_up', 'error', 'stg_repayment_schedule', schedule_id
FROM stg_repayment_schedule
WHERE due_amount NOT BETWEEN due_principal + due_interest - 1 AND due_principal + due_interest + 1
UNION ALL
SELECT 'positive_payment', 'error', 'stg_repayment', repayment_id FROM stg_repayment WHERE NOT paid_amount > 0
UNION ALL
SELECT 'status_mapped', 'warn', 'dim_movement_status', movement_id
FROM dim_movement_status
WHERE status_name = 'unmapped'
