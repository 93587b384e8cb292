SELECT 'no_overpayment' AS rule, 'warn' AS severity, loan_id, repayment_id AS row_id, allocated_amount AS amount
FROM int_repayment_allocation
WHERE schedule_id IS NULL
UNION ALL
SELECT 'repaid_nothing_remaining', 'error', loan_id, schedule_id, due_amount - paid_amount
FROM installment_progress
WHERE due_amount > paid_amount + $tolerance
    AND loan_id IN (SELECT loan_id FROM loan_lifecycle WHERE current_status_name = 'repaid')
