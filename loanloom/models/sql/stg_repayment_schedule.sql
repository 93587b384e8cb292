SELECT DISTINCT id AS schedule_id, loan_id, installment_no, due_date,
    try_cast(due_principal::VARCHAR AS DECIMAL(28, 6)) AS due_principal,
    try_cast(due_interest::VARCHAR AS DECIMAL(28, 6)) AS due_interest,
    try_cast(due_amount::VARCHAR AS DECIMAL(28, 6)) AS due_amount
FROM repayment_schedule
