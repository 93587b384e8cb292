SELECT format('{}#{}', repayment_id, coalesce(installment_no::VARCHAR, 'over')) AS repayment_allocation_key,
    repayment_id, transfer_id, loan_id, schedule_id, installment_no,
    coalesce(borrower_customer_key, 'UNKNOWN#1') AS borrower_customer_key, loan_type_id, partner_id, repayment_mode,
    grade, paid_at, paid_date, payment_channel, paid_amount AS transfer_amount, allocated_amount,
    allocated_principal, allocated_interest, due_date, (paid_date - due_date)::INT AS days_late,
    (days_late > 0) IS TRUE AS is_late, installment_no IS NULL AS is_overpayment
FROM int_repayment_allocation
LEFT JOIN fact_loan USING (loan_id)
