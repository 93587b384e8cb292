SELECT schedule_id, loan_id, installment_no, coalesce(borrower_customer_key, 'UNKNOWN#1') AS borrower_customer_key,
    loan_type_id, partner_id, repayment_mode, grade, disbursement_cohort, due_date, due_principal, due_interest,
    due_amount, paid_amount, paid_principal, paid_interest,
    greatest(coalesce(due_amount, 0) - paid_amount, 0) AS remaining_amount, fully_paid_date,
    fully_paid_date IS NOT NULL AS is_fully_paid, (fully_paid_date - due_date)::INT AS days_late_to_full_payment
FROM installment_progress
LEFT JOIN fact_loan USING (loan_id)
