SELECT loan_id, l.borrower_customer_id, borrower_customer_key, coalesce(loan_type_id, 'UNKNOWN') AS loan_type_id,
    partner_id, origination_channel, tenor_months, repayment_mode, grade, nominal_request, nominal_loan,
    if(nominal_request > 0 AND nominal_loan > 0, (nominal_request - nominal_loan)::DOUBLE / nominal_request, NULL)
        AS approval_haircut_pct,
    credit_score_at_request, credit_grade_at_request, current_status_name,
    coalesce(l.current_movement_id, 'UNKNOWN') AS current_movement_id,
    source_movement_id IS DISTINCT FROM l.current_movement_id AS has_status_mismatch,
    requested_at, approved_at, funding_at, disbursed_at, repaid_at, written_off_at, rejected_at, cancelled_at,
    closed_at, disbursed_date, closed_date, disbursement_cohort,
    (disbursed_at::DATE - requested_at::DATE)::INT AS days_request_to_disbursement,
    loan_source_rollups.* EXCLUDE (loan_id, partner_id, origination_channel),
    loan_balance.* EXCLUDE (loan_id),
    loan_first_payment_default.* EXCLUDE (loan_id, is_fpd_observable),
    source_updated_at
FROM loan_lifecycle l
JOIN loan_borrower_at_request USING (loan_id)
JOIN loan_source_rollups USING (loan_id)
JOIN loan_balance USING (loan_id)
JOIN loan_first_payment_default USING (loan_id)
