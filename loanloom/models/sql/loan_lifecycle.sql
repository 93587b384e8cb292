SELECT stg_loan.* RENAME (requested_at AS applied_at), int_loan_milestones.* EXCLUDE (loan_id),
    (disbursed_at + to_hours($utc_offset_hours))::DATE AS disbursed_date,
    (closed_at + to_hours($utc_offset_hours))::DATE AS closed_date,
    strftime(disbursed_date, '%Y%m')::INT AS disbursement_cohort
FROM stg_loan
LEFT JOIN int_loan_milestones USING (loan_id)
