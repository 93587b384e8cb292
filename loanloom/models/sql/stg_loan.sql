SELECT loan_id, borrower_account_id AS borrower_customer_id, loan_type_id, tenor AS tenor_months,
    try_cast(nominal_request::VARCHAR AS DECIMAL(28, 6)) AS nominal_request,
    try_cast(nominal_loan::VARCHAR AS DECIMAL(28, 6)) AS nominal_loan,
    upper(grade) AS grade, lower(repayment_mode) AS repayment_mode,
    movement_status_id::VARCHAR AS source_movement_id, created_at AS requested_at, updated_at AS source_updated_at
FROM loan raw
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id
    ORDER BY updated_at DESC NULLS LAST, borrower_account_id DESC NULLS LAST, loan_type_id DESC NULLS LAST,
        tenor DESC NULLS LAST, raw.nominal_request DESC NULLS LAST, raw.nominal_loan DESC NULLS LAST,
        raw.grade DESC NULLS LAST, raw.repayment_mode DESC NULLS LAST, movement_status_id DESC NULLS LAST,
        created_at DESC NULLS LAST
)
