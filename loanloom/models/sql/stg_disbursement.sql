SELECT DISTINCT id AS disbursement_id, loan_id, bank_id, lower(disbursement_method) AS disbursement_method,
    lower(status) AS disbursement_status, approver_id, escrow_id, created_at AS disbursed_at,
    updated_at AS source_updated_at
FROM disbursement
