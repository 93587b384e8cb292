SELECT loan_id, borrower_customer_id, coalesce(customer_key, 'UNKNOWN#1') AS borrower_customer_key,
    credit_score AS credit_score_at_request, credit_grade AS credit_grade_at_request
FROM stg_loan
LEFT JOIN dim_customer ON customer_id = borrower_customer_id
    AND (sequence_no = 1 OR valid_from <= requested_at) AND (is_current OR requested_at < valid_to)
