SELECT customer_key, customer_id, sequence_no, entity_type, customer_name, email, phone_number, country_id,
    province_id, city_id, district_id, is_borrower, is_lender,
    CASE WHEN is_borrower AND is_lender THEN 'both' WHEN is_borrower THEN 'borrower' WHEN is_lender THEN 'lender'
        ELSE 'none' END AS customer_role,
    CASE WHEN is_lender AND entity_type = 'company' THEN 'institutional' WHEN is_lender THEN 'retail' END AS lender_type,
    (
        SELECT if(loan_id IN (SELECT loan_id FROM partner_loan), 'partner', 'direct')
        FROM stg_loan JOIN disbursement USING (loan_id)
        WHERE borrower_customer_id = customer_id
        ORDER BY disbursement.created_at, loan_id
        LIMIT 1
    ) AS origination_channel,
    identity_card_type, credit_score, assessed_grade AS credit_grade, founded_date, pic_name, nib_number,
    source_created_at, source_updated_at, valid_from, valid_to, is_current
FROM customer_history
WHERE customer_id <> 'UNKNOWN'
UNION ALL BY NAME
SELECT 'UNKNOWN#1' AS customer_key, 'UNKNOWN' AS customer_id, 1 AS sequence_no, 'unknown' AS entity_type,
    'Unknown customer' AS customer_name, false AS is_borrower, false AS is_lender, 'none' AS customer_role,
    TIMESTAMP '1900-01-01' AS source_created_at, TIMESTAMP '1900-01-01' AS source_updated_at,
    TIMESTAMP '1900-01-01' AS valid_from, TIMESTAMP '9999-12-31' AS valid_to, true AS is_current
