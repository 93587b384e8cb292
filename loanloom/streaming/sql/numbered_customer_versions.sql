SELECT customer_id, sequence_no, entity_type, customer_name, email, phone_number, province_id, city_id, is_borrower,
    is_lender, credit_score, assessed_grade, valid_from, valid_to, is_current
FROM customer_history
