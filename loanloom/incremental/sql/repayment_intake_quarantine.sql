SELECT id AS repayment_id, loan_id,
    CASE
        WHEN isfinite(amount) IS NOT TRUE THEN 'bad_amount'
        WHEN amount <= 0 THEN 'not_positive'
        WHEN loan_id NOT IN (SELECT loan_id FROM loan) THEN 'unknown_loan'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS copies
FROM repayment
GROUP BY id, loan_id, amount
