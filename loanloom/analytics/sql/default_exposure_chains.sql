WITH RECURSIVE links AS (
    SELECT DISTINCT borrower_customer_id AS borrower, lender_account_id AS lender
    FROM loan_lifecycle
    JOIN fund USING (loan_id)
    WHERE current_status_name IN ('disbursed', 'written_off')
),
reached(customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT borrower_customer_id, 0, borrower_customer_id
    FROM loan_lifecycle
    WHERE current_status_name = 'written_off'
    UNION ALL
    SELECT lender, min(hops) + 1, min(nearest_source_id)
    FROM reached
    JOIN links ON borrower = customer_id
    WHERE lender NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY lender
)
SELECT * FROM reached
