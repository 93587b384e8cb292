WITH parties AS (
    SELECT loan_id, borrower_customer_id, committed_amount,
        coalesce(borrower.group_id, borrower_customer_id) AS borrower_group_id,
        coalesce(borrower.group_id = lender.group_id, lender_customer_id = borrower_customer_id) AS is_related
    FROM stg_fund
    JOIN stg_loan USING (loan_id)
    LEFT JOIN linked_customer_groups borrower ON borrower.customer_id = borrower_customer_id
    LEFT JOIN linked_customer_groups lender ON lender.customer_id = lender_customer_id
)
SELECT loan_id, borrower_customer_id, borrower_group_id, count(*) AS commitments,
    count(*) FILTER (is_related) AS related_commitments, coalesce(sum(committed_amount), 0) AS committed_amount,
    coalesce(sum(committed_amount) FILTER (is_related), 0) AS related_amount
FROM parties
GROUP BY ALL
HAVING bool_or(is_related)
