WITH debtors AS (
    SELECT borrower_customer_id AS customer_id, count(*) AS late_loans, sum(overdue_amount) AS overdue_amount,
        max(days_past_due) AS max_dpd
    FROM fact_loan_daily_snapshot
    JOIN stg_loan USING (loan_id)
    WHERE snapshot_date = DATE '$as_of' AND is_active AND is_delinquent
    GROUP BY ALL
),
located AS (
    SELECT debtors.*, coalesce(c.province_id, 'unknown') AS province_id, phone_number
    FROM debtors
    LEFT JOIN dim_customer c ON c.customer_id = debtors.customer_id AND is_current
)
SELECT province_id,
    (row_number() OVER (PARTITION BY province_id ORDER BY overdue_amount DESC, customer_id))::INT AS priority,
    customer_id, phone_number, late_loans, overdue_amount, max_dpd
FROM located
QUALIFY priority <= 50
