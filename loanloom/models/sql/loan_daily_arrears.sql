WITH days AS (
    SELECT date_day AS snapshot_date, loan_id, nominal_loan, disbursed_date
    FROM loan_lifecycle
    JOIN dim_date ON date_day BETWEEN disbursed_date AND least(closed_date, DATE '$as_of')
),
received AS (
    SELECT days.*,
        coalesce(sum(allocated_amount) FILTER (paid_date <= snapshot_date), 0) AS paid,
        coalesce(sum(allocated_principal) FILTER (paid_date <= snapshot_date), 0) AS principal
    FROM days
    LEFT JOIN int_repayment_allocation USING (loan_id)
    GROUP BY ALL
),
installments AS (
    SELECT *, sum(coalesce(due_amount, 0)) OVER (PARTITION BY loan_id ORDER BY installment_no, schedule_id) AS running
    FROM stg_repayment_schedule
),
owed AS (
    SELECT received.*, coalesce(sum(due_amount) FILTER (due_date <= snapshot_date), 0) AS due,
        max(snapshot_date - due_date) FILTER (running > paid + $tolerance AND due_date < snapshot_date) AS days_late
    FROM received
    LEFT JOIN installments USING (loan_id)
    GROUP BY ALL
)
SELECT snapshot_date, loan_id, greatest(coalesce(nominal_loan, 0) - principal, 0) AS outstanding_principal,
    paid AS paid_amount_to_date, due AS due_amount_to_date, greatest(due - paid, 0) AS overdue_amount,
    coalesce(days_late, 0)::INT AS days_past_due, (snapshot_date - disbursed_date)::INT AS days_since_disbursement
FROM owed
