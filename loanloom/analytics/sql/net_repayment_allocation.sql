WITH payments AS (
    SELECT *, sum(paid_amount) OVER (PARTITION BY loan_id ORDER BY paid_at, repayment_id) AS paid_so_far
    FROM payments_kept
),
installments AS (
    SELECT *, sum(due_amount) OVER (PARTITION BY loan_id ORDER BY installment_no, schedule_id) - due_amount AS ahead
    FROM stg_repayment_schedule
    WHERE due_amount > 0
),
shares AS (
    SELECT repayment_id, schedule_id, loan_id, installment_no, paid_date,
        least(greatest(paid_so_far - ahead, 0), due_amount)
            - least(greatest(paid_so_far - paid_amount - ahead, 0), due_amount) AS allocated_amount
    FROM payments
    JOIN installments USING (loan_id)
),
with_excess AS (
    SELECT * FROM shares
    UNION ALL
    SELECT repayment_id, NULL, loan_id, NULL, paid_date,
        paid_amount - (SELECT coalesce(sum(allocated_amount), 0) FROM shares WHERE repayment_id = p.repayment_id)
    FROM payments p
)
SELECT * FROM with_excess WHERE allocated_amount > 0
