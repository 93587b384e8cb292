WITH payments AS (
    SELECT *, sum(paid_amount) OVER (PARTITION BY loan_id ORDER BY paid_at, repayment_id) AS paid_so_far
    FROM stg_repayment
    WHERE paid_amount > 0
),
installments AS (
    SELECT *, sum(due_amount) OVER (PARTITION BY loan_id ORDER BY installment_no, schedule_id) - due_amount AS ahead
    FROM stg_repayment_schedule
    WHERE due_amount > 0
),
-- A payment's share is how full the installment is after it, less how full it was before.
shares AS (
    SELECT *,
        least(greatest(paid_so_far - ahead, 0), due_amount)
            - least(greatest(paid_so_far - paid_amount - ahead, 0), due_amount) AS allocated_amount,
        (allocated_amount * 1000000)::HUGEINT AS share_units, (due_amount * 1000000)::HUGEINT AS due_units,
        (due_principal * 1000000)::HUGEINT AS principal_units, (due_interest * 1000000)::HUGEINT AS interest_units
    FROM payments
    JOIN installments USING (loan_id)
),
excess AS (
    SELECT *, paid_so_far - (
        SELECT coalesce(sum(due_amount), 0) FROM installments WHERE installments.loan_id = payments.loan_id
    ) AS beyond
    FROM payments
)
SELECT loan_id, repayment_id, transfer_id, paid_at, paid_date, payment_channel, paid_amount, schedule_id,
    installment_no, due_date, due_principal, due_interest, due_amount, allocated_amount,
    ((2 * share_units * principal_units + sign(principal_units) * due_units) // (2 * due_units))::DECIMAL(31, 0)
        * 0.000001 AS allocated_principal,
    ((2 * share_units * interest_units + sign(interest_units) * due_units) // (2 * due_units))::DECIMAL(31, 0)
        * 0.000001 AS allocated_interest
FROM shares
WHERE allocated_amount > 0
UNION ALL
SELECT loan_id, repayment_id, transfer_id, paid_at, paid_date, payment_channel, paid_amount, NULL, NULL, NULL,
    0, 0, 0, least(beyond, paid_amount), 0, 0
FROM excess
WHERE beyond > 0
