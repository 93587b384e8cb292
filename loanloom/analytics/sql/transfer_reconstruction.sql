SELECT transfer_id, count(DISTINCT repayment_id) AS payments, count(DISTINCT loan_id) AS loans,
    count(DISTINCT schedule_id) AS installments,
    (SELECT sum(paid_amount) FROM stg_repayment WHERE transfer_id = a.transfer_id AND paid_amount > 0)
        AS transfer_amount,
    coalesce(sum(allocated_amount) FILTER (schedule_id IS NULL), 0) AS overpaid_amount,
    min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM int_repayment_allocation a
WHERE transfer_id IS NOT NULL
GROUP BY transfer_id
