SELECT loan_id, sum(paid_amount) AS transferred, sum(allocated_amount) AS allocated,
    coalesce(transferred, 0) - coalesce(allocated, 0) AS difference
FROM (
    SELECT loan_id, paid_amount FROM stg_repayment
    UNION ALL BY NAME
    SELECT loan_id, allocated_amount FROM int_repayment_allocation
)
GROUP BY loan_id
HAVING abs(difference) > $tolerance
