WITH cancelled AS (
    SELECT repayment_id, loan_id, transfer_id, paid_at, paid_amount, least(paid_amount, greatest(0, (
        SELECT -sum(other.paid_amount)
        FROM stg_repayment other
        WHERE other.loan_id = p.loan_id AND other.transfer_id = p.transfer_id
            AND (other.paid_amount < 0 OR (other.paid_at, other.repayment_id) > (p.paid_at, p.repayment_id))
    ))) AS reversed_amount
    FROM stg_repayment p
    WHERE paid_amount > 0
)
SELECT *, paid_amount - reversed_amount AS net_amount FROM cancelled
