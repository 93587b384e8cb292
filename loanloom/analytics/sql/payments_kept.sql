SELECT stg_repayment.* REPLACE (net_amount::DECIMAL(28, 6) AS paid_amount)
FROM stg_repayment
JOIN repayment_reversal_netting USING (repayment_id)
WHERE net_amount > 0
