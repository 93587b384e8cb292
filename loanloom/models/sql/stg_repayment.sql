SELECT DISTINCT id AS repayment_id, transfer_id, loan_id, paid_at,
    (paid_at + to_hours($utc_offset_hours))::DATE AS paid_date,
    try_cast(amount::VARCHAR AS DECIMAL(28, 6)) AS paid_amount, lower(payment_channel) AS payment_channel
FROM repayment
