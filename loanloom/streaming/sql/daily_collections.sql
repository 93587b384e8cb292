SELECT paid_date, coalesce(payment_channel, 'unknown') AS payment_channel, count(*) AS payments,
    sum(paid_amount) AS paid_amount, count(*) FILTER (posted_at > paid_at + INTERVAL 24 HOUR) AS late_posted_payments
FROM stg_repayment
JOIN (SELECT DISTINCT id, posted_at FROM repayment) ON id = repayment_id
WHERE paid_amount > 0
GROUP BY ALL
