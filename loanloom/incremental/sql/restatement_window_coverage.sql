WITH tried AS (
    SELECT *, unnest([1, 7, 30, 90]) AS window_days, (posted_at + to_hours($utc_offset_hours))::DATE AS posted_date
    FROM stg_repayment
    JOIN (SELECT DISTINCT id AS repayment_id, posted_at FROM repayment) USING (repayment_id)
    WHERE paid_amount > 0
)
SELECT date_trunc('month', paid_date)::DATE AS paid_month, window_days, count(*) AS payments,
    sum(paid_amount) AS paid_amount, count(*) FILTER (paid_date <= posted_date - window_days) AS missed_payments,
    sum(if(paid_date <= posted_date - window_days, paid_amount, 0)) AS missed_amount
FROM tried
GROUP BY ALL
