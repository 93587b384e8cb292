SELECT f.fund_id, committed_amount, count(fund_record_id) AS settled_records,
    coalesce(sum(amount), 0) AS settled_amount, max(recorded_at) AS last_settled_at,
    settled_amount >= committed_amount - $tolerance AS is_settled_in_time
FROM stg_fund f
LEFT JOIN stg_fund_record r ON r.fund_id = f.fund_id AND is_settled
    AND recorded_at BETWEEN funded_at AND funded_at + INTERVAL 72 HOUR
GROUP BY f.fund_id, committed_amount
