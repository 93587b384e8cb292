WITH installments AS (
    SELECT due_date, dpd_bucket, due_amount - (
        SELECT coalesce(sum(allocated_amount), 0)
        FROM int_repayment_allocation shares
        WHERE shares.schedule_id = schedule.schedule_id AND paid_date <= DATE '$as_of'
    ) AS remaining
    FROM stg_repayment_schedule schedule
    JOIN fact_loan_daily_snapshot USING (loan_id)
    WHERE snapshot_date = DATE '$as_of' AND is_active
)
SELECT if(due_date > DATE '$as_of', date_trunc('month', due_date)::DATE, NULL) AS due_month, dpd_bucket,
    count(*) AS installments, sum(remaining) AS remaining_amount
FROM installments
WHERE remaining > 0
GROUP BY ALL
