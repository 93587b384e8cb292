WITH received AS (
    SELECT *, sum(allocated_amount) OVER (PARTITION BY schedule_id ORDER BY paid_date) AS by_that_day
    FROM int_repayment_allocation
)
SELECT schedule.*, coalesce(sum(allocated_amount), 0) AS paid_amount,
    coalesce(sum(allocated_principal), 0) AS paid_principal, coalesce(sum(allocated_interest), 0) AS paid_interest,
    min(paid_date) FILTER (by_that_day >= schedule.due_amount - $tolerance) AS fully_paid_date
FROM stg_repayment_schedule schedule
LEFT JOIN received USING (schedule_id)
GROUP BY ALL
