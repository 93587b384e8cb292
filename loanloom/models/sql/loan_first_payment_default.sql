WITH firsts AS (
    SELECT DISTINCT ON (loan_id) * FROM installment_progress WHERE installment_no = 1 ORDER BY schedule_id
)
SELECT loan_id, due_date AS first_due_date, fully_paid_date AS first_fully_paid_date,
    (coalesce(fully_paid_date, DATE '$as_of') - due_date)::INT AS first_installment_days_late,
    first_installment_days_late > 30 AS is_fpd,
    (fully_paid_date IS NOT NULL OR due_date + 30 < DATE '$as_of') IS TRUE AS is_fpd_observable
FROM stg_loan
LEFT JOIN firsts USING (loan_id)
