SELECT l.loan_id, l.borrower_customer_id, count(e.loan_id) AS prior_loans,
    count(*) FILTER (e.disbursed_at < l.applied_at) AS prior_disbursed,
    count(*) FILTER (e.written_off_at < l.applied_at) AS prior_written_off,
    count(*) FILTER (e.disbursed_at < l.applied_at AND (e.closed_at < l.applied_at) IS NOT TRUE) AS open_loans,
    coalesce(
        sum(e.nominal_loan) FILTER (e.disbursed_at < l.applied_at AND (e.closed_at < l.applied_at) IS NOT TRUE), 0
    ) AS open_amount,
    max(e.applied_at) AS previous_requested_at
FROM loan_lifecycle l
LEFT JOIN loan_lifecycle e ON e.borrower_customer_id = l.borrower_customer_id AND e.applied_at < l.applied_at
GROUP BY l.loan_id, l.borrower_customer_id
