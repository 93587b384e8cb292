WITH paid AS (
    SELECT loan_id, nominal_loan, disbursed_at, written_off_at,
        coalesce(sum(allocated_amount), 0) AS paid_amount_total,
        coalesce(sum(allocated_principal), 0) AS paid_principal_total,
        coalesce(sum(allocated_interest), 0) AS paid_interest_total
    FROM loan_lifecycle
    LEFT JOIN int_repayment_allocation USING (loan_id)
    GROUP BY ALL
),
owing AS (SELECT *, greatest(coalesce(nominal_loan, 0) - paid_principal_total, 0) AS residual FROM paid)
SELECT loan_id, paid_amount_total, paid_principal_total, paid_interest_total,
    if(written_off_at IS NULL, if(disbursed_at IS NULL, NULL, residual), 0) AS outstanding_principal,
    if(written_off_at IS NULL, 0, residual) AS written_off_amount
FROM owing
