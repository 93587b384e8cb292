WITH payments AS (
    SELECT *, (written_off_at + to_hours($utc_offset_hours))::DATE AS write_off_date,
        paid_date BETWEEN write_off_date + 1 AND DATE '$as_of' AS is_recovery
    FROM loan_lifecycle
    LEFT JOIN int_repayment_allocation USING (loan_id)
),
loans AS (
    SELECT write_off_date, bool_or(is_recovery) AS has_recovery,
        sum(if(paid_date <= write_off_date, coalesce(allocated_principal, 0), 0)) AS repaid,
        greatest(coalesce(nominal_loan, 0) - repaid, 0) AS lost,
        sum(if(is_recovery, coalesce(allocated_principal, 0), 0)) AS principal,
        sum(if(is_recovery, allocated_amount, 0)) AS amount
    FROM payments
    WHERE write_off_date <= DATE '$as_of'
    GROUP BY loan_id, nominal_loan, write_off_date
)
SELECT date_trunc('month', write_off_date)::DATE AS write_off_month, count(*) AS loans,
    count(*) FILTER (has_recovery) AS loans_with_recovery, sum(lost) AS written_off_principal,
    sum(principal) AS recovered_principal, sum(amount) AS recovered_amount,
    sum(principal)::DOUBLE / nullif(sum(lost), 0)::DOUBLE AS recovery_rate
FROM loans
GROUP BY ALL
