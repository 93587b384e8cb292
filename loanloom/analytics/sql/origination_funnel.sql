SELECT date_trunc('month', applied_at + to_hours($utc_offset_hours))::DATE AS request_month,
    if(partner_loan_id IS NULL, 'direct', 'partner') AS origination_channel, count(*) AS applications,
    count(approved_at) AS loans_approved, count(rejected_at) AS loans_rejected, count(cancelled_at) AS loans_cancelled,
    count(funding_at) AS loans_funding, count(disbursed_at) AS loans_disbursed,
    count(disbursed_at) / count(*) AS conversion_rate,
    median((epoch_us(disbursed_at) - epoch_us(applied_at)) / 3600e6) AS median_hours_to_disbursement
FROM loan_lifecycle
LEFT JOIN stg_partner_loan USING (loan_id)
GROUP BY ALL
