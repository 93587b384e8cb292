SELECT snapshot_date, loan_id, borrower_customer_key, loan_type_id, partner_id, grade, repayment_mode,
    disbursement_cohort,
    CASE
        WHEN written_off_at + to_hours(if($local_status_date, $utc_offset_hours, 0)) < snapshot_date + 1
            THEN 'written_off'
        WHEN repaid_at + to_hours(if($local_status_date, $utc_offset_hours, 0)) < snapshot_date + 1 THEN 'repaid'
        ELSE 'disbursed'
    END AS status_name,
    snapshot_date = closed_date AS is_closing_day, nominal_loan, daily.* EXCLUDE (snapshot_date, loan_id),
    CASE WHEN days_past_due > 90 THEN '90+' WHEN days_past_due > 60 THEN '61-90' WHEN days_past_due > 30 THEN '31-60'
        WHEN days_past_due > 0 THEN '1-30' ELSE 'current' END AS dpd_bucket,
    days_past_due > 0 AS is_delinquent, days_past_due > 90 AS is_npl_90, status_name = 'disbursed' AS is_active
FROM loan_daily_arrears daily
JOIN fact_loan USING (loan_id)
