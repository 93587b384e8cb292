SELECT link.partner_id, date_trunc('month', snapshot_date)::DATE AS accrual_month, count(DISTINCT loan_id) AS loans,
    count(DISTINCT loan_id) FILTER (partner_commission_pa IS NULL) AS loans_without_rate,
    sum(outstanding_principal) AS principal_days,
    sum(outstanding_principal * coalesce(partner_commission_pa, 0))::DOUBLE / 365 AS commission
FROM fact_loan_daily_snapshot
JOIN stg_partner_loan link USING (loan_id)
WHERE is_active
GROUP BY ALL
