SELECT l.loan_id, coalesce(link.partner_id, 'DIRECT') AS partner_id,
    if(link.loan_id IS NULL, 'direct', 'partner') AS origination_channel,
    (
        SELECT bank_id FROM stg_disbursement WHERE loan_id = l.loan_id
        ORDER BY disbursed_at DESC, disbursement_id DESC LIMIT 1
    ) AS disbursement_bank_id,
    l.loan_id IN (SELECT loan_id FROM stg_insurance) AS has_insurance,
    (SELECT count(*) FROM stg_fund WHERE loan_id = l.loan_id) AS lender_count,
    (SELECT coalesce(sum(committed_amount), 0) FROM stg_fund WHERE loan_id = l.loan_id) AS funded_amount_total,
    (SELECT sum(fund_ratio) FROM stg_fund WHERE loan_id = l.loan_id) AS fund_ratio_total,
    (SELECT sum(due_principal) FROM stg_repayment_schedule WHERE loan_id = l.loan_id) AS scheduled_principal_total,
    (SELECT max(due_date) FROM stg_repayment_schedule WHERE loan_id = l.loan_id) AS maturity_date
FROM stg_loan l
LEFT JOIN stg_partner_loan link ON link.loan_id = l.loan_id
