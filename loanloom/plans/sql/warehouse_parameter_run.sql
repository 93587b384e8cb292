SELECT snapshot_date, loan_type_id, partner_id, grade, loans_on_book, loans_active, loans_delinquent,
    outstanding_principal, overdue_amount, outstanding_npl_90, npl90_rate, is_latest
FROM mart_delinquency
