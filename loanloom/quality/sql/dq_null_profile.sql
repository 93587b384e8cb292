WITH filled AS (
    SELECT 'stg_loan' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_loan
    UNION ALL BY NAME
    SELECT 'stg_loan_movement' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_loan_movement
    UNION ALL BY NAME
    SELECT 'stg_disbursement' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_disbursement
    UNION ALL BY NAME
    SELECT 'stg_partner_loan' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_partner_loan
    UNION ALL BY NAME
    SELECT 'stg_fund' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_fund
    UNION ALL BY NAME
    SELECT 'stg_fund_record' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_fund_record
    UNION ALL BY NAME
    SELECT 'stg_insurance' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_insurance
    UNION ALL BY NAME
    SELECT 'stg_individual' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_individual
    UNION ALL BY NAME
    SELECT 'stg_company' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_company
    UNION ALL BY NAME
    SELECT 'stg_repayment_schedule' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_repayment_schedule
    UNION ALL BY NAME
    SELECT 'stg_repayment' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_repayment
    UNION ALL BY NAME
    SELECT 'stg_credit_assessment' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM stg_credit_assessment
    UNION ALL BY NAME
    SELECT 'dim_loan_type' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM dim_loan_type
    UNION ALL BY NAME
    SELECT 'dim_partner' AS model, count(*) AS row_count, count(COLUMNS(*)) FROM dim_partner
)
SELECT model, column_name, row_count, row_count - filled_rows AS null_count,
    model || '.' || column_name IN (
        'stg_loan.loan_id', 'stg_loan.borrower_customer_id', 'stg_loan_movement.loan_movement_id',
        'stg_loan_movement.loan_id', 'stg_disbursement.disbursement_id', 'stg_fund.fund_id',
        'stg_fund_record.fund_record_id', 'stg_individual.customer_id', 'stg_company.customer_id',
        'stg_repayment_schedule.schedule_id', 'stg_repayment.repayment_id',
        'stg_credit_assessment.credit_assessment_id', 'dim_loan_type.loan_type_id', 'dim_partner.partner_id'
    ) AS is_required,
    NOT (is_required AND null_count > 0) AS is_passed
FROM filled
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
