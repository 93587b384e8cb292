WITH outcomes AS (
    SELECT loan_id,
        NOT has_status_mismatch AS status_agrees,
        disbursed_at IS NULL OR disbursement_bank_id IS NOT NULL AS disbursement_recorded,
        lender_count = 0 OR fund_ratio_total BETWEEN 0.99 AND 1.01 AS fund_ratio_sums_to_one,
        disbursed_at IS NULL
            OR coalesce(scheduled_principal_total, 0) BETWEEN nominal_loan - $tolerance AND nominal_loan + $tolerance
            AS schedule_matches_principal,
        list_sort(times) = times AS lifecycle_ordered,
        current_status_name <> 'written_off' OR (outstanding_principal = 0 AND written_off_amount > 0)
            AS write_off_consistent
    FROM (
        SELECT *, [t FOR t IN [requested_at, approved_at, disbursed_at, closed_at] IF t IS NOT NULL] AS times
        FROM fact_loan
    )
)
SELECT loan_id, rule, if(rule = 'write_off_consistent', 'error', 'warn') AS severity
FROM outcomes
UNPIVOT (holds FOR rule IN (COLUMNS(* EXCLUDE (loan_id))))
WHERE NOT holds
