WITH errors AS (
    SELECT model FROM dq_unique_keys
    UNION ALL SELECT model FROM dq_orphan_references
    UNION ALL SELECT model FROM dq_value_rules
)
SELECT staged.model, row_count, count(errors.model) AS error_count, if(error_count > 0, 'failed', 'passed') AS status
FROM (SELECT DISTINCT model, row_count FROM dq_null_profile WHERE starts_with(model, 'stg_')) staged
LEFT JOIN errors ON errors.model = staged.model
GROUP BY staged.model, row_count
