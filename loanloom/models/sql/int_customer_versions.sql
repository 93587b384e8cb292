WITH moments AS (
    SELECT customer_id, source_updated_at AS event_ts FROM stg_customer
    UNION
    SELECT customer_id, assessed_at FROM stg_credit_assessment
),
scores AS (
    SELECT DISTINCT ON (customer_id, assessed_at) * FROM stg_credit_assessment ORDER BY credit_assessment_id DESC
)
SELECT moments.*, record.* EXCLUDE (customer_id), credit_score, assessed_grade
FROM moments
ASOF JOIN stg_customer record ON record.customer_id = moments.customer_id AND event_ts >= source_updated_at
ASOF LEFT JOIN scores ON scores.customer_id = moments.customer_id AND event_ts >= assessed_at
