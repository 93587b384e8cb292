SELECT *, (row_number() OVER history)::INT AS sequence_no,
    if(row_number() OVER history = 1, least(event_ts, source_created_at), event_ts) AS valid_from,
    lead(event_ts, 1, TIMESTAMP '9999-12-31') OVER history AS valid_to,
    lead(event_ts) OVER history IS NULL AS is_current,
    format('{}#{}', customer_id, row_number() OVER history) AS customer_key
FROM int_customer_versions
WINDOW history AS (PARTITION BY customer_id ORDER BY event_ts)
