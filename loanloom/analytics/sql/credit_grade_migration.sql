WITH customer_periods AS (
    SELECT customer_id,
        unnest(generate_series(DATE '$calendar_start', DATE '$as_of' - INTERVAL 6 MONTH, INTERVAL 6 MONTH)) AS starts,
        starts + INTERVAL 6 MONTH AS ends
    FROM (SELECT DISTINCT customer_id FROM int_customer_versions)
),
moves AS (
    SELECT starts::DATE AS period_start, coalesce(old.assessed_grade, 'unscored') AS from_grade,
        coalesce(new.assessed_grade, 'unscored') AS to_grade, count(*) AS customers,
        avg(new.credit_score - old.credit_score) AS avg_score_change
    FROM customer_periods p
    ASOF JOIN int_customer_versions old ON old.customer_id = p.customer_id AND starts >= old.event_ts
    ASOF JOIN int_customer_versions new ON new.customer_id = p.customer_id AND ends >= new.event_ts
    GROUP BY ALL
)
SELECT * EXCLUDE (avg_score_change),
    customers / sum(customers) OVER (PARTITION BY period_start, from_grade) AS migration_rate, avg_score_change
FROM moves
