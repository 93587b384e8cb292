WITH RECURSIVE states AS (
    SELECT unnest(['current', '1-30', '31-60', '61-90', '90+', 'repaid', 'written_off', 'closed']) AS state
),
chances AS (
    SELECT from_bucket AS state, to_state, sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_bucket) AS chance
    FROM delinquency_roll_rates
    GROUP BY from_bucket, to_state
),
path AS (
    SELECT 0 AS months_ahead, dpd_bucket AS state, count(*)::DOUBLE AS loans
    FROM fact_loan_daily_snapshot
    WHERE is_active AND snapshot_date = DATE '$as_of'
    GROUP BY dpd_bucket
    UNION ALL
    SELECT months_ahead + 1, coalesce(to_state, state), sum(loans * coalesce(chance, 1))
    FROM path
    LEFT JOIN chances USING (state)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead::INT AS months_ahead, state, coalesce(loans, 0) AS expected_loans
FROM (SELECT unnest(range(13)) AS months_ahead, state FROM states)
LEFT JOIN path USING (months_ahead, state)
