SELECT date_trunc('quarter', created_at)::DATE AS funded_quarter, lender_account_id,
    count(DISTINCT id) AS estimated_commitments,
    (sum(count(DISTINCT id)) OVER (PARTITION BY funded_quarter))::BIGINT AS quarter_commitments
FROM fund
GROUP BY funded_quarter, lender_account_id
QUALIFY estimated_commitments * 100 >= quarter_commitments
