WITH scores AS (
    SELECT coalesce(loan_type_id, 'UNKNOWN') AS loan_type_id, credit_score_at_request AS score,
        count(*) FILTER (NOT is_fpd) AS good, count(*) FILTER (is_fpd) AS bad
    FROM stg_loan
    JOIN loan_borrower_at_request USING (loan_id)
    JOIN loan_first_payment_default USING (loan_id)
    WHERE is_fpd_observable AND credit_score_at_request IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT a.*, sum(a.good * b.bad * (sign(a.score - b.score) + 1) / 2) AS pairs_won,
        coalesce(sum(b.bad) FILTER (b.score <= a.score), 0) / nullif(sum(b.bad), 0) AS bad_share,
        coalesce(sum(b.good) FILTER (b.score <= a.score), 0) / nullif(sum(b.good), 0) AS good_share
    FROM scores a
    JOIN scores b USING (loan_type_id)
    GROUP BY ALL
)
SELECT loan_type_id, sum(good)::BIGINT AS good_loans, sum(bad)::BIGINT AS bad_loans,
    sum(pairs_won) / nullif(good_loans * bad_loans, 0) AS auc, max(abs(bad_share - good_share)) AS ks
FROM compared
GROUP BY loan_type_id
